"""Vehicle flows caused by one-way rentals, and fleet rebalancing.

Each analysis first aggregates the rentals to one row per route or location.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireledger.functions.geo import great_circle_km
from hireledger.functions.values import has, null_to_zero
from hireledger.graphs.communities import detect_communities
from hireledger.graphs.propagation import find_shortest_paths, compute_pagerank
from hireledger.graphs.shrinking import compute_degrees
from hireledger.graphs.transport import find_min_cost_transfers
from hireledger.operators.quantiles import lower_middle, get_values_at_ranks
from hireledger.operators.rows import count_row_occurrences
from hireledger.plans.dimensions import get_location_cities, get_location_coordinates
from hireledger.plans.rentals import ROUTE_COLUMNS, duration_seconds, trips
from hireledger.storage.scratch import stage


def _count_rentals_by_route(rentals: DataFrame) -> DataFrame:
    return count_row_occurrences(
        rentals.filter(has(*ROUTE_COLUMNS)).select(*ROUTE_COLUMNS), "rentals"
    )


def _filter_one_way(rentals: DataFrame) -> DataFrame:
    return rentals.filter(F.col("pickup_location") != F.col("dropoff_location"))


def compute_steady_state(rentals: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each location's steady-state share of the fleet by running PageRank on the observed flows.

    At each step a vehicle follows the route of one of its location's rentals with probability `damping`,
    and otherwise moves to a random location.
    """
    routes = stage(_count_rentals_by_route(rentals)).toDF("src", "dst", "rentals")
    pickups = routes.groupBy("src").agg(F.sum("rentals").alias("pickups"))
    edges = routes.join(pickups, "src").select(
        "src", "dst", (F.col("rentals") / F.col("pickups")).alias("weight")
    )
    return (
        compute_pagerank(edges, damping)
        .join(pickups.toDF("node", "pickups"), "node", "left")
        .select(
            F.col("node").alias("location_id"),
            null_to_zero("pickups").alias("pickups"),
            "share",
        )
    )


def find_relocation_paths(rentals: DataFrame) -> DataFrame:
    """Find the fastest paths over one-way routes from the location with the most one-way pickups.

    Each edge is weighted by the median duration of the rentals on its route.
    """
    durations = stage(
        trips(_filter_one_way(rentals)).select(
            *ROUTE_COLUMNS, duration_seconds().alias("seconds")
        )
    )
    edges = stage(
        get_values_at_ranks(durations, ROUTE_COLUMNS, "seconds", weight=lower_middle)
    ).toDF("src", "dst", "weight")
    busiest = (
        durations.groupBy("pickup_location")
        .count()
        .orderBy(F.desc("count"), "pickup_location")
        .first()
    )
    origin = busiest.pickup_location if busiest else None
    return find_shortest_paths(edges, origin).select(
        F.col("node").alias("location_id"),
        F.lit(origin).cast("long").alias("origin"),
        F.col("cost").alias("total_seconds"),
        F.col("hops").alias("legs"),
    )


def detect_location_communities(rentals: DataFrame, locations: DataFrame) -> DataFrame:
    """Detect communities in the one-way rental graph, each identified by its lowest location ID."""
    edges = stage(_count_rentals_by_route(_filter_one_way(rentals))).toDF(
        "a", "b", "weight"
    )
    members = detect_communities(edges)
    community_ids = members.groupBy("label").agg(F.min("node").alias("community_id"))
    return (
        members.join(community_ids, "label")
        .join(compute_degrees(edges), "node")
        .join(get_location_cities(locations, "node"), "node", "left")
        .select("node", "state", "city", "degree", "community_id")
        .withColumnsRenamed({"node": "location_id", "degree": "one_way_rentals"})
    )


def build_rebalancing_plan(rentals: DataFrame, locations: DataFrame) -> DataFrame:
    """Plan minimum-distance transfers that offset the net vehicle flow at every location with coordinates."""

    def join_coordinates(
        routes: DataFrame, origin_col: str, destination_col: str
    ) -> DataFrame:
        with_origin = routes.join(
            get_location_coordinates(locations, origin_col, "origin"), origin_col
        )
        return with_origin.join(
            get_location_coordinates(locations, destination_col, "destination"),
            destination_col,
        )

    endpoint_flows = (
        F.struct(
            F.col(site_col).alias("site"),
            F.col(coord_col).alias("at"),
            (F.col("rentals") * sign).alias("surplus"),
        )
        for site_col, coord_col, sign in (
            ("pickup_location", "origin", -1),
            ("dropoff_location", "destination", 1),
        )
    )
    net_flows = (
        join_coordinates(
            _count_rentals_by_route(_filter_one_way(rentals)), *ROUTE_COLUMNS
        )
        .select(F.inline(F.array(*endpoint_flows)))
        .groupBy("site", "at.latitude", "at.longitude")
        .agg(F.sum("surplus").alias("surplus"))
    )
    transfers = find_min_cost_transfers(net_flows).toDF(
        "from_location", "to_location", "vehicles"
    )
    return join_coordinates(transfers, "from_location", "to_location").select(
        *transfers.columns,
        great_circle_km("origin", "destination").alias("distance_km")
    )
