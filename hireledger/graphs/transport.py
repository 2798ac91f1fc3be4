"""Solve the transportation problem: balance supply and demand between sites at minimum total great-circle distance.

Uses column generation, since a solution needs only a few routes per site. Solving the restricted master problem
over a subset of routes gives each site a dual price. The pricing step then scans all routes, block by block, for
those with negative reduced cost (shorter than the price difference between their endpoints) and adds each site's
best to the master problem. When none remain, the solution is optimal over all routes. The block size,
`spark.hireledger.locationsPerTask`, does not affect the result.

Pricing is quadratic in the number of sites and is distributed across the cluster. The master problem grows only
linearly and is solved in a single task.
"""

import heapq
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireledger.functions.geo import EARTH_RADIUS_KM
from hireledger.operators.rows import top_n_per_key
from hireledger.session import LOCATIONS_PER_TASK, register_module_by_value
from hireledger.storage.scratch import stage, stage_and_count

register_module_by_value(__name__)

_NEW_ROUTES_PER_SITE = 16
# Big-M cost, longer than any route. A dummy depot at this distance keeps the problem feasible until it has enough routes.
_DEPOT_METRES = 10**8


def find_min_cost_transfers(sites: DataFrame) -> DataFrame:
    """Return the minimum-cost transfers (`source`, `target`, `units`) that zero the `surplus` of every `site`.

    Sites must have a `latitude` and a `longitude`, and their surpluses must sum to zero.
    """
    sites, site_count = stage_and_count(sites.where(F.col("surplus") != 0))
    block_count = site_count // LOCATIONS_PER_TASK.get(sites.sparkSession) + 1
    # The solver encodes each site as a self-loop row whose amount is its surplus on input and its dual price on output.
    site = F.col("site")
    problem = sites.select(
        site.alias("source"), site.alias("target"), F.col("surplus").alias("amount")
    )
    solution = problem.withColumn(
        "amount", F.when(F.col("amount") > 0, 0).otherwise(_DEPOT_METRES)
    )
    while True:
        prices = solution.where("source = target").select(
            F.col("source").alias("site"), F.col("amount").alias("price")
        )
        routes, route_count = stage_and_count(
            _find_improving_routes(sites.join(prices, "site"), block_count)
        )
        if not route_count:
            return solution.where("source != target").withColumnRenamed(
                "amount", "units"
            )
        problem = problem.union(routes)
        solution = stage(
            problem.groupBy().applyInPandas(
                _solve_min_cost_flow, "source long, target long, amount long"
            )
        )


def _find_improving_routes(sites: DataFrame, block_count: int) -> DataFrame:
    """Return each site's routes (`source`, `target`, `metres`) with the most negative reduced cost."""
    own_block = F.pmod(F.xxhash64("site"), F.lit(block_count))
    other_block = F.col("other")
    is_supply = F.col("surplus") > 0
    tile_id = F.when(is_supply, own_block * block_count + other_block).otherwise(
        other_block * block_count + own_block
    )
    tiles = sites.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.lit(block_count - 1)))
    ).groupBy(tile_id)
    candidates = tiles.applyInPandas(
        _find_improving_routes_in_tile,
        "site long, source long, target long, metres long, saving long",
    )
    order = [F.desc("saving"), F.asc("source"), F.asc("target")]
    best_routes = top_n_per_key(
        candidates, ["site"], order, _NEW_ROUTES_PER_SITE, "rank"
    )
    return best_routes.select("source", "target", "metres").distinct()


def _find_improving_routes_in_tile(sites: pd.DataFrame) -> pd.DataFrame:
    sites = sites.sort_values("site")
    lat = np.radians(sites.latitude.to_numpy())
    lon = np.radians(sites.longitude.to_numpy())
    points = np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )
    site_ids = sites.site.to_numpy()
    prices = sites.price.to_numpy()
    is_supply = sites.surplus.to_numpy() > 0
    source, target = (
        grid.ravel()
        for grid in np.meshgrid(np.flatnonzero(is_supply), np.flatnonzero(~is_supply))
    )
    chords = np.linalg.norm(points[source] - points[target], axis=1)
    metres = np.rint(
        2_000 * EARTH_RADIUS_KM * np.arcsin(np.minimum(chords / 2, 1))
    ).astype(np.int64)
    saving = prices[target] - prices[source] - metres
    routes = pd.DataFrame(
        {
            "source": site_ids[source],
            "target": site_ids[target],
            "metres": metres,
            "saving": saving,
        }
    )
    routes = routes[saving > 0].sort_values(
        ["saving", "source", "target"], ascending=[False, True, True]
    )
    site_routes = pd.concat(
        routes.assign(site=routes[endpoint]) for endpoint in ("source", "target")
    )
    return site_routes.groupby("site").head(_NEW_ROUTES_PER_SITE)


def _solve_min_cost_flow(problem: pd.DataFrame) -> pd.DataFrame:
    """Solve by successive shortest paths: send each surplus to the nearest deficit, rerouting earlier flow as needed."""
    excess, costs = Counter(), defaultdict(dict)
    for source, target, amount in sorted(problem.itertuples(index=False)):
        if source == target:
            excess[source] = amount
            source, target, amount = (
                (source, None, _DEPOT_METRES)
                if amount > 0
                else (None, target, _DEPOT_METRES)
            )
        costs[source][target] = amount

    prices, inflow = Counter(), defaultdict(Counter)
    for supply_site in excess:
        while excess[supply_site] > 0:
            demand_site, path = _find_augmenting_path(
                supply_site, excess, costs, inflow, prices
            )
            reverse_capacities = [
                inflow[start][end] for start, end in path if end not in costs[start]
            ]
            units = min(excess[supply_site], -excess[demand_site], *reverse_capacities)
            excess.update({supply_site: -units, demand_site: units})
            for start, end in path:
                if end in costs[start]:
                    inflow[end][start] += units
                else:
                    inflow[start][end] -= units

    flows = [
        (source, target, units)
        for target in excess
        for source, units in inflow[target].items()
    ]
    transfers = [flow for flow in flows if flow[0] is not None and flow[2]]
    return pd.DataFrame(
        transfers + [(site, site, prices[site]) for site in excess],
        columns=problem.columns,
    )


def _find_augmenting_path(
    supply_site: int, excess: Counter, costs: dict, inflow: dict, prices: Counter
) -> tuple[int, list]:
    """Run Dijkstra on reduced costs to the nearest deficit, updating `prices` in place to keep those costs non-negative."""
    distances = {}
    predecessors = {}
    frontier = [(0, 0, supply_site, supply_site)]
    push_count = 0
    while True:
        distance, _, site, previous = heapq.heappop(frontier)
        if site in distances:
            continue
        distances[site], predecessors[site] = distance, previous
        if excess[site] < 0:
            break
        reverse_edges = (
            (source, -costs[source][site])
            for source, units in inflow[site].items()
            if units
        )
        for neighbour, metres in (*costs[site].items(), *reverse_edges):
            if neighbour not in distances:
                push_count += 1
                heapq.heappush(
                    frontier,
                    (
                        distance + metres + prices[site] - prices[neighbour],
                        push_count,
                        neighbour,
                        site,
                    ),
                )

    prices.update(
        {node: node_distance - distance for node, node_distance in distances.items()}
    )
    demand_site, path = site, []
    while site != supply_site:
        path.append((predecessors[site], site))
        site = predecessors[site]
    return demand_site, path
