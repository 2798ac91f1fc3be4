"""Referential integrity reports: orphan keys, duplicate keys and their impact on revenue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireledger.functions.values import (
    finite_or_null,
    has,
    null_to_zero,
    normalize_text,
    sum_or_zero,
)
from hireledger.operators.rows import union_all, count_row_occurrences
from hireledger.operators.skew import skewed_join
from hireledger.operators.validation import is_valid_row
from hireledger.plans.enrichment import LOCATION_ROLES
from hireledger.plans.fleet_figures import (
    count_vehicle_records,
    with_location_multiplicity,
)
from hireledger.plans.user_figures import user_copies
from hireledger.sources.feeds import (
    FLEET_RENTALS_RULE,
    LOCATIONS,
    USER_RENTALS_RULE,
    USERS,
    VEHICLES,
    Feed,
)


def _aggregate_unmatched_ids(
    rentals: DataFrame, join_key: str, known_ids: DataFrame
) -> DataFrame:
    return (
        rentals.filter(has(join_key))
        .groupBy(join_key)
        .agg(
            F.count("*").alias("rentals"),
            sum_or_zero(finite_or_null("total_amount")).alias("revenue"),
        )
        .join(known_ids.toDF(join_key).distinct(), join_key, "left_anti")
        .select(
            F.lit(join_key).alias("column_name"),
            F.col(join_key).cast("string").alias("missing_id"),
            "rentals",
            "revenue",
        )
    )


def find_orphan_keys(
    rentals: DataFrame, users: DataFrame, vehicles: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return rental foreign keys missing from their dimension table, with the affected rental count and revenue."""
    dimension_ids = {
        "user_id": users.select("user_id"),
        "vehicle_id": vehicles.select("vehicle_id"),
        "pickup_location": locations.select("location_id"),
        "dropoff_location": locations.select("location_id"),
    }
    return union_all(
        _aggregate_unmatched_ids(rentals, join_key, ids)
        for join_key, ids in dimension_ids.items()
    )


def find_misspelled_references(
    rentals: DataFrame, users: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Return orphan user and vehicle IDs that match exactly one known ID, ignoring ASCII case and surrounding spaces.

    The jobs join on exact IDs and drop these rentals. Replacing `missing_id` with `known_id` recovers them.
    """

    def find_corrections(join_key: str, known_ids: DataFrame) -> DataFrame:
        unambiguous_ids = (
            known_ids.distinct()
            .groupBy(normalize_text(join_key).alias("spelling"))
            .agg(F.min(join_key).alias("known_id"), F.count("*").alias("candidates"))
            .filter(F.col("candidates") == 1)
        )
        orphan_ids = _aggregate_unmatched_ids(rentals, join_key, known_ids).withColumn(
            "spelling", normalize_text("missing_id")
        )
        matched = orphan_ids.join(unambiguous_ids, "spelling")
        return matched.select(
            "column_name", "missing_id", "known_id", "rentals", "revenue"
        )

    dimensions = {"user_id": users, "vehicle_id": vehicles}
    return union_all(
        find_corrections(join_key, df.select(join_key))
        for join_key, df in dimensions.items()
    )


def _summarize_duplicate_ids(
    feed: Feed, df: DataFrame, foreign_keys: DataFrame
) -> DataFrame:
    duplicate_ids = (
        count_row_occurrences(df.filter(has(feed.key)))
        .groupBy(feed.key)
        .agg(F.sum("copies").alias("row_count"), F.count("*").alias("distinct_rows"))
        .filter(F.col("row_count") > 1)
    )
    return duplicate_ids.join(
        count_row_occurrences(foreign_keys.toDF(feed.key), "mentions"), feed.key, "left"
    ).select(
        F.lit(feed.name).alias("dataset"),
        F.col(feed.key).cast("string").alias("repeated_id"),
        "row_count",
        "distinct_rows",
        null_to_zero("mentions").alias("affected_rentals"),
    )


def find_duplicate_keys(
    rentals: DataFrame, users: DataFrame, vehicles: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return duplicate user, vehicle and location IDs, with the number of rentals affected by join fan-out."""
    rental_location_ids = F.explode(
        F.array("pickup_location", F.nullif("dropoff_location", "pickup_location"))
    )
    return union_all(
        [
            _summarize_duplicate_ids(USERS, users, rentals.select("user_id")),
            _summarize_duplicate_ids(VEHICLES, vehicles, rentals.select("vehicle_id")),
            _summarize_duplicate_ids(
                LOCATIONS, locations, rentals.select(rental_location_ids)
            ),
        ]
    )


def reconcile_revenue(
    rentals: DataFrame, users: DataFrame, vehicles: DataFrame, locations: DataFrame
) -> DataFrame:
    """Aggregate rentals and revenue by the number of times each job counts a rental (0 means dropped).

    Each job's revenue column sums to its published total, fully explaining any discrepancy between the two jobs.
    """
    weighted_rentals = skewed_join(rentals, user_copies(users), "user_id", "left")
    for role in LOCATION_ROLES:
        weighted_rentals = with_location_multiplicity(weighted_rentals, locations, role)
    location_multiplicity = F.col("pickup_copies") * F.col("dropoff_copies")
    vehicle_totals = weighted_rentals.groupBy(
        "vehicle_id",
        null_to_zero(F.when(is_valid_row(USER_RENTALS_RULE), F.col("copies"))).alias(
            "user_copies"
        ),
        null_to_zero(
            F.when(is_valid_row(FLEET_RENTALS_RULE), location_multiplicity)
        ).alias("location_copies"),
    ).agg(
        F.count("*").alias("rentals"),
        F.sum(F.when(~F.isnan("total_amount"), F.col("total_amount"))).alias(
            "raw_revenue"
        ),
    )
    fleet_multiplicity = (F.col("location_copies") * null_to_zero("copies")).alias(
        "fleet_copies"
    )
    return (
        vehicle_totals.join(count_vehicle_records(vehicles), "vehicle_id", "left")
        .groupBy("user_copies", fleet_multiplicity)
        .agg(
            F.sum("rentals").alias("rentals"),
            sum_or_zero("raw_revenue").alias("raw_revenue"),
        )
        .withColumns(
            {
                f"{job}_job_revenue": F.col("raw_revenue") * F.col(f"{job}_copies")
                for job in ("user", "fleet")
            }
        )
    )
