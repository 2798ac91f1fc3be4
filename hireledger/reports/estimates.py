"""Approximate aggregates using mergeable sketches, so each task shuffles a bounded-size summary instead of rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hireledger.functions.times import utc_month
from hireledger.functions.values import has, is_finite
from hireledger.operators.skew import skewed_join
from hireledger.plans.rentals import filter_valid_start
from hireledger.storage.scratch import stage

# Standard errors: 1.1% for distinct counts (HLL and theta) and about 0.03% for ranks (KLL).
_LOG_DISTINCT_SKETCH_SIZE = 13
_QUANTILE_SKETCH_SIZE = 4_096
# Limits overestimation to about a third of the minimum reported count.
_COUNTERS_PER_REPORTED_ITEM = 10
_SKETCH_MERGE_BUCKETS = 64


def _hash_id(column: str) -> Column:
    """Hash a non-null id to a long, because the sketches ignore empty strings."""
    return F.when(has(column), F.xxhash64(column))


def _sketch_merge_bucket() -> Column:
    """Return a salt that distributes a group's partial sketches across several tasks before the final merge."""
    return F.pmod(F.spark_partition_id(), F.lit(_SKETCH_MERGE_BUCKETS)).alias("merger")


def renter_sketches(rentals: DataFrame) -> DataFrame:
    """Count rentals and build HyperLogLog sketches of users and vehicles per pickup location and month."""
    return (
        filter_valid_start(rentals.filter(has("pickup_location")))
        .groupBy("pickup_location", utc_month("start").alias("month"))
        .agg(
            F.count("*").alias("rentals"),
            F.hll_sketch_agg(_hash_id("user_id"), _LOG_DISTINCT_SKETCH_SIZE).alias(
                "users"
            ),
            F.hll_sketch_agg(_hash_id("vehicle_id"), _LOG_DISTINCT_SKETCH_SIZE).alias(
                "vehicles"
            ),
        )
    )


def estimate_unique_renters(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users and vehicles from `renter_sketches`; a null location or month marks a total."""
    return sketches.cube("pickup_location", "month").agg(
        F.sum("rentals").alias("rentals"),
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("unique_users"),
        F.hll_sketch_estimate(F.hll_union_agg("vehicles")).alias("unique_vehicles"),
    )


def estimate_amount_quantiles(
    rentals: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate amount percentiles per pickup location; a null location marks the overall rollup row."""
    merged_sketches = (
        rentals.filter(has("pickup_location") & is_finite("total_amount"))
        .groupBy("pickup_location", _sketch_merge_bucket())
        .agg(
            F.count("*").alias("rentals"),
            F.kll_sketch_agg_float("total_amount", _QUANTILE_SKETCH_SIZE).alias(
                "amounts"
            ),
        )
        .rollup("pickup_location")
        .agg(
            F.sum("rentals").alias("rentals"),
            F.kll_merge_agg_float("amounts", _QUANTILE_SKETCH_SIZE).alias("amounts"),
        )
    )
    quantiles = (
        F.kll_sketch_get_quantile_float("amounts", F.lit(p / 100)).alias(f"p{p}")
        for p in percentiles
    )
    return merged_sketches.select("pickup_location", "rentals", *quantiles)


def estimate_heavy_hitters(
    rentals: DataFrame, support_denominator: int = 1_000
) -> DataFrame:
    """Find the users, vehicles and routes that account for at least 1 / `support_denominator` of rentals.

    The frequent-items sketch never undercounts, so there are no false negatives, but items just below the
    threshold may be included.
    """
    max_items_tracked = F.lit(support_denominator * _COUNTERS_PER_REPORTED_ITEM)
    items = rentals.select(
        F.col("user_id").alias("user"),
        F.col("vehicle_id").alias("vehicle"),
        F.concat("pickup_location", F.lit(">"), "dropoff_location").alias("route"),
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_items_tracked
    )
    return (
        items.unpivot([], items.columns, "dimension", "item")
        .filter(has("item"))
        .groupBy("dimension", _sketch_merge_bucket())
        .agg(
            F.count("*").alias("total_rentals"),
            F.call_function(
                "approx_top_k_accumulate", F.col("item"), max_items_tracked
            ).alias("sketch"),
        )
        .groupBy("dimension")
        .agg(
            F.sum("total_rentals").alias("total_rentals"),
            F.call_function(
                "approx_top_k_estimate", merged_sketch, max_items_tracked
            ).alias("frequent"),
        )
        .select(
            "dimension",
            F.inline("frequent").alias("item", "estimated_rentals"),
            "total_rentals",
        )
        .filter(
            F.col("estimated_rentals") * support_denominator >= F.col("total_rentals")
        )
    )


def estimate_renter_overlap(rentals: DataFrame, locations: DataFrame) -> DataFrame:
    """Estimate customer union and intersection sizes for each pair of pickup states using theta sketches."""
    log_sketch_size = _LOG_DISTINCT_SKETCH_SIZE
    location_states = (
        locations.filter(has("state"))
        .groupBy(F.col("location_id").alias("pickup_location"))
        .agg(F.min("state").alias("state"))
    )
    # Aggregate to one row per state, then number the rows so each can be joined to all preceding ones.
    sketches = stage(
        skewed_join(rentals.filter(has("user_id")), location_states, "pickup_location")
        .groupBy("state", _sketch_merge_bucket())
        .agg(F.theta_sketch_agg(_hash_id("user_id"), log_sketch_size).alias("users"))
        .groupBy("state")
        .agg(F.theta_union_agg("users", log_sketch_size).alias("users"))
        .withColumn("number", F.row_number().over(Window.orderBy("state")))
    )
    right_sketches = sketches.filter(F.col("number") > 1).select(
        F.col("state").alias("state_b"),
        F.col("users").alias("users_b"),
        F.explode(F.sequence(F.lit(1), F.col("number") - 1)).alias("number"),
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("users", "users_b", log_sketch_size)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("users", "users_b")
    )
    return sketches.join(right_sketches, "number").select(
        F.col("state").alias("state_a"),
        "state_b",
        union_size.alias("either_users"),
        F.least(intersection_size, union_size).alias("shared_users"),
    )
