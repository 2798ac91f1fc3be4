"""Exact order statistics for groups of any size.

Spark's exact `percentile` and `median` hold a group's values in one task's memory. This module first
uses a histogram to find the narrow bin containing each target rank, then sorts only that bin's distinct values.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hireledger.functions.values import any_of
from hireledger.storage.scratch import stage

# Adjacent bins differ by about three percent.
_BINS_PER_LOG_UNIT = 32
_MAX_BROADCAST_BINS = 500_000


def lower_middle(size: Column) -> Column:
    return F.floor((size + 1) / 2)


def upper_middle(size: Column) -> Column:
    return F.floor(size / 2) + 1


def get_values_at_ranks(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    **positions: Callable[[Column], Column],
) -> DataFrame:
    """Return one row per group with the value at each named rank, in ascending order of `value`.

    Each entry in `positions` maps the group size to a 1-based rank. Keys must not be null. Null values are
    ignored and all others must be finite. The input is scanned twice, so stage it if it is expensive to compute.
    """
    bin_number = F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BINS_PER_LOG_UNIT)
    binned = rows.filter(F.col(value).isNotNull()).select(
        *keys, value, bin_number.alias("_bin")
    )
    count = F.col("count")

    group_window = Window.partitionBy(*keys)
    histogram = binned.groupBy(*keys, "_bin").count()
    histogram = histogram.withColumns(
        {
            "_before": F.sum(count).over(group_window.orderBy("_bin")) - count,
            "_size": F.sum(count).over(group_window),
        }
    )

    def contains_rank(rank_fn: Callable[[Column], Column]) -> Column:
        return rank_fn(F.col("_size")).between(
            F.col("_before") + 1, F.col("_before") + count
        )

    target_bins = stage(
        histogram.filter(any_of(map(contains_rank, positions.values()))).drop("count")
    )

    # Broadcast a small set of bins to filter during the scan. Otherwise, aggregating first avoids a skewed join.
    if target_bins.count() <= _MAX_BROADCAST_BINS:
        binned = binned.join(F.broadcast(target_bins), [*keys, "_bin"], "left_semi")
    candidates = (
        binned.groupBy(*keys, "_bin", value).count().join(target_bins, [*keys, "_bin"])
    )
    bin_window = Window.partitionBy(*keys, "_bin").orderBy(value)
    return (
        candidates.withColumn(
            "_before", F.col("_before") + F.sum(count).over(bin_window) - count
        )
        .groupBy(*keys)
        .agg(
            *(
                F.max(F.when(contains_rank(rank_fn), F.col(value))).alias(name)
                for name, rank_fn in positions.items()
            )
        )
    )
