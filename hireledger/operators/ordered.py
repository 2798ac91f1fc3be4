"""Running aggregates over ordered rows, without sorting an entire key in one task.

A window function sends all rows of a key to a single task. These operators range-partition the rows into
slices instead. Each slice is aggregated to one row, a window over those few rows computes each slice's
starting value, and the slices are then scanned in parallel.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hireledger.operators.rows import estimate_size_bytes
from hireledger.operators.skew import HotKeys
from hireledger.session import get_shuffle_partitions
from hireledger.storage.scratch import stage

# Slices are hash-partitioned across tasks, so each core needs several for the load to be balanced.
_SLICES_PER_CORE = 8
_SMALLEST_SLICE_BYTES = 2**18


class RunningAggregate(NamedTuple):
    """An expression aggregated over the preceding rows with `F.sum`, `F.max` or `F.min`.

    To get the previous row, take the maximum of a struct whose leading fields are the sort columns.
    """

    combine: Callable[[Column | str], Column]
    value: Column


def _before(keys: Sequence[str], order: Sequence[Column | str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_running_aggregates_in_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **columns: RunningAggregate
) -> DataFrame:
    """Add running aggregates over each key's preceding rows, given a `_slice` column that increases with `order`.

    The aggregate of all preceding slices is prepended to each slice as a temporary carry-over row.
    """

    def aggregate_over(window: WindowSpec) -> dict[str, Column]:
        return {name: agg.combine(name).over(window) for name, agg in columns.items()}

    rows = rows.withColumns({name: agg.value for name, agg in columns.items()})
    agg_exprs = [agg.combine(name).alias(name) for name, agg in columns.items()]
    slice_aggregates = rows.groupBy(*keys, "_slice").agg(*agg_exprs)
    carry_over = slice_aggregates.withColumns(
        aggregate_over(_before(keys, ["_slice"]))
    ).withColumn("_carried", F.lit(True))
    return (
        rows.unionByName(carry_over, allowMissingColumns=True)
        .withColumns(
            aggregate_over(
                _before([*keys, "_slice"], [F.desc_nulls_last("_carried"), *order])
            )
        )
        .filter(F.col("_carried").isNull())
        .drop("_slice", "_carried")
    )


def with_running_aggregates_per_key(
    rows: DataFrame,
    hot: HotKeys,
    order: Sequence[Column | str],
    **columns: RunningAggregate
) -> DataFrame:
    """Add running aggregates over the preceding rows of the same key; each key's first row gets null.

    Hot keys go through `split_into_sorted_slices`, whose slices stay balanced even if all rows share a timestamp.
    Other keys use a regular window; `HotKeys.apply` splits the input between the two paths.
    """
    if hot.values:
        return with_running_aggregates_in_slices(
            split_into_sorted_slices(rows, [hot.column, *order]),
            [hot.column],
            order,
            **columns
        )
    window = _before([hot.column], order)
    return rows.withColumns(
        {
            name: combine(value).over(window)
            for name, (combine, value) in columns.items()
        }
    )


def split_into_sorted_slices(
    rows: DataFrame,
    order: Sequence[Column | str],
    materialize: Callable[[DataFrame], DataFrame] = stage,
) -> DataFrame:
    """Range-partition the rows by `order` into evenly sized slices, with the partition id in `_slice`.

    Spark resamples the range boundaries on every evaluation, so `materialize` saves the result to a scratch table.
    """
    spark = rows.sparkSession
    target_slices = min(
        _SLICES_PER_CORE * spark.sparkContext.defaultParallelism,
        estimate_size_bytes(rows) // _SMALLEST_SLICE_BYTES,
    )
    if target_slices > get_shuffle_partitions(spark):
        partitioned = rows.repartitionByRange(target_slices, *order)
    else:
        partitioned = rows.repartitionByRange(*order)
    return materialize(partitioned.withColumn("_slice", F.spark_partition_id()))


def with_global_running_aggregates(
    slices: DataFrame, order: Sequence[Column | str], **columns: RunningAggregate
) -> DataFrame:
    """Add aggregates over all preceding rows to `split_into_sorted_slices` output; the first row gets null."""
    return with_running_aggregates_in_slices(slices, [], order, **columns)
