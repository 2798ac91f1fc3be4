"""Shuffle documents within queues and compute their cumulative offsets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireledger.operators.ordered import (
    RunningAggregate,
    with_running_aggregates_in_slices,
)
from hireledger.operators.rows import count_row_occurrences
from hireledger.session import get_shuffle_partitions

_COPIES_PER_TASK = 2**16


def assign_queue_positions(df: DataFrame, seed: int) -> DataFrame:
    """Shuffle the rows of each `queue` and add `position`, the total `size` of the preceding rows.

    A row's `key` must determine its other columns. Rows with the same key are numbered in `copy` and shuffled
    independently. The order depends only on the keys and the seed. The prefix sum is computed in slices of that
    order, so no task has to process an entire queue.
    """
    last_copy = F.col("copies") - 1
    copy_batches = count_row_occurrences(df).withColumn(
        "lot", F.explode(F.sequence(F.lit(0), last_copy, F.lit(_COPIES_PER_TASK)))
    )
    copy_ids = F.sequence(
        "lot", F.least(F.col("lot") + _COPIES_PER_TASK - 1, last_copy)
    )
    copies = copy_batches.repartition("key", "lot").select(
        *df.columns, F.explode(copy_ids).alias("copy")
    )

    slice_bits = get_shuffle_partitions(df.sparkSession).bit_length()
    hashed = copies.withColumn("draw", F.xxhash64(F.lit(seed), "key", "copy"))
    sliced = hashed.withColumn("_slice", F.shiftright("draw", 64 - slice_bits))
    with_positions = with_running_aggregates_in_slices(
        sliced,
        ["queue"],
        ["draw", "key", "copy"],
        position=RunningAggregate(F.sum, F.col("size")),
    )
    return with_positions.fillna({"position": 0}).drop("draw")
