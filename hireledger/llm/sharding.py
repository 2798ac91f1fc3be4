"""Split rows into contiguous shards of nearly equal size using a global prefix sum of bytes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireledger.llm.columns import content_hash, utf8
from hireledger.operators.ordered import (
    RunningAggregate,
    with_global_running_aggregates,
    split_into_sorted_slices,
)
from hireledger.storage.scratch import stage_compactly

MAX_SHARDS = 2**20


def line_bytes(text: Column | str) -> Column:
    """Return a text's size in a file: its UTF-8 byte length (0 if null) plus one terminator byte."""
    return F.length(utf8(text)).cast("long") + 1


def assign_shards(
    df: DataFrame, num_shards: int, order_by: Sequence[str], size_col: Column
) -> DataFrame:
    """Split rows sorted by `order_by` into size-balanced shards, adding a zero-based `shard` and a gapless `slot` in it.

    Rows are range-partitioned by the sort key. The partition totals give each partition's starting byte offset,
    and each row is assigned to the shard that contains its byte midpoint. A shard therefore deviates from the
    average size by at most the size of the largest row. Only each shard's first row number is broadcast, so the
    broadcast has at most `MAX_SHARDS` rows.

    Nulls sort first. Ties are broken by a row hash, and duplicate rows each get their own slot. Null or negative
    sizes count as 0. A row larger than the average shard size may leave a shard empty. Empty input returns no
    rows. All columns are preserved, except that existing `shard` and `slot` columns are overwritten.
    """
    if not 1 <= num_shards <= MAX_SHARDS:
        raise ValueError(f"shards must be between 1 and {MAX_SHARDS}")
    hashable_cols = [
        f"`{name.replace('`', '``')}`"
        for name, dtype in df.dtypes
        if "map<" not in dtype
    ]
    wrapped = df.select(
        F.struct("*").alias("row"),
        F.struct(*order_by).alias("rank"),
        F.greatest(size_col.cast("long"), F.lit(0)).alias("size"),
        content_hash(*hashable_cols).alias("content"),
        # Lets a range boundary fall between identical rows, which may be too numerous for one task.
        F.spark_partition_id().alias("origin"),
    )
    sort_keys = ["rank", "content", "origin"]
    slices = split_into_sorted_slices(wrapped, sort_keys, stage_compactly)
    total_bytes = slices.agg(F.sum("size")).first()[0] or 1

    prefix_sums = {
        "bytes_before": RunningAggregate(F.sum, F.col("size")),
        "number": RunningAggregate(F.sum, F.lit(1)),
    }
    midpoint_shard = F.expr(
        f"cast(2 * bytes_before + size as decimal(20)) * {num_shards} div {2 * total_bytes}"
    )
    sharded = with_global_running_aggregates(slices, sort_keys, **prefix_sums).fillna(
        0, list(prefix_sums)
    )
    sharded = sharded.withColumn(
        "shard", F.least(midpoint_shard, F.lit(num_shards - 1)).cast("int")
    )
    shard_starts = sharded.groupBy("shard").agg(F.min("number").alias("first"))
    output_row = (
        F.col("row")
        .withField("shard", F.col("shard"))
        .withField("slot", F.col("number") - F.col("first"))
    )
    return (
        sharded.join(F.broadcast(shard_starts), "shard")
        .select(output_row.alias("row"))
        .select("row.*")
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the output of `assign_shards` to a new directory as Parquet, partitioned by shard.

    Tasks write evenly sized slot ranges, so a large shard is split across many tasks. Within a shard, ordering
    the files by part number gives slot order.
    """
    partitioned = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    partitioned.write.partitionBy("shard").parquet(output_dir)
