"""Partition buckets of any size into bounded tiles for pairwise comparison.

A bucket that fits in one task is a single tile. A larger bucket is hash-partitioned into chunks, with one tile
per pair of chunks. Every pair of rows in a bucket is compared in exactly one tile, and no tile exceeds two chunks.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireledger.llm.arrays import find_run_offsets
from hireledger.operators.skew import skewed_join
from hireledger.session import get_shuffle_partitions
from hireledger.storage.scratch import stage_compactly


def find_oversized_buckets(bucket_sizes: DataFrame, chunk_rows: int) -> DataFrame:
    """Return each `bucket` whose `count` exceeds `chunk_rows`, with the number of `chunks` it needs."""
    num_chunks = F.ceil(F.col("count") / chunk_rows).alias("chunks")
    return stage_compactly(
        bucket_sizes.filter(F.col("count") > chunk_rows).select("bucket", num_chunks)
    )


def tiled(df: DataFrame, id_col: str, oversized_buckets: DataFrame) -> DataFrame:
    """Shuffle rows into sorted tiles for `rebatch_by_tile`. `id_col` must be unique within each `bucket`.

    In a single-chunk tile, `side` is 0 and all rows are compared with each other. In a two-chunk tile it is
    -1 or 1, and only rows on opposite sides are compared. Two rows are thus compared when their sides sum to zero.
    """
    chunked = skewed_join(df, oversized_buckets, "bucket", "left").fillna({"chunks": 1})
    chunked = chunked.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    )
    chunk = F.pmod(F.xxhash64(id_col), "chunks")
    other_chunk = F.col("partner")
    tile = F.least(chunk, other_chunk) * F.col("chunks") + F.greatest(
        chunk, other_chunk
    )
    return (
        chunked.select(
            *df.columns,
            tile.alias("tile"),
            F.signum(chunk - other_chunk).cast("byte").alias("side")
        )
        .repartition(get_shuffle_partitions(df.sparkSession), "bucket", "tile")
        .sortWithinPartitions("bucket", "tile", "side")
    )


def rebatch_by_tile(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch the output of `tiled` so that no tile spans batches, yielding each batch with its tile offsets."""

    def with_offsets(batch: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
        return batch, find_run_offsets(
            batch["bucket"].to_numpy(), batch["tile"].to_numpy()
        )

    pending = []
    for batch, offsets in map(with_offsets, filter(len, batches)):
        last_tile_start = offsets[-2]
        if last_tile_start:
            yield with_offsets(pa.concat_batches([*pending, batch[:last_tile_start]]))
            pending = []
        elif pending and any(
            pending[0][key][0] != batch[key][0] for key in ("bucket", "tile")
        ):
            yield with_offsets(pa.concat_batches(pending))
            pending = []
        pending.append(batch[last_tile_start:])
    if pending:
        yield with_offsets(pa.concat_batches(pending))
