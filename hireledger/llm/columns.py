"""Column expressions for text processing and row hashing."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from hireledger.llm.arrays import find_run_offsets

CHUNK_BYTES = 2**20
_BYTES_PER_ROW = 256


def utf8(text: Column | str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(text, F.lit("")).cast("binary")


def content_hash(*columns: Column | str) -> Column:
    """Return a null-safe 128-bit hash of the columns. It is never null, so it is safe to use as a join key."""
    hash_inputs = [expr for column in columns for expr in (F.isnull(column), column)]
    hex_hashes = (
        F.lpad(F.hex(F.xxhash64(F.lit(salt), *hash_inputs)), 16, "0")
        for salt in range(2)
    )
    return F.unhex(F.concat(*hex_hashes))


def chunks(cells: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of about `chunk_bytes` over a binary array to limit memory use. Values are never split."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(cells).to_numpy() + _BYTES_PER_ROW, dtype=np.int64
    )
    return (
        slice(start, end)
        for start, end in pairwise(
            find_run_offsets(cumulative_bytes // chunk_bytes).tolist()
        )
    )


def map_text_batches(
    batch_fn: Callable[[list[bytes]], pa.Array],
    return_type: str,
    text: Column | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Build a `return_type` column by applying `batch_fn` to whole texts in batches of about `chunk_bytes`."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        results = [
            batch_fn(texts[chunk].to_pylist()).cast(arrow_type)
            for chunk in chunks(texts, chunk_bytes)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    # Mark the UDF nondeterministic so Spark does not inline and re-evaluate it in every filter on its result.
    return F.arrow_udf(process_batch, spark_type).asNondeterministic()(utf8(text))
