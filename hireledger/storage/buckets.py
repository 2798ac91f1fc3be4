"""Bucketed Parquet storage, so that joins on the bucket key shuffle only the other side.

Spark supports bucketing only through catalog tables, so a temporary table is created whenever a folder is
written or opened. The table is external, so dropping it does not delete the files.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hireledger.operators.rows import estimate_size_bytes
from hireledger.session import get_shuffle_partitions
from hireledger.storage.files import StoragePath

_MIN_BUCKET_BYTES = 4 * 2**20


def choose_bucket_count(df: DataFrame) -> int:
    """Choose one bucket per shuffle partition, or as few as one per core to avoid small files."""
    spark = df.sparkSession
    max_buckets = max(
        spark.sparkContext.defaultParallelism,
        estimate_size_bytes(df) // _MIN_BUCKET_BYTES,
    )
    return min(max_buckets, get_shuffle_partitions(spark))


class BucketSpec(NamedTuple):
    """A layout of `number` bucket files, hashed by `key`. Reads must use the same spec as the write.

    Each file is sorted by the key, so filters on the key can also skip most of the file.
    """

    number: int
    key: str

    def write(self, df: DataFrame, folder: str) -> None:
        location = StoragePath(df.sparkSession, folder).qualified()
        writer = (
            df.repartition(self.number, self.key)
            .write.bucketBy(self.number, self.key)
            .sortBy(self.key)
        )
        with _temporary_table(df.sparkSession) as table:
            writer.saveAsTable(table, "parquet", "overwrite", path=location)

    def read(self, spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
        with _temporary_table(spark) as table:
            spark.sql(
                f"CREATE TABLE {table} ({schema.toDDL()}) USING parquet "
                f"CLUSTERED BY ({self.key}) INTO {self.number} BUCKETS "
                f"LOCATION {StoragePath(spark, folder).sql_literal()}"
            )
            return spark.table(table)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    name = f"default.hireledger_buckets_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
