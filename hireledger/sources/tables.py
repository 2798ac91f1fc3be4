"""Readers for a data directory that stores each dataset as a `<dataset>.parquet` file or folder."""

from pyspark.sql import DataFrame, SparkSession

from hireledger.sources.feeds import Feed

# By default, the named queries run as of the close of business year 2023.
DEFAULT_RUN_DATE = "2024-01-01"


def read_table(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return spark.read.schema(feed.schema).parquet(f"{data_dir}/{feed.name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *feeds: Feed) -> list[DataFrame]:
    return [read_table(spark, data_dir, feed) for feed in feeds]


def stream_table(
    spark: SparkSession, data_dir: str, feed: Feed, bytes_per_batch: int = 2**38
) -> DataFrame:
    """Stream the table's files, oldest first, processing any backlog in micro-batches of `bytes_per_batch`."""
    # The file stream source accepts a single file only as a glob, so wrap the name in braces.
    pattern = f"{data_dir}/{{{feed.name}.parquet}}"
    return (
        spark.readStream.schema(feed.schema)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(pattern)
    )
