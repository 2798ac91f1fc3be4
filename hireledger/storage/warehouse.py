"""The warehouse root directory and the layout of all job outputs under it.

    <root>/<table>/<run date partition>/...         published tables
    <root>/<name>/                                  other result tables and saved models
    <root>/dead_letter/<job>/<dataset>/<run>/       rejected rows, as CSV
    <root>/drafts/                                  staging directories for in-progress writes
    <root>/superseded/<folder>-<id>/                previous versions replaced by a rerun

A write overwrites one of these directories and never the root, so reruns neither duplicate rows nor
affect another date, job or table. The old directory stays in place until the new one is complete.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireledger.functions.times import run_date_or_today
from hireledger.session import run_concurrently
from hireledger.sources.csv_files import read_written_csv, write_csv
from hireledger.sources.feeds import Feed
from hireledger.storage.files import (
    StoragePath,
    validate_folder_name,
    replacing,
    write_or_replace,
)
from hireledger.storage.published import PublishedTable
from hireledger.storage.scratch import new_scratch_path

DEFAULT_DATABASE = "hireledger"

_MAX_FOLDER_WRITERS = 64


def dead_letter_folder_name(run_date: str) -> str:
    """Return the dead-letter directory name for a run date."""
    return f"execution_date={run_date_or_today(run_date)}"


def _date_partition_path(table: PublishedTable, run_date: str) -> str:
    return f"{table.name}/{table.date_column}={run_date_or_today(run_date)}"


@dataclass(frozen=True)
class Warehouse:
    """An output directory at `root`, whose published tables are registered in the catalog's `database`."""

    spark: SparkSession
    root: str
    database: str = DEFAULT_DATABASE

    @classmethod
    def at(cls, spark: SparkSession, root: str | None = None) -> "Warehouse":
        """Return a warehouse with its own database. `root` defaults to a new shared scratch directory."""
        root = root or new_scratch_path(spark)
        return cls(
            spark, root, f"{DEFAULT_DATABASE}_{sha256(root.encode()).hexdigest()[:12]}"
        )

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def date_path(self, table: PublishedTable, run_date: str) -> str:
        return self.path(_date_partition_path(table, run_date))

    def run_dates(self, table: PublishedTable) -> list[str]:
        """List a table's published run dates, oldest first."""
        prefix = f"{table.date_column}="
        dir_names = StoragePath(self.spark, self.path(table.name)).children()
        return [
            dir_name.removeprefix(prefix)
            for dir_name in dir_names
            if dir_name.startswith(prefix)
        ]

    def publish(self, table: PublishedTable, df: DataFrame, run_date: str) -> None:
        """Overwrite a table's run date partition, dropping any subpartitions that no longer have rows."""
        self.publish_together({table: df}, run_date)

    def publish_together(
        self, tables: Mapping[PublishedTable, DataFrame], run_date: str
    ) -> None:
        """Overwrite one run date partition in several tables, updating either all of them or none.

        The tables are written to staging directories first. These are swapped in only after every write
        completes, and the previous partitions are kept under `superseded`.
        """
        with replacing(self.spark, self.root) as staging:
            paths = {
                table: staging.of(_date_partition_path(table, run_date))
                for table in tables
            }
            writes = (
                partial(self.write_draft, table, df, paths[table])
                for table, df in tables.items()
            )
            run_concurrently(self.spark, *writes)

    def write_draft(
        self, table: PublishedTable, df: DataFrame, staging_path: str
    ) -> None:
        """Write one run date partition to a new staging directory that is not visible to readers."""
        partition_columns = table.partitions.names[1:]
        df = df.drop(table.date_column)
        if partition_columns:
            num_partitions = min(
                self.spark.sparkContext.defaultParallelism, _MAX_FOLDER_WRITERS
            )
            df = df.repartition(num_partitions, *partition_columns)
        df.write.partitionBy(*partition_columns).parquet(staging_path)

    def publish_dates(self, table: PublishedTable, df: DataFrame) -> None:
        """Overwrite the partition for each `execution_date` in `df`. The table must be partitioned by date only."""
        if len(table.partitions) > 1:
            raise ValueError(
                f"{table.name} has folders below its dates; publish it one date at a time"
            )
        writer = df.withColumn(
            table.date_column, F.col("execution_date")
        ).write.partitionBy(table.date_column)
        with replacing(self.spark, self.root) as staging:
            staged = Warehouse(self.spark, staging.root)
            writer.parquet(staged.path(table.name))
            staging.names.extend(
                _date_partition_path(table, run_date)
                for run_date in staged.run_dates(table)
            )

    def history(self, table: PublishedTable) -> DataFrame:
        """Read all run dates of a table. The explicit schema keeps partition values such as `007` as strings."""
        return self.spark.read.schema(table.stored_schema).parquet(
            self.path(table.name)
        )

    def published(self, table: PublishedTable, run_date: str) -> DataFrame:
        """Read the job's output columns for one run date, without listing the other partitions."""
        reader = self.spark.read.schema(table.stored_schema).option(
            "basePath", self.path(table.name)
        )
        return reader.parquet(self.date_path(table, run_date)).select(
            table.schema.names
        )

    def replace(self, name: str, write: Callable[[str], None]) -> str:
        """Replace the directory `name` with the output of `write(staging_path)` and return its final path."""
        return write_or_replace(
            self.spark, self.root, validate_folder_name(name), write
        )

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the unpartitioned Parquet table `name` and read it back."""
        path = self.replace(name, df.write.parquet)
        return self.spark.read.schema(df.schema).parquet(path)

    def quarantine(
        self, job: str, feed: Feed, run_id: str, rejected_df: DataFrame
    ) -> None:
        """Overwrite a feed's dead-letter rows for one run or batch of a job."""
        name = f"dead_letter/{validate_folder_name(job)}/{feed.name}/{validate_folder_name(run_id)}"
        write_or_replace(
            self.spark,
            self.root,
            name,
            partial(write_csv, rejected_df.select(feed.columns)),
        )

    def dead_letters(self, job: str, feed: Feed, *run_ids: str) -> DataFrame:
        """Read a feed's dead-letter rows for the given runs of a job, or for all runs by default."""
        paths = [
            self.path(f"dead_letter/{job}/{feed.name}/{run_id}")
            for run_id in run_ids or [""]
        ]
        return read_written_csv(self.spark, paths, feed.schema)
