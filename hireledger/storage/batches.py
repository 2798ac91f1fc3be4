"""Parquet tables with atomic, idempotent batch commits.

Each batch is written to its own folder and then committed with an empty marker file. Readers see only
committed batches and a committed batch is never reapplied, so a writer can safely retry after failing at
any point. Concurrent writers are not supported. This module never modifies or deletes committed folders.
"""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hireledger.operators.rows import create_literal_df, union_all
from hireledger.storage.buckets import BucketSpec, choose_bucket_count
from hireledger.storage.files import StoragePath, validate_folder_name
from hireledger.storage.scratch import stage

# A compacted batch supersedes all earlier live batches except the oldest N, where N is the captured group.
_MERGED_BATCH_PATTERN = re.compile(r"merge-\d+-spares-(\d+)")


class BatchTable:
    """An append-only table in which each named batch is committed atomically and at most once.

    When there are more than `max_live` live batches, the latest are compacted. An older batch is included only
    once later batches total at least its size, so each row is rewritten a logarithmic number of times and small
    batches never trigger a rewrite of a large table. If `bucket_key` is set, the first batch and all compacted
    batches are bucketed by it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        bucket_key: str | None = None,
        max_live: int = 32,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._bucket_key = bucket_key
        self._max_live = max_live
        # Commit markers are named <sequence>-<batch>, with a +<num_buckets> suffix for bucketed batches.
        markers = StoragePath(spark, f"{path}/_committed").children()
        parsed_markers = (
            marker.split("-", 1)[1].partition("+")
            for marker in markers
            if marker[0].isdigit()
        )
        self.commits = {
            batch: int(num_buckets or 0) for batch, _, num_buckets in parsed_markers
        }

    @property
    def batches(self) -> list[str]:
        """The names of the appended batches, oldest first."""
        return [
            batch
            for batch in self.commits
            if not _MERGED_BATCH_PATTERN.fullmatch(batch)
        ]

    @property
    def live(self) -> list[str]:
        """The appended and compacted batches that make up the current table, oldest first."""
        live_batches = []
        for batch in self.commits:
            if match := _MERGED_BATCH_PATTERN.fullmatch(batch):
                del live_batches[int(match[1]) :]
            live_batches.append(batch)
        return live_batches

    def folder(self, batch: str) -> str:
        return f"{self.path}/{validate_folder_name(batch)}"

    def superseded_folders(self) -> list[str]:
        """Return the folders superseded by compaction, which a retention policy may delete."""
        live_batches = self.live
        return [
            self.folder(batch) for batch in self.commits if batch not in live_batches
        ]

    def append(
        self,
        batch: str,
        df: DataFrame,
        merge_fn: Callable[[list[str]], DataFrame] | None = None,
    ) -> None:
        """Append `df` as `batch` unless already committed. Compaction combines batches with `merge_fn`, if given."""
        if batch not in self.commits:
            self._commit(batch, df, divided=not self.commits)
        if len(live_batches := self.live) > self._max_live:
            sizes = [
                StoragePath(self.spark, self.folder(name)).total_bytes()
                for name in live_batches
            ]
            num_retained = next(
                (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
                len(live_batches) - 2,
            )
            self.replace(
                (merge_fn or self.read)(live_batches[num_retained:]), num_retained
            )

    def replace(self, df: DataFrame, num_retained: int = 0) -> None:
        """Replace all live batches except the oldest `num_retained` with `df`."""
        self._commit(
            f"merge-{len(self.commits)}-spares-{num_retained}", df, divided=True
        )

    def read(self, batches: Sequence[str] | None = None) -> DataFrame:
        """Read the given batches, or the whole table by default."""
        unbucketed_paths, dfs = [], []
        for batch in self.live if batches is None else batches:
            if num_buckets := self.commits[batch]:
                dfs.append(
                    BucketSpec(num_buckets, self._bucket_key).read(
                        self.spark, self.folder(batch), self.schema
                    )
                )
            else:
                unbucketed_paths.append(self.folder(batch))
        if unbucketed_paths:
            dfs.append(self.spark.read.schema(self.schema).parquet(*unbucketed_paths))
        return union_all(dfs) if dfs else create_literal_df(self.spark, [], self.schema)

    def _commit(self, batch: str, df: DataFrame, divided: bool) -> None:
        typed_df = df.select(
            *(F.col(field.name).cast(field.dataType) for field in self.schema)
        )
        marker = f"{len(self.commits):010d}-{batch}"
        num_buckets = 0
        if divided and self._bucket_key:
            num_buckets = choose_bucket_count(typed_df)
            BucketSpec(num_buckets, self._bucket_key).write(
                typed_df, self.folder(batch)
            )
            marker += f"+{num_buckets}"
        else:
            typed_df.write.mode("overwrite").parquet(self.folder(batch))
        StoragePath(self.spark, f"{self.path}/_committed/{marker}").create_marker()
        self.commits[batch] = num_buckets


class ProcessedInputLog:
    """A log of a job's processed inputs, keyed by the first column of `schema`, that prevents reprocessing.

    A job names its output after `next_batch` and records its inputs last. If it fails in between, the
    retry gets the same batch name and overwrites the partial output.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.table = BatchTable(spark, path, schema)
        self._key = schema.names[0]

    @property
    def next_batch(self) -> str:
        return f"batch-{len(self.table.batches)}"

    def others(self, inputs_df: DataFrame) -> DataFrame:
        """Return the unprocessed inputs. Only ids are compared, to avoid shuffling the other columns."""
        if not self.table.batches:
            return inputs_df
        new_keys_df = stage(
            inputs_df.select(self._key).join(self.table.read(), self._key, "left_anti")
        )
        return stage(inputs_df.join(new_keys_df, self._key, "left_semi"))

    def record(self, inputs_df: DataFrame) -> None:
        self.table.append(self.next_batch, inputs_df)


def fingerprint(*id_columns: str) -> Column:
    """Return an aggregate that hashes a batch's unique ids, so batches with different rows get different names."""
    return F.concat_ws("-", F.count("*"), F.hex(F.bit_xor(F.xxhash64(*id_columns))))
