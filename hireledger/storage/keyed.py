"""Merge-on-read tables with one current row per key, whose update cost scales with batch size, not table size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hireledger.functions.values import all_of, any_of, has
from hireledger.operators.rows import first_per_key, desc_nulls_last_order
from hireledger.sources.feeds import BIGINT, BOOLEAN, build_schema
from hireledger.storage.batches import BatchTable
from hireledger.storage.scratch import stage

# Beyond this many keys, a lookup hits most buckets, so an IN filter would prune very little.
_MAX_IN_LIST_KEYS = 1_000


class KeyedTable:
    """A merge-on-read table with one current row per key, where each batch writes only its own rows.

    The row from the latest batch is current. If `version` columns are given, the row with the highest
    version is current instead, so batches can arrive out of order and be written without reading the table.

    Reads merge later batches onto the oldest (base) batch. Beyond `max_changes` batches, the latest are compacted.

    Null keys are supported unless the table is `bucketed`. A bucketed table requires non-null keys, and its
    first and compacted batches are bucketed by the first key column. Small lookups read only the matching
    buckets, and no lookup shuffles the bulk of the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        version: Sequence[str] = (),
        max_changes: int = 32,
        bucketed: bool = False,
    ):
        self.columns = schema.fieldNames()
        self.keys = list(keys)
        self._version = list(version)
        self._bucketed = bucketed
        log_schema = build_schema(*schema, _sequence=BIGINT, _removed=BOOLEAN)
        self._log = BatchTable(
            spark, path, log_schema, self.keys[0] if bucketed else None, max_changes
        )

    @property
    def batches(self) -> list[str]:
        """The names of the applied upserts, oldest first."""
        return self._log.batches

    def initialize(self, df: DataFrame) -> None:
        """Load the initial rows into a new table. Does nothing if the table already has commits."""
        if not self._log.commits:
            self._log.replace(self._numbered(df.withColumn("_removed", F.lit(False))))

    def upsert(self, batch: str, df: DataFrame, removed: Column | None = None) -> None:
        """Upsert `df`, which must have one row per key, and delete the keys of rows where `removed` is true."""
        changes_df = df.withColumn(
            "_removed", F.lit(False) if removed is None else removed
        )
        self._log.append(batch, self._numbered(changes_df), self._merged)

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally restricted to those matching the key columns in `among`."""
        return (
            self._combined(self._log.live, among)
            .filter(~F.col("_removed"))
            .select(self.columns)
        )

    def with_stored(self, df: DataFrame) -> DataFrame:
        """Add a `stored` struct column containing the current row for each key, or null for a new key.

        The input is staged so that Spark can broadcast its keys to filter the table if they are few enough.
        """
        if self._log.commits:
            df = stage(df)
        stored_df = self.read(among=df.select(self.keys)).select(
            F.struct(*self.columns).alias("stored")
        )
        return df.join(stored_df, self._same_key(self.keys, "stored"), "left")

    def upserted_by(self, batch: str) -> DataFrame:
        """Return the rows inserted or updated by `batch`, as originally written."""
        return self._log.read([batch]).filter(~F.col("_removed")).select(self.columns)

    def superseded_folders(self) -> list[str]:
        """Return the folders superseded by compaction, which a retention policy may delete."""
        return self._log.superseded_folders()

    def _numbered(self, df: DataFrame) -> DataFrame:
        return df.withColumn("_sequence", F.lit(len(self._log.commits)))

    def _merged(self, batches: list[str]) -> DataFrame:
        """Merge batches for compaction, retaining tombstones while an older batch may still contain their keys."""
        merged_df = self._numbered(self._combined(batches))
        return (
            merged_df.filter(~F.col("_removed"))
            if batches == self._log.live
            else merged_df
        )

    def _combined(
        self, batches: Sequence[str], among: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest version of each key in `batches`, including tombstones."""
        base_df, changes_df = self._log.read(batches[:1]), self._log.read(batches[1:])
        if among is not None and batches:
            key_filter = self._listed(among)
            base_df, changes_df = (
                self._filter(df.filter(key_filter), among, "left_semi")
                for df in (base_df, changes_df)
            )
        return self._laid_over(base_df, changes_df) if batches[1:] else base_df

    def _listed(self, among: DataFrame) -> Column:
        """Return an IN filter for bucket pruning, or a no-op filter if unbucketed or there are too many keys."""
        if self._bucketed:
            key_rows = among.select(self.keys[0]).distinct().take(_MAX_IN_LIST_KEYS + 1)
            if len(key_rows) <= _MAX_IN_LIST_KEYS:
                return F.col(self.keys[0]).isin([key for (key,) in key_rows])
        return F.lit(True)

    def _laid_over(self, base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Apply changes to the base batch. Only changed keys are sorted; other base rows pass through."""
        changed_keys_df = changes_df.select(self.keys)
        candidates_df = changes_df
        if self._version:
            versioned_df = base_df.filter(any_of(map(has, self._version)))
            candidates_df = candidates_df.unionByName(
                self._filter(versioned_df, changed_keys_df, "left_semi")
            )
        latest_df = first_per_key(
            candidates_df, self.keys, desc_nulls_last_order(*self._version, "_sequence")
        )
        return self._filter(base_df, changed_keys_df, "left_anti").unionByName(
            latest_df
        )

    def _same_key(self, keys: Sequence[str], struct_name: str) -> Column:
        # Spark cannot use bucketing for a null-safe join.
        pairs = ((F.col(key), F.col(f"{struct_name}.{key}")) for key in keys)
        return all_of(
            left == right if self._bucketed else left.eqNullSafe(right)
            for left, right in pairs
        )

    def _filter(self, df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
        return df.join(
            keys_df.select(F.struct(*keys_df.columns).alias("_key")),
            self._same_key(keys_df.columns, "_key"),
            how,
        )


def is_newer(*version: str) -> Column:
    """Check if a `with_stored` row has a new key or a higher version than the stored row. Nulls sort lowest."""
    stored_version = F.struct(*(F.col(f"stored.{column}") for column in version))
    return F.col("stored").isNull() | (F.struct(*version) > stored_version)
