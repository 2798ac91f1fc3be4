"""Load uploaded rental files into a table, and upsert the other feeds' uploads into current-state tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireledger.functions.times import to_epoch_seconds
from hireledger.operators.rows import first_per_key, desc_nulls_last_order
from hireledger.operators.validation import is_valid_row, rejected
from hireledger.session import run_concurrently
from hireledger.sources import feeds
from hireledger.sources.feeds import (
    BIGINT,
    BOOLEAN,
    INT,
    RENTALS,
    TEXT,
    TIMESTAMP,
    ValidationRule,
    build_schema,
)
from hireledger.storage.batches import ProcessedInputLog
from hireledger.storage.keyed import KeyedTable
from hireledger.storage.scratch import scratch_scope, stage
from hireledger.storage.warehouse import Warehouse
from hireledger.uploads.records import check_headers, get_rejected_files, parse_records

RENTAL_FILE_COLUMNS = ("rental_id", "vehicle_id", "total_amount")

_LINEAGE_SCHEMA = build_schema(uploaded_at=TIMESTAMP, file_path=TEXT, record_number=INT)
_FILE_LOG_SCHEMA = build_schema(
    file_path=TEXT, uploaded_at=TIMESTAMP, accepted=BOOLEAN, missing_columns=TEXT
)
_VERSION_COLUMNS = ("recorded_at", *_LINEAGE_SCHEMA.names)


def load_rentals(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write the records of all accepted rental files to `loaded_rentals`, each with its source file path.

    Files missing the rental id, vehicle id or amount column are listed in `refused_rental_files` instead.
    """
    checked_files = check_headers(files, RENTALS, RENTAL_FILE_COLUMNS)
    records = parse_records(checked_files, RENTALS).select(
        "file_path", *RENTALS.columns
    )
    loaded_rentals, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.save("loaded_rentals", records),
        lambda: warehouse.save(
            "refused_rental_files", get_rejected_files(checked_files)
        ),
    )
    return loaded_rentals


@dataclass(frozen=True)
class UploadMerge:
    """Upserts uploads into the table `current_<subject>s`, keeping one row per key that passes `rule`.

    Each key keeps its last valid record from the latest upload, falling back to its highest-sorting exported row.
    If the feed has its own timestamp column, `dated_by`, the latest record is kept regardless of source.
    An older record never overwrites a newer one, so merges are idempotent and independent of file order.
    """

    subject: str
    rule: ValidationRule
    dated_by: str | None = None

    @property
    def job(self) -> str:
        return f"{self.subject}_merge"

    def table(self, warehouse: Warehouse) -> KeyedTable:
        feed = self.rule.feed
        path = warehouse.path(f"current_{self.subject}s")
        schema = build_schema(*feed.schema, *_LINEAGE_SCHEMA, recorded_at=BIGINT)
        return KeyedTable(
            warehouse.spark, path, schema, [feed.key], _VERSION_COLUMNS, bucketed=True
        )

    def run(
        self, export_df: DataFrame, files: DataFrame, warehouse: Warehouse
    ) -> DataFrame:
        """Merge the feed's files into the table, initializing it from `export_df` if needed, and return it.

        Only unprocessed files are parsed. Incomplete rows are deduplicated and quarantined, and files with
        missing header columns are listed in `refused_<subject>_files`. `file_path` is each row's source
        file, or null for rows from the initial export.
        """
        spark = warehouse.spark
        feed = self.rule.feed
        table = self.table(warehouse)
        file_log = ProcessedInputLog(
            spark, warehouse.path(f"merged_{self.subject}_files"), _FILE_LOG_SCHEMA
        )
        if not table.batches:
            null_lineage = dict.fromkeys(_LINEAGE_SCHEMA.names, F.lit(None))
            run_concurrently(
                spark,
                lambda: table.initialize(
                    self._winners(export_df, *feed.columns).withColumns(null_lineage)
                ),
                lambda: warehouse.quarantine(
                    self.job, feed, "export", rejected(export_df, self.rule)
                ),
            )
        with scratch_scope():
            new_files = file_log.others(files.filter(F.col("feed") == feed.name))
            if not new_files.isEmpty():
                self._merge(
                    check_headers(new_files, feed, self.rule.required),
                    table,
                    file_log,
                    warehouse,
                )
        warehouse.save(
            f"refused_{self.subject}_files", get_rejected_files(file_log.table.read())
        )
        return table.read().select(*feed.columns, "file_path")

    def _merge(
        self,
        files: DataFrame,
        table: KeyedTable,
        file_log: ProcessedInputLog,
        warehouse: Warehouse,
    ) -> None:
        feed = self.rule.feed
        records = stage(parse_records(files, feed))
        rejected_df = rejected(records.select(feed.columns), self.rule)
        if previous_batches := file_log.table.batches:
            rejected_df = rejected_df.subtract(
                warehouse.dead_letters(self.job, feed, *previous_batches)
            )
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.quarantine(
                self.job, feed, file_log.next_batch, rejected_df
            ),
            lambda: table.upsert(
                f"batch-{len(table.batches)}",
                self._winners(records, *_LINEAGE_SCHEMA.names),
            ),
        )
        file_log.record(files)

    def _winners(self, df: DataFrame, *tie_breakers: str) -> DataFrame:
        recorded_at = to_epoch_seconds(self.dated_by) if self.dated_by else F.lit(None)
        valid_df = df.filter(is_valid_row(self.rule)).withColumn(
            "recorded_at", recorded_at
        )
        return first_per_key(
            valid_df,
            [self.rule.feed.key],
            desc_nulls_last_order("recorded_at", *tie_breakers),
        )


USER_MERGE = UploadMerge("user", feeds.USERS_RULE)
VEHICLE_MERGE = UploadMerge(
    "vehicle", feeds.VEHICLES_RULE, dated_by="last_update_timestamp"
)
LOCATION_MERGE = UploadMerge("location", feeds.LOCATIONS_RULE)
