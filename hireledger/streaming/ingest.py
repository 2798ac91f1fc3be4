"""Streaming ingestion of uploaded rental files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireledger.functions.values import null_to_zero
from hireledger.operators.validation import is_valid_row
from hireledger.session import run_concurrently
from hireledger.sources.feeds import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    RENTALS,
    TEXT,
    USER_RENTALS_RULE,
    build_schema,
)
from hireledger.storage.batches import BatchTable
from hireledger.storage.cache import cached
from hireledger.storage.warehouse import Warehouse
from hireledger.streaming.runner import Sink, run_streams
from hireledger.uploads.records import check_headers, parse_records

JOB = "file_ingest"

_FILE_LOG_SCHEMA = build_schema(
    file_path=TEXT,
    accepted=BOOLEAN,
    missing_columns=TEXT,
    valid_rows=BIGINT,
    rejected_rows=BIGINT,
    revenue=DOUBLE,
)


def ingested_rentals(warehouse: Warehouse) -> BatchTable:
    """Return the table of valid rows ingested so far, each with its source file path."""
    schema = build_schema(*RENTALS.schema, file_path=TEXT)
    return BatchTable(warehouse.spark, warehouse.path("ingested_rentals"), schema)


def ingest_rental_files(
    files: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> DataFrame:
    """Ingest each rental file once, using the customer job's validation rule, and return the file log.

    Valid rows are appended to `ingested_rentals` and invalid rows are quarantined. The log has one row
    per file, listing the missing header columns if the file was rejected.
    """
    rentals = ingested_rentals(warehouse)
    file_log = BatchTable(
        warehouse.spark, warehouse.path("ingested_files"), _FILE_LOG_SCHEMA
    )
    is_valid = is_valid_row(USER_RENTALS_RULE)

    def process_batch(batch_id: str, batch_df: DataFrame) -> None:
        checked_files = check_headers(batch_df, RENTALS, USER_RENTALS_RULE.required)
        records = parse_records(checked_files, RENTALS)
        file_stats = records.groupBy("file_path").agg(
            F.count_if(is_valid).alias("valid_rows"),
            F.count_if(~is_valid).alias("rejected_rows"),
            F.sum(F.when(is_valid, F.col("total_amount"))).alias("revenue"),
        )
        log_entries = checked_files.join(file_stats, "file_path", "left")
        log_entries = log_entries.withColumns(
            {name: null_to_zero(name) for name in file_stats.columns[1:]}
        )
        with cached(records):
            run_concurrently(
                warehouse.spark,
                lambda: rentals.append(batch_id, records.filter(is_valid)),
                lambda: warehouse.quarantine(
                    JOB, RENTALS, batch_id, records.filter(~is_valid)
                ),
            )
            file_log.append(batch_id, log_entries)

    run_streams(
        warehouse,
        JOB,
        interval,
        files=Sink(files.filter(F.col("feed") == RENTALS.name), process_batch),
    )
    return file_log.read()
