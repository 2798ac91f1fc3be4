"""Ingestion job: consolidate the export, uploads and deliveries into one row per rental, with monthly totals."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireledger.functions.times import utc_month
from hireledger.functions.values import is_finite
from hireledger.jobs.runs import NO_RETRY, FailureCallback, Retry, recorded_run
from hireledger.operators.rows import (
    first_per_key,
    desc_nulls_last_order,
    union_all,
    with_epoch_seconds,
)
from hireledger.operators.validation import replace_empty_with_null, is_valid_row
from hireledger.session import run_concurrently
from hireledger.sources.feeds import DELIVERIES, RENTALS, USER_RENTALS_RULE
from hireledger.storage.catalog import register, read_registered_table
from hireledger.storage.published import MONTHLY_TOTALS
from hireledger.storage.scratch import stage
from hireledger.storage.warehouse import Warehouse
from hireledger.uploads.records import check_headers, get_rejected_files, parse_records

JOB, STAGE = "consolidation", "consolidation_job"


def get_latest_versions(
    exported: DataFrame, uploaded: DataFrame, delivered: DataFrame
) -> DataFrame:
    """Return the most recently received version of each rental, treating the export as the oldest source.

    On equal timestamps, a delivery takes precedence over an upload. Remaining ties are broken by `delivery_id`,
    `file_path`, `record_number` and then the rental's non-key columns, all descending.
    """
    versions = union_all(
        [exported, uploaded.withColumnRenamed("uploaded_at", "received_at"), delivered]
    )
    sort_order = desc_nulls_last_order(
        "received_at", "delivery_id", "file_path", "record_number", *RENTALS.columns[1:]
    )
    return first_per_key(versions, ["rental_id"], sort_order).select(RENTALS.columns)


def compute_monthly_totals(rentals: DataFrame) -> DataFrame:
    """Aggregate revenue, average value, rental count, and distinct users and vehicles by UTC start month.

    Rentals with an unparseable start time are grouped under a null month.
    """
    rentals_by_month = with_epoch_seconds(rentals, start="rental_start_time").groupBy(
        utc_month("start").alias("month")
    )
    return rentals_by_month.agg(
        F.sum("total_amount").alias("total_revenue"),
        F.avg("total_amount").alias("avg_transaction_value"),
        F.count("*").alias("rentals"),
        F.count_distinct("user_id").alias("unique_users"),
        F.count_distinct("vehicle_id").alias("unique_vehicles"),
    )


def consolidate_rentals(
    exported: DataFrame,
    files: DataFrame,
    deliveries: DataFrame,
    warehouse: Warehouse,
    run_date: str,
    retry: Retry = NO_RETRY,
    on_failure: FailureCallback | None = None,
) -> DataFrame:
    """Save the latest valid rentals, publish and register monthly totals, and return the totals from the catalog.

    Invalid rows are filtered out before deduplication and quarantined, so a rental falls back to an earlier
    valid version. Each output overwrites its own directory, so reruns are idempotent. Each attempt is recorded in
    the warehouse's `run_history`, and `on_failure(stage, error)` is called once if the job fails permanently.
    """
    with recorded_run(warehouse, run_date, retry, on_failure) as run:
        run.alone(
            STAGE,
            partial(_consolidate, exported, files, deliveries, warehouse, run_date),
        )
    return read_registered_table(warehouse, MONTHLY_TOTALS, run_date).select(
        MONTHLY_TOTALS.schema.names
    )


def _consolidate(
    exported: DataFrame,
    files: DataFrame,
    deliveries: DataFrame,
    warehouse: Warehouse,
    run_date: str,
) -> None:
    is_valid = is_valid_row(USER_RENTALS_RULE) & is_finite("total_amount")
    checked_files = check_headers(files, RENTALS, USER_RENTALS_RULE.required)
    uploaded = stage(parse_records(checked_files, RENTALS))
    sources = [
        ("export", RENTALS, exported),
        ("uploads", RENTALS, uploaded),
        ("deliveries", DELIVERIES, deliveries),
    ]
    latest_versions = get_latest_versions(
        *(df.filter(is_valid) for _, _, df in sources)
    )
    consolidated_rentals, *_ = run_concurrently(
        warehouse.spark,
        partial(warehouse.save, "consolidated_rentals", latest_versions),
        partial(
            warehouse.save,
            "refused_consolidation_files",
            get_rejected_files(checked_files),
        ),
        *(
            partial(
                warehouse.quarantine,
                JOB,
                feed,
                name,
                replace_empty_with_null(df.filter(~is_valid)),
            )
            for name, feed, df in sources
        ),
    )
    warehouse.publish(
        MONTHLY_TOTALS, compute_monthly_totals(consolidated_rentals), run_date
    )
    register(warehouse, MONTHLY_TOTALS, run_date)
