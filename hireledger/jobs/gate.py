"""Data quality gate for the user job: output is visible to readers only if it passes the job's checks."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireledger.errors import DataQualityError
from hireledger.jobs.user_job import publish_user_tables
from hireledger.operators.rows import create_literal_df
from hireledger.sources.feeds import TEXT, build_schema
from hireledger.storage.catalog import (
    is_registered,
    register_all,
    read_registered_table,
)
from hireledger.storage.published import USER_SUMMARY, USER_TABLES
from hireledger.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

PUBLISHED = "published"


def run_gated_user_job(
    rentals: DataFrame, users: DataFrame, warehouse: Warehouse, run_date: str
) -> str:
    """Publish and register the three user tables. Return 'published', or the data quality failure reason."""
    try:
        publish_user_tables(rentals, users, warehouse, run_date)
    except DataQualityError as error:
        log.error("run %s halted (%s): %s", run_date, error.reason, error)
        return error.reason
    register_all(warehouse, USER_TABLES, run_date)
    return PUBLISHED


def build_quality_gate_report(
    warehouse: Warehouse, status_by_date: Mapping[str, str]
) -> DataFrame:
    """Return each run date's status with the summary row and transaction counts visible in the catalog."""
    spark = warehouse.spark
    if is_registered(warehouse, USER_SUMMARY):
        summary = read_registered_table(warehouse, USER_SUMMARY).filter(
            F.col("date").isin(list(status_by_date))
        )
    else:
        summary = create_literal_df(spark, [], USER_SUMMARY.schema)
    visible_counts = summary.groupBy("execution_date").agg(
        F.count("*").alias("visible_rows"),
        F.sum("total_rental_transactions").alias("visible_transactions"),
    )
    runs = create_literal_df(
        spark, status_by_date.items(), build_schema(execution_date=TEXT, status=TEXT)
    )
    return runs.join(visible_counts, "execution_date", "left").fillna(0)
