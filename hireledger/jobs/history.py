"""Run history (stages, durations and failure reasons), persisted independently of the cluster and its logs."""

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireledger.operators.rows import create_literal_df
from hireledger.sources.feeds import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    FLEET_JOB,
    INT,
    TEXT,
    TIMESTAMP,
    USER_JOB,
    build_schema,
)
from hireledger.storage.warehouse import Warehouse, dead_letter_folder_name

SUCCEEDED, FAILED = "succeeded", "failed"
USER_STAGE, FLEET_STAGE = "user_job", "fleet_job"

_TABLE = "run_history"
_ATTEMPTS_SCHEMA = build_schema(
    stage=TEXT,
    attempt=INT,
    started_at=TIMESTAMP,
    seconds=DOUBLE,
    outcome=TEXT,
    message=TEXT,
    failed_dataset=TEXT,
    missing_column=TEXT,
    notified=BOOLEAN,
    rentals_read=BIGINT,
    rentals_rejected=BIGINT,
)


@dataclass
class Attempt:
    """A single stage attempt. `outcome` is 'succeeded', a data quality failure reason, or 'failed'."""

    stage: str
    attempt: int
    started_at: datetime
    seconds: float | None = None
    outcome: str = SUCCEEDED
    message: str | None = None
    failed_dataset: str | None = None
    missing_column: str | None = None
    notified: bool = False
    rentals_read: int | None = None
    rentals_rejected: int | None = None


def save_attempts(
    warehouse: Warehouse, run_date: str, attempts: Sequence[Attempt]
) -> None:
    """Append a run's attempts to the history. Each run has its own directory, so concurrent writes are safe."""
    attempts_df = create_literal_df(
        warehouse.spark, map(astuple, attempts), _ATTEMPTS_SCHEMA
    )
    attempts_df.coalesce(1).write.parquet(
        warehouse.path(
            f"{_TABLE}/{dead_letter_folder_name(run_date)}/run={uuid4().hex}"
        )
    )


def run_history(warehouse: Warehouse) -> DataFrame:
    """Return one row per stage attempt across all runs, most recent first."""
    schema = build_schema(*_ATTEMPTS_SCHEMA, execution_date=TEXT, run=TEXT)
    attempts = warehouse.spark.read.schema(schema).parquet(warehouse.path(_TABLE))
    return attempts.select("execution_date", *_ATTEMPTS_SCHEMA.names, "run").orderBy(
        "started_at", ascending=False
    )


def job_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return the latest attempt's outcome per run date and job, whether run standalone or in the daily pipeline.

    Failures include the missing feed and columns, if that was the cause, and the number of notifications sent
    (`notices`). Successes include the number of rentals read and rejected.
    """
    job = F.when(F.col("stage") == USER_STAGE, USER_JOB).when(
        F.col("stage") == FLEET_STAGE, FLEET_JOB
    )
    outcome = F.struct(
        F.when(F.col("outcome") == SUCCEEDED, SUCCEEDED)
        .otherwise(FAILED)
        .alias("status"),
        "failed_dataset",
        "missing_column",
        F.col("notified").cast("long").alias("notices"),
        "rentals_read",
        "rentals_rejected",
    )
    grouped_attempts = (
        run_history(warehouse)
        .withColumn("job", job)
        .dropna(subset="job")
        .groupBy("execution_date", "job")
    )
    return grouped_attempts.agg(F.max_by(outcome, "started_at").alias("last")).select(
        "execution_date", "job", "last.*"
    )
