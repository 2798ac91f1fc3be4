"""Shared user and fleet job steps: validate columns, quarantine invalid rows, validate outputs and publish."""

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireledger.errors import EmptyOutputError
from hireledger.operators.validation import require_columns
from hireledger.plans.dimensions import NO_CLEANING, Cleaning
from hireledger.quality.dead_letters import Intake, quarantine_rejects
from hireledger.session import run_concurrently
from hireledger.sources.feeds import RENTALS, ValidationRule
from hireledger.storage.cache import cached
from hireledger.storage.published import PublishedTable
from hireledger.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

Results = dict[PublishedTable, DataFrame]


@dataclass(frozen=True)
class JobOptions:
    """Options shared by the user and fleet jobs.

    If `allow_empty` is False, any empty output table fails the run and no tables are published.
    If `distinct_rejects` is False, rejected rows are not deduplicated in the dead-letter output. If any feed's
    rejection rate exceeds `max_rejected_share`, the run fails after writing its dead-letter output.
    """

    cleaning: Cleaning = NO_CLEANING
    allow_empty: bool = False
    distinct_rejects: bool = True
    max_rejected_share: float | None = None


DEFAULT_OPTIONS = JobOptions()


@dataclass(frozen=True)
class PublishResult:
    """Published row counts by table, and ingestion metrics for the rentals feed."""

    row_counts: dict[str, int]
    rentals: Intake


def publish_job_outputs(
    warehouse: Warehouse,
    run_date: str,
    inputs: Sequence[tuple[ValidationRule, DataFrame]],
    compute_outputs: Callable[[], Results],
    options: JobOptions,
    additional_run_dates: Collection[str] = (),
) -> PublishResult:
    """Quarantine rejected input rows and publish the tables returned by `compute_outputs`.

    All tables are computed, validated and written before any becomes visible, so a failure in these steps
    leaves the published data unchanged. Each date in `additional_run_dates` gets the same dead-letter output
    and tables. Those dates are published sequentially, each with its own `execution_date`, without recomputation.
    """
    spark = warehouse.spark
    for rule, df in inputs:
        require_columns(df.columns, rule.required, rule.feed.name)
    has_reject_threshold = options.max_rejected_share is not None
    rules_to_count = [
        rule for rule, _ in inputs if has_reject_threshold or rule.feed is RENTALS
    ]
    quarantine = partial(
        quarantine_rejects,
        warehouse,
        run_date,
        inputs,
        options.distinct_rejects,
        rules_to_count,
        additional_run_dates,
    )
    outputs, ingestion_metrics = run_concurrently(spark, compute_outputs, quarantine)
    if has_reject_threshold:
        for feed_metrics in ingestion_metrics:
            feed_metrics.require_few_rejects(options.max_rejected_share)

    with cached(*outputs.values()):
        # Count sequentially so that derived tables can read their upstream tables from the cache.
        row_counts = {table.name: df.count() for table, df in outputs.items()}
        empty_tables = [name for name, count in row_counts.items() if count == 0]
        if empty_tables and not options.allow_empty:
            raise EmptyOutputError(
                f"nothing published for {run_date}: no rows in {', '.join(empty_tables)}"
            )
        warehouse.publish_together(outputs, run_date)
        for execution_date in additional_run_dates:
            outputs_for_date = {
                table: df.withColumn("execution_date", F.lit(execution_date))
                for table, df in outputs.items()
            }
            warehouse.publish_together(outputs_for_date, execution_date)
    log.info(
        "published %s for %s under %s",
        row_counts,
        ", ".join([run_date, *additional_run_dates]),
        warehouse.root,
    )
    return PublishResult(
        row_counts,
        next(
            feed_metrics
            for feed_metrics in ingestion_metrics
            if feed_metrics.rule.feed is RENTALS
        ),
    )
