"""User job: publish per-user spending, overall statistics and the top users by spending."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame

from hireledger.functions.times import run_date_or_today
from hireledger.jobs.history import USER_STAGE
from hireledger.jobs.landing import Landing
from hireledger.jobs.release import (
    DEFAULT_OPTIONS,
    JobOptions,
    PublishResult,
    Results,
    publish_job_outputs,
)
from hireledger.jobs.runs import NO_RETRY, FailureCallback, Retry, recorded_run
from hireledger.operators.validation import accepted
from hireledger.plans import user_figures
from hireledger.sources.feeds import USER_RENTALS_RULE, USERS_RULE
from hireledger.storage.published import OVERALL_STATISTICS, TOP_USERS, USER_SUMMARY
from hireledger.storage.warehouse import Warehouse


def run_user_job(
    landing: Landing,
    warehouse: Warehouse,
    run_date: str | None = None,
    options: JobOptions = DEFAULT_OPTIONS,
    retry: Retry = NO_RETRY,
    on_failure: FailureCallback | None = None,
) -> dict[str, int]:
    """Run the user job standalone and return row counts by table. `run_date` defaults to the current UTC date.

    The run is recorded in `run_history`. Errors are passed to `on_failure(stage, error)` and then re-raised.
    """
    run_date = run_date_or_today(run_date)
    feed_loader = landing.afresh(trim_for=USER_RENTALS_RULE)
    with recorded_run(warehouse, run_date, retry, on_failure) as run:
        return run.alone(
            USER_STAGE, partial(user_stage, feed_loader, warehouse, run_date, options)
        ).row_counts


def user_stage(
    landing: Landing, warehouse: Warehouse, run_date: str, options: JobOptions
) -> PublishResult:
    """Load the rentals and users CSV feeds and publish the user tables."""
    rentals_df, users_df = landing.load(USER_RENTALS_RULE, USERS_RULE)
    return publish_user_tables(rentals_df, users_df, warehouse, run_date, options)


def publish_user_tables(
    rentals_df: DataFrame,
    users_df: DataFrame,
    warehouse: Warehouse,
    run_date: str,
    options: JobOptions = DEFAULT_OPTIONS,
    additional_run_dates: Collection[str] = (),
) -> PublishResult:
    """Build the user tables from DataFrames and publish them for `run_date` and any `additional_run_dates`."""

    def compute_outputs() -> Results:
        cleaned_users_df = options.cleaning.apply(
            accepted(users_df, USERS_RULE), USERS_RULE
        )
        spending_df = user_figures.aggregate_spending_by_user_and_vehicle(
            rentals_df, cleaned_users_df, shared=True
        )
        summary_df = user_figures.build_user_summary(
            spending_df, cleaned_users_df, run_date
        )
        return {
            USER_SUMMARY: summary_df,
            OVERALL_STATISTICS: user_figures.compute_overall_statistics(
                spending_df, run_date
            ),
            TOP_USERS: user_figures.get_top_users(summary_df),
        }

    inputs = [(USER_RENTALS_RULE, rentals_df), (USERS_RULE, users_df)]
    return publish_job_outputs(
        warehouse, run_date, inputs, compute_outputs, options, additional_run_dates
    )
