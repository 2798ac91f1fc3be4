"""Daily pipeline: run the user and fleet jobs, register their tables, run quality checks, then save previews.

Each stage overwrites its previous output for the same run date, so a run interrupted at any point can be
recovered by rerunning it.
"""

from functools import partial

from pyspark.sql import DataFrame

from hireledger.functions.times import run_date_or_today
from hireledger.jobs.analyst import save_preview
from hireledger.jobs.fleet_job import fleet_stage
from hireledger.jobs.history import FLEET_STAGE, USER_STAGE
from hireledger.jobs.landing import Landing
from hireledger.jobs.release import DEFAULT_OPTIONS, JobOptions
from hireledger.jobs.runs import DEFAULT_RETRY, FailureCallback, Retry, recorded_run
from hireledger.jobs.user_job import user_stage
from hireledger.quality.published_checks import check_published, build_table_overview
from hireledger.storage.catalog import register_all
from hireledger.storage.published import OVERALL_STATISTICS, TABLES, USER_SUMMARY
from hireledger.storage.warehouse import Warehouse


def run_daily_refresh(
    landing: Landing,
    warehouse: Warehouse,
    run_date: str | None = None,
    options: JobOptions = DEFAULT_OPTIONS,
    retry: Retry = DEFAULT_RETRY,
    on_failure: FailureCallback | None = None,
) -> DataFrame:
    """Publish, register and validate the five tables for one run date, and return their sizes and revenue.

    The two jobs run concurrently and fail independently, but downstream stages start only if both succeed.
    `on_failure(stage, error)` is called as soon as a stage fails permanently, and `StageFailedError` then lists
    all failed stages. Each attempt is recorded in the warehouse's `run_history`.
    """
    run_date = run_date_or_today(run_date)
    job_args = (landing.afresh(), warehouse, run_date, options)
    previews = {
        "statistics_preview": OVERALL_STATISTICS,
        "summary_preview": USER_SUMMARY,
    }
    with recorded_run(warehouse, run_date, retry, on_failure) as run:
        run.side_by_side(
            {
                USER_STAGE: partial(user_stage, *job_args),
                FLEET_STAGE: partial(fleet_stage, *job_args),
            }
        )
        run.side_by_side(
            {"register": partial(register_all, warehouse, TABLES, run_date)}
        )
        run.side_by_side(
            {
                "check": partial(
                    check_published, warehouse, run_date, options.allow_empty
                )
            }
        )
        run.side_by_side(
            {
                name: partial(save_preview, warehouse, table, run_date)
                for name, table in previews.items()
            }
        )
    return build_table_overview(warehouse, run_date)
