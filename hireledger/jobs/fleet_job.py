"""Fleet job: compute performance metrics per pickup location and per vehicle type."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame

from hireledger.functions.times import run_date_or_today
from hireledger.jobs.history import FLEET_STAGE
from hireledger.jobs.landing import Landing
from hireledger.jobs.release import (
    DEFAULT_OPTIONS,
    JobOptions,
    PublishResult,
    Results,
    publish_job_outputs,
)
from hireledger.jobs.runs import NO_RETRY, FailureCallback, Retry, recorded_run
from hireledger.plans.fleet_figures import (
    aggregate_fleet_totals,
    location_performance,
    vehicle_type_performance,
)
from hireledger.sources.feeds import FLEET_RENTALS_RULE, LOCATIONS_RULE, VEHICLES_RULE
from hireledger.storage.published import LOCATION_PERFORMANCE, VEHICLE_TYPE_PERFORMANCE
from hireledger.storage.scratch import stage
from hireledger.storage.warehouse import Warehouse


def run_fleet_job(
    landing: Landing,
    warehouse: Warehouse,
    run_date: str | None = None,
    options: JobOptions = DEFAULT_OPTIONS,
    retry: Retry = NO_RETRY,
    on_failure: FailureCallback | None = None,
) -> dict[str, int]:
    """Run the job standalone and return each table's row count. `run_date` defaults to the current UTC date.

    The run is recorded in the warehouse's `run_history`. Errors are passed to `on_failure(stage, error)` and raised.
    """
    run_date = run_date_or_today(run_date)
    feeds = landing.afresh(trim_for=FLEET_RENTALS_RULE)
    with recorded_run(warehouse, run_date, retry, on_failure) as run:
        return run.alone(
            FLEET_STAGE, partial(fleet_stage, feeds, warehouse, run_date, options)
        ).row_counts


def fleet_stage(
    landing: Landing, warehouse: Warehouse, run_date: str, options: JobOptions
) -> PublishResult:
    """Load the rentals, vehicles and locations CSV feeds and publish the fleet tables."""
    rentals, vehicles, locations = landing.load(
        FLEET_RENTALS_RULE, VEHICLES_RULE, LOCATIONS_RULE
    )
    return publish_fleet_tables(
        rentals, vehicles, locations, warehouse, run_date, options
    )


def publish_fleet_tables(
    rentals: DataFrame,
    vehicles: DataFrame,
    locations: DataFrame,
    warehouse: Warehouse,
    run_date: str,
    options: JobOptions = DEFAULT_OPTIONS,
    extra_run_dates: Collection[str] = (),
) -> PublishResult:
    """Compute the fleet tables from loaded feeds and publish the same output for `run_date` and `extra_run_dates`."""

    def compute_outputs() -> Results:
        cleaned_locations = options.cleaning.apply(locations, LOCATIONS_RULE)
        totals = stage(
            aggregate_fleet_totals(
                rentals,
                options.cleaning.apply(vehicles, VEHICLES_RULE),
                cleaned_locations,
            )
        )
        return {
            LOCATION_PERFORMANCE: location_performance(
                totals, cleaned_locations, run_date
            ),
            VEHICLE_TYPE_PERFORMANCE: vehicle_type_performance(
                totals, cleaned_locations, run_date
            ),
        }

    inputs = [
        (FLEET_RENTALS_RULE, rentals),
        (VEHICLES_RULE, vehicles),
        (LOCATIONS_RULE, locations),
    ]
    return publish_job_outputs(
        warehouse, run_date, inputs, compute_outputs, options, extra_run_dates
    )
