"""Named queries that build the location, fleet and customer reports from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from hireledger.reports import customers, estimates, fleet, growth, locations, register
from hireledger.session import run_concurrently
from hireledger.sources.feeds import LOCATIONS, RENTALS, USERS, VEHICLES
from hireledger.sources.tables import DEFAULT_RUN_DATE, read_table, read_tables
from hireledger.storage.warehouse import Warehouse


def deduplicated_location_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute location metrics without double counting.

    This is the deduplicated counterpart to the published table, with one row per location. Each rental id
    counts once, and only if its vehicle has a type. Duplicates in any feed do not affect the result.
    """
    return locations.compute_deduplicated_performance(
        *read_tables(spark, data_dir, RENTALS, VEHICLES, LOCATIONS)
    )


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily rentals and revenue per location, with 7-day rolling and 7-day lagged revenue.

    Returns one row per pickup location and UTC day from its first rental to its last. Days without rentals
    are zero-filled so the result can be charted directly.
    """
    return locations.compute_daily_revenue_trend(read_table(spark, data_dir, RENTALS))


def geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue, rentals and distinct customers and vehicles by location, city, state and overall.

    `level` identifies the rollup level, since a null state or city can also mean unknown. Distinct counts
    are not additive across levels, so they are computed exactly at each one.
    """
    return locations.compute_geography_rollup(
        *read_tables(spark, data_dir, RENTALS, LOCATIONS)
    )


def top_vehicle_types_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most rented vehicle types of each city.

    For deciding what to station where. A vehicle has the type of its latest record, and rentals of vehicles
    without one count towards no share.
    """
    return locations.get_top_vehicle_types_by_city(
        *read_tables(spark, data_dir, RENTALS, VEHICLES, LOCATIONS)
    )


def route_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, revenue, median duration and distance for each pickup and dropoff pair.

    Round trips are included. The median is exact and covers rentals with a positive duration. Distance is
    the great-circle distance, or null where coordinates are missing.
    """
    return locations.compute_route_performance(
        *read_tables(spark, data_dir, RENTALS, LOCATIONS)
    )


def location_fleet_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily departures, arrivals and the cumulative net change in vehicles per location.

    Returns one row per location and UTC day with at least one departure or arrival. A steadily falling
    balance indicates a location that is losing vehicles to one-way rentals.
    """
    return locations.compute_fleet_balance(read_table(spark, data_dir, RENTALS))


def location_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent rentals per location, for fleet sizing.

    Returns one row per pickup location, with the time its peak was first reached. Intervals are half-open,
    so a rental that ends exactly when another starts is not concurrent with it.
    """
    return locations.compute_peak_load(read_table(spark, data_dir, RENTALS))


def hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each location's pickups by weekday and hour, for staffing.

    Returns one row per location, UTC weekday (Monday is 1) and hour with at least one pickup, including its
    share of the location's pickups and the mean amount.
    """
    return locations.compute_hourly_demand(read_table(spark, data_dir, RENTALS))


def vehicle_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the vehicle register as an SCD Type 2 history table and quarantine invalid records.

    A new version starts when a vehicle's active flag, type or expiration date changes. A vehicle's validity
    periods are contiguous, and the last one is open-ended and flagged as current.
    """
    vehicles = read_table(spark, data_dir, VEHICLES)
    warehouse = Warehouse.at(spark, output)
    invalid_records = register.find_invalid_history_records(vehicles)
    history, _ = run_concurrently(
        spark,
        lambda: warehouse.save("vehicle_history", register.vehicle_history(vehicles)),
        lambda: warehouse.quarantine(
            "vehicle_history", VEHICLES, "latest", invalid_records
        ),
    )
    return history


def rentals_on_inactive_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rentals that started while the vehicle was inactive or its registration had expired.

    This compliance report checks each rental against the vehicle record as of its start time rather than
    the current record, so rentals that predate a vehicle's first record are not listed.
    """
    return register.find_rentals_on_inactive_vehicles(
        *read_tables(spark, data_dir, RENTALS, VEHICLES)
    )


def vehicle_utilization(
    spark: SparkSession, data_dir: str, year: int = 2023
) -> DataFrame:
    """Compute the fraction of each month that each registered vehicle was rented out.

    Returns twelve rows per vehicle, including idle months. Rentals are split at month boundaries, and
    overlapping rental time counts once.
    """
    return fleet.utilization(*read_tables(spark, data_dir, RENTALS, VEHICLES), year)


def vehicle_double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of overlapping rentals of the same vehicle.

    Returns one row per pair, with the start and duration of the overlap. A rental that starts exactly when
    another ends does not overlap it.
    """
    return fleet.find_double_bookings(read_table(spark, data_dir, RENTALS))


def vehicle_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's idle time between rentals and its number of relocations.

    Returns one row per vehicle. A pickup location that differs from the previous dropoff counts as a
    relocation. A trip that starts before the previous one ends counts as overlapping and adds no idle time.
    """
    return fleet.compute_turnaround(read_table(spark, data_dir, RENTALS))


def brand_year_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per vehicle by brand and model year.

    Intended for purchasing decisions. Each vehicle counts once, using its latest record. Vehicles that were
    never rented are included and lower their group's revenue per vehicle.
    """
    return fleet.compute_brand_year_performance(
        *read_tables(spark, data_dir, RENTALS, VEHICLES)
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rentals whose daily rate is an outlier for their vehicle type.

    Partial days are rounded up. An outlier differs from the exact median rate by more than a factor of eight
    in either direction, which catches amounts sent in cents. Refunds and free rentals are excluded.
    """
    return fleet.find_price_outliers(*read_tables(spark, data_dir, RENTALS, VEHICLES))


def user_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores for each customer.

    Returns one row per user id with a rental. Each score is the customer's quintile, with 5 the best. Tied
    values get the same score.
    """
    return customers.compute_rfm_scores(read_table(spark, data_dir, RENTALS))


def spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by spend and flag those who account for the first 80 percent of revenue.

    Returns one row per user id with positive spend net of refunds, including the cumulative share of
    revenue at that rank.
    """
    return customers.compute_spend_concentration(read_table(spark, data_dir, RENTALS))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention, with cohorts defined by month of first rental.

    Returns one row per cohort and month with rental activity, including active customers, retention rate
    and revenue.
    """
    return customers.compute_cohort_retention(read_table(spark, data_dir, RENTALS))


def signup_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute signup-to-rental conversions and time to convert for each month's new accounts.

    Returns one row per signup month. Time to convert is measured to the first rental on or after the signup
    date; earlier rentals are ignored.
    """
    return customers.compute_signup_conversion(
        *read_tables(spark, data_dir, RENTALS, USERS)
    )


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active customers over rolling 1-, 7- and 28-day windows.

    Returns one row per UTC day, including days without rentals, with the exact count of distinct users who
    started a rental in each trailing window and the number of first-time renters that day.
    """
    return customers.count_rolling_active_users(read_table(spark, data_dir, RENTALS))


def dormant_users(
    spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN_DATE
) -> DataFrame:
    """Find active accounts with no rental in the last 90 days.

    Intended for win-back campaigns. Reports each customer's last rental and total spend before the run date.
    Accounts that never rented are included.
    """
    return customers.find_dormant_users(
        *read_tables(spark, data_dir, RENTALS, USERS), run_date
    )


def expired_license_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rentals that ended after the customer's license expired.

    This compliance report uses the latest expiry date on file for each user. It shows how many days the
    rental ran past that date and whether the license had already expired at pickup.
    """
    return customers.find_expired_license_rentals(
        *read_tables(spark, data_dir, RENTALS, USERS)
    )


def vehicle_type_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each vehicle type's month-over-month revenue change into volume, length and rate effects.

    Returns one row per type and start month with paid trips. The three effects sum to `revenue_change` and
    are null if the type had no paid trips in the previous month.
    """
    return growth.compute_revenue_bridge(
        *read_tables(spark, data_dir, RENTALS, VEHICLES)
    )


def customer_revenue_movement(
    spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN_DATE
) -> DataFrame:
    """Attribute monthly revenue growth to new, reactivated, expanding, contracting and churned customers.

    Returns one row per month and movement type. Only positive charges count, by rental start month.
    """
    return growth.compute_customer_movement(
        read_table(spark, data_dir, RENTALS), run_date
    )


def repeat_rental_curve(
    spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compute how many weeks first-time customers take to rent again, for timing follow-up offers.

    Returns one row per first-pickup state and week with a returning customer. `share_returned` is the
    Kaplan-Meier cumulative repeat rate at the end of that week, which accounts for right-censored customers.
    """
    return growth.compute_repeat_curve(
        *read_tables(spark, data_dir, RENTALS, LOCATIONS), run_date
    )


def approx_unique_renters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store a sketch per location and month and estimate distinct customers and vehicles at every level.

    A null location or month marks a total over that dimension. Totals are computed from the `renter_sketches`
    table without rescanning the rentals, and are typically accurate to within one or two percent.
    """
    sketches = estimates.renter_sketches(read_table(spark, data_dir, RENTALS))
    return estimates.estimate_unique_renters(
        Warehouse.at(spark, output).save("renter_sketches", sketches)
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of the amount per location and overall.

    The row with a null location covers all locations. Each value is an observed amount, with a relative
    rank error of up to about 0.1 percent.
    """
    return estimates.estimate_amount_quantiles(read_table(spark, data_dir, RENTALS))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the accounts, vehicles and routes with at least 0.1 percent of all rentals.

    Returns one row per kind and item with its estimated rental count. There are no false negatives, but
    items just below the threshold may appear as false positives.
    """
    return estimates.estimate_heavy_hitters(read_table(spark, data_dir, RENTALS))


def approx_renter_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the customer overlap between each pair of states.

    Returns one row per pair of pickup states, with union and intersection sizes from one sketch per state.
    """
    return estimates.estimate_renter_overlap(
        *read_tables(spark, data_dir, RENTALS, LOCATIONS)
    )
