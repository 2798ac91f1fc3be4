"""Named queries for the published metrics and their intermediate steps, run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from hireledger.plans import enrichment, fleet_figures, user_figures
from hireledger.plans.rentals import with_timestamps_and_duration
from hireledger.sources.feeds import LOCATIONS, RENTALS, USERS, VEHICLES
from hireledger.sources.tables import DEFAULT_RUN_DATE, read_table, read_tables


def user_transaction_summary(
    spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compute the transaction count and total and mean spending per user.

    Returns one row per distinct set of user details with rentals, so an id with conflicting records appears
    once per version. No output is written.
    """
    rentals, users = read_tables(spark, data_dir, RENTALS, USERS)
    return user_figures.build_user_summary(
        user_figures.aggregate_spending_by_user(rentals), users, run_date
    )


def top_users_movement(
    spark: SparkSession,
    data_dir: str,
    previous_date: str = "2023-12-01",
    run_date: str = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Report which users entered, left or changed rank in the top 100 spenders between two run dates.

    Each ranking orders user ids by spending on rentals that started before its date. Returns one row per user
    in either ranking; rank and spending are null for a ranking that does not include the user.
    """
    rentals, users = read_tables(spark, data_dir, RENTALS, USERS)
    return user_figures.compute_top_users_movement(
        rentals, users, previous_date, run_date
    )


def location_performance(
    spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compute revenue, transactions, amounts, distinct vehicles and mean duration per pickup location.

    Returns one row per pickup id and distinct name, city and state in the feed; an unmatched id keeps its
    metrics with null location details. No output is written.
    """
    rentals, vehicles, locations = read_tables(
        spark, data_dir, RENTALS, VEHICLES, LOCATIONS
    )
    totals = fleet_figures.aggregate_fleet_totals(rentals, vehicles, locations)
    return fleet_figures.location_performance(totals, locations, run_date)


def rental_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rental with parsed timestamps and its duration in hours.

    No rows are dropped. Unparseable timestamps become null, and an end before the start gives a negative duration.
    """
    return with_timestamps_and_duration(read_table(spark, data_dir, RENTALS))


def join_rentals_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the joined rental and user rows underlying the user metrics.

    Useful for tracing a metric back to its source rows: each valid rental appears once per valid record of
    its user.
    """
    return enrichment.join_users(*read_tables(spark, data_dir, RENTALS, USERS))


def join_rentals_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid rentals with the vehicle type from every matching vehicle record.

    These are the rentals underlying the fleet metrics. A rental with no matching vehicle is dropped, and one
    with several matching records appears once per record.
    """
    return enrichment.join_vehicles(*read_tables(spark, data_dir, RENTALS, VEHICLES))


def join_pickup_dropoff_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rental with the name, city and state of its pickup and dropoff locations, where available.

    No rows are filtered out. A location that appears twice in the feed duplicates the rentals that reference it.
    """
    return enrichment.join_locations(*read_tables(spark, data_dir, RENTALS, LOCATIONS))
