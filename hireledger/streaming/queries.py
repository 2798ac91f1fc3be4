"""Named queries that read a data directory's tables as streams.

Each query processes all available data and returns, resuming from its checkpoint when rerun with the same
`output`. Pass a trigger interval as `every` to keep it running.
"""

from pyspark.sql import DataFrame, SparkSession

from hireledger.sources.feeds import (
    DELIVERIES,
    LOCATIONS,
    RENTALS,
    UPLOADS,
    USERS,
    VEHICLES,
)
from hireledger.sources.tables import read_table, read_tables, stream_table
from hireledger.storage.warehouse import Warehouse
from hireledger.streaming.deliveries import (
    maintain_distinct_rentals,
    maintain_hourly_returns,
    maintain_vehicle_positions,
)
from hireledger.streaming.figures import (
    maintain_location_performance,
    maintain_user_spending,
)
from hireledger.streaming.ingest import ingest_rental_files
from hireledger.streaming.sessions import maintain_user_sessions


def stream_file_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Validate and ingest each uploaded rental file exactly once, quarantining invalid rows.

    Returns one row per rental file: whether its header was accepted, its valid and rejected record counts, and
    the revenue loaded. Valid rows are appended to `ingested_rentals`.
    """
    files = stream_table(spark, data_dir, UPLOADS)
    return ingest_rental_files(files, Warehouse.at(spark, output), every).drop(
        "missing_columns"
    )


def stream_location_performance(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update revenue, transactions, amounts and distinct vehicles per location as rentals arrive.

    The stored metrics always match what the fleet job would publish for the rentals so far, including exact
    distinct vehicle counts. Rejected rentals are quarantined.
    """
    rentals = stream_table(spark, data_dir, RENTALS)
    vehicles, locations = read_tables(spark, data_dir, VEHICLES, LOCATIONS)
    metrics = maintain_location_performance(
        rentals, vehicles, locations, Warehouse.at(spark, output), every
    )
    return metrics.drop("avg_rental_duration_hours_at_location")


def stream_user_spending(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the per-user spending summary as rentals arrive.

    The stored rows always match what the customer job would publish for the rentals so far. Each batch upserts
    only the affected users, and rejected rentals are quarantined.
    """
    rentals = stream_table(spark, data_dir, RENTALS)
    users = read_table(spark, data_dir, USERS)
    return maintain_user_spending(rentals, users, Warehouse.at(spark, output), every)


def stream_user_sessions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Sessionize each customer's rentals, starting a new session after a gap of more than three days.

    Returns one row per session, with its first and last start time, rental count and spending. Sessions are
    never finalized: a rental that arrives months late may still extend a session or merge two.
    """
    return maintain_user_sessions(
        stream_table(spark, data_dir, RENTALS), Warehouse.at(spark, output), every
    )


def stream_hourly_returns(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Aggregate return counts and revenue per location and hour, storing late deliveries separately.

    Returns one row per dropoff location and UTC hour. A return received more than a day after its event time is
    counted as late, excluded from revenue and written to `late_deliveries`.
    """
    deliveries = stream_table(spark, data_dir, DELIVERIES)
    return maintain_hourly_returns(deliveries, Warehouse.at(spark, output), every)


def stream_distinct_rentals(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate deliveries while keeping corrections.

    Each version of a rental is appended to the table once, no matter how late a duplicate arrives. Deliveries
    without a rental id are quarantined.
    """
    deliveries = stream_table(spark, data_dir, DELIVERIES)
    return maintain_distinct_rentals(deliveries, Warehouse.at(spark, output), every)


def stream_vehicle_position(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track where each vehicle was last returned.

    Returns one row per vehicle id, from the latest return by event time rather than arrival time.
    """
    deliveries = stream_table(spark, data_dir, DELIVERIES)
    return maintain_vehicle_positions(deliveries, Warehouse.at(spark, output), every)
