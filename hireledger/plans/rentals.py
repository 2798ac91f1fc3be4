"""Rental timestamp parsing and filters. `start` and `end` are epoch seconds throughout the library."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireledger.functions.times import SECONDS_PER_DAY, SECONDS_PER_HOUR
from hireledger.functions.values import has, is_finite
from hireledger.operators.rows import with_epoch_seconds

ROUTE_COLUMNS = ("pickup_location", "dropoff_location")


def with_epoch_times(rentals: DataFrame) -> DataFrame:
    """Add `start` and `end` in epoch seconds; unparseable timestamps become null."""
    return with_epoch_seconds(rentals, start="rental_start_time", end="rental_end_time")


def filter_valid_start(rentals: DataFrame) -> DataFrame:
    """Add `start` and keep only rentals with a parseable start time."""
    return with_epoch_seconds(rentals, start="rental_start_time").filter(has("start"))


def filter_valid_end(rentals: DataFrame) -> DataFrame:
    """Add `end` and keep only rentals with a parseable end time."""
    return with_epoch_seconds(rentals, end="rental_end_time").filter(has("end"))


def trips(rentals: DataFrame, min_seconds: int = 1) -> DataFrame:
    """Return rentals with a valid `start` and `end` and a duration of at least `min_seconds`."""
    return with_epoch_times(rentals).filter(duration_seconds() >= min_seconds)


def filter_paid_rentals(rentals: DataFrame) -> DataFrame:
    """Return rentals with a finite, positive `total_amount`."""
    return rentals.filter(is_finite("total_amount") & (F.col("total_amount") > 0))


def filter_paid_trips(rentals: DataFrame) -> DataFrame:
    """Return trips with a finite, positive `total_amount`, for use in pricing analysis."""
    return trips(filter_paid_rentals(rentals))


def duration_seconds() -> Column:
    return F.col("end") - F.col("start")


def billed_days() -> Column:
    """Return the trip duration rounded up to whole days."""
    return F.ceil(duration_seconds() / SECONDS_PER_DAY)


def daily_rate() -> Column:
    return F.col("total_amount").cast("double") / billed_days()


def with_timestamps_and_duration(rentals: DataFrame) -> DataFrame:
    """Parse the start and end times as timestamps and add `rental_duration_hours`.

    A row with an unparseable time is kept, with null for that timestamp and the duration. Durations may be negative.
    """
    time_columns = {
        "rental_start_time": F.timestamp_seconds("start"),
        "rental_end_time": F.timestamp_seconds("end"),
        "rental_duration_hours": duration_seconds() / SECONDS_PER_HOUR,
    }
    return with_epoch_times(rentals).withColumns(time_columns).drop("start", "end")
