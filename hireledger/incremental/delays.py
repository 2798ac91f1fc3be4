"""Rental reporting delays, which indicate how long a period's metrics can still change."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireledger.functions.times import SECONDS_PER_DAY, SECONDS_PER_HOUR
from hireledger.functions.values import has
from hireledger.incremental.deliveries import VERSION_COLUMNS
from hireledger.operators.rows import first_per_key, asc_nulls_last_order
from hireledger.plans.rentals import filter_valid_end

_DELAY_THRESHOLDS = {
    "within_hour": SECONDS_PER_HOUR,
    "within_day": SECONDS_PER_DAY,
    "within_week": 7 * SECONDS_PER_DAY,
    "within_30_days": 30 * SECONDS_PER_DAY,
}


def compute_reporting_delays(deliveries: DataFrame) -> DataFrame:
    """Compute the maximum delay and the returns first reported within each threshold, per dropoff location.

    Each rental is counted once, using its first delivery with a dropoff location and an end time at or before
    `received_at`. Corrections and resends naturally arrive later and would inflate every location's delays.
    """
    delay_seconds = F.unix_seconds("received_at") - F.col("end")
    returns = filter_valid_end(
        deliveries.filter(has("rental_id", "dropoff_location"))
    ).filter(delay_seconds >= 0)
    first_reports = first_per_key(
        returns, ["rental_id"], asc_nulls_last_order(*VERSION_COLUMNS)
    )
    return first_reports.groupBy("dropoff_location").agg(
        F.count("*").alias("returns"),
        *(
            F.count_if(delay_seconds <= threshold).alias(name)
            for name, threshold in _DELAY_THRESHOLDS.items()
        ),
        (F.max(delay_seconds) / SECONDS_PER_HOUR).alias("max_delay_hours"),
    )
