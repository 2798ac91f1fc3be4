"""Forecast daily pickups per location for the coming weeks.

A single location's recent counts are too noisy to extrapolate, but its share of total volume and its weekday
seasonality are stable. The forecast therefore allocates recent network-wide weekly volume by those long-run shares.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hireledger.functions.times import (
    SECONDS_PER_DAY,
    to_epoch_day,
    date_to_epoch_seconds,
)
from hireledger.functions.values import has, sum_or_zero
from hireledger.models.reporting import report_quality
from hireledger.plans.rentals import filter_valid_start
from hireledger.storage.scratch import stage
from hireledger.storage.warehouse import Warehouse

NAME = "demand_forecast"

_VOLUME_WEEKS = 2
_SHARE_HALF_LIFE_WEEKS = 16
# Pseudo-count, in pickups, that shrinks a location's weekday pattern towards the network's.
_PATTERN_PRIOR = 20
_NEIGHBOURING_WEEKS = 3
# The square root of a Poisson count has a standard deviation of about 0.5, so noise rarely moves it this far.
_OUTLIER_DISTANCE = 3.0


def _dampen_outliers(pickups: Column, ahead: Column) -> Column:
    """Shrink daily pickups towards the rolling median for their location and weekday, more so the more they deviate.

    A peak that recurs weekly sets the median and is fully preserved. A one-off bulk import has almost no effect.
    """
    window = Window.partitionBy(
        "pickup_location", F.pmod(ahead, F.lit(7)), ahead < 0
    ).orderBy(ahead)
    counts = F.array_sort(
        F.collect_list(pickups).over(
            window.rowsBetween(-_NEIGHBOURING_WEEKS, _NEIGHBOURING_WEEKS)
        )
    )
    median = counts[F.shiftright(F.size(counts) - 1, 1)]
    return median + (pickups - median) / (
        1 + ((F.sqrt(pickups) - F.sqrt(median)) / _OUTLIER_DISTANCE) ** 4
    )


def _build_demand_history(rentals: DataFrame, first_day: int, days: int) -> DataFrame:
    """Aggregate time-decayed weekday totals and daily counts for each location seen before `first_day`.

    Both `counts` and the week in `pattern` start one week before `first_day`.
    """
    ahead, pickups = F.col("ahead"), F.col("count")
    dampened = F.col("learned")
    decayed = F.when(
        ahead < 0, dampened * F.pow(2.0, F.floor(ahead / 7) / _SHARE_HALF_LIFE_WEEKS)
    )
    weekday_totals = (
        sum_or_zero(F.when(F.pmod(ahead, F.lit(7)) == weekday, decayed))
        for weekday in range(7)
    )
    return (
        filter_valid_start(rentals.filter(has("pickup_location")))
        .groupBy("pickup_location", (to_epoch_day("start") - first_day).alias("ahead"))
        .count()
        .withColumn("learned", _dampen_outliers(pickups, ahead))
        .groupBy("pickup_location")
        .agg(
            F.array(*weekday_totals).alias("pattern"),
            F.array(
                *(sum_or_zero(F.when(ahead == day, pickups)) for day in range(-7, days))
            ).alias("counts"),
            sum_or_zero(F.when(ahead.between(-7 * _VOLUME_WEEKS, -1), dampened)).alias(
                "recent"
            ),
            F.min(ahead).alias("earliest"),
        )
        .filter(F.col("earliest") < 0)
    )


def forecast(rentals: DataFrame, cutoff: str, days: int = 28) -> DataFrame:
    """Return forecast, actual and last-week baseline pickups per location and day, starting at `cutoff`."""
    first_day = date_to_epoch_seconds(cutoff) // SECONDS_PER_DAY
    history = stage(_build_demand_history(rentals, first_day, days))
    location_counts = [F.col("pattern")[weekday] for weekday in range(7)]
    recent_volume, *network_counts = history.agg(
        sum_or_zero("recent"), *map(sum_or_zero, location_counts)
    ).first()
    network_total = sum(network_counts) or 1.0

    weekday = F.col("ahead") % 7
    prior_share = F.lit([count / network_total for count in network_counts])[weekday]
    day_share = (F.col("pattern")[weekday] + _PATTERN_PRIOR * prior_share) / (
        sum(location_counts) + _PATTERN_PRIOR
    )
    weekly_volume = sum(location_counts) / network_total * recent_volume / _VOLUME_WEEKS
    return history.withColumn(
        "ahead", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    ).select(
        "pickup_location",
        F.date_from_unix_date(F.col("ahead") + first_day).alias("day"),
        F.col("counts")[F.col("ahead") + 7].alias("actual_pickups"),
        (weekly_volume * day_share).alias("forecast_pickups"),
        F.col("counts")[weekday].alias("baseline_pickups"),
    )


def publish_forecast(
    rentals: DataFrame, warehouse: Warehouse, cutoff: str, days: int = 28
) -> DataFrame:
    """Write the forecast table and report its errors alongside a seasonal naive baseline (last week repeated)."""
    forecasts = warehouse.save(NAME, forecast(rentals, cutoff, days))
    errors = {
        name: F.col(f"{name}_pickups") - F.col("actual_pickups")
        for name in ("forecast", "baseline")
    }
    metrics = forecasts.agg(
        F.sum("actual_pickups").alias("actual_pickups"),
        *(
            F.sum(F.pow(error, 2)).alias(f"{name}_squared_error")
            for name, error in errors.items()
        ),
        *(
            F.sum(F.abs(error)).alias(f"{name}_absolute_error")
            for name, error in errors.items()
        ),
    )
    report_quality(warehouse, NAME, metrics)
    return forecasts.drop("baseline_pickups")
