"""Detect volume anomalies and distribution drift that row-level validation cannot catch."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hireledger.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    to_epoch_day,
    iso_weekday,
    date_to_epoch_seconds,
    utc_day,
    utc_hour_of_day,
)
from hireledger.functions.values import finite_or_null, has, sum_or_zero
from hireledger.operators.rows import union_all
from hireledger.plans.rentals import (
    duration_seconds,
    filter_valid_start,
    with_epoch_times,
)

# Even seasonality is statistically significant at busy locations, so alerts also require this relative change.
_MIN_RELATIVE_CHANGE = 0.5
_AMOUNT_BIN_EDGES = (0, 25, 50, 100, 200, 400, 800, 1_600)
_HOUR_BIN_EDGES = (0, 3, 6, 12, 24, 48, 96, 168, 336)


def detect_volume_anomalies(
    rentals: DataFrame, run_date: str, lookback_weeks: int = 8, threshold: float = 3.0
) -> DataFrame:
    """Return the days before the run date on which a location's pickup count was far above or below its baseline.

    The baseline is the mean for the same weekday over the previous `lookback_weeks`, so a location needs that much
    history to be evaluated. `deviation` is measured in Poisson standard deviations (the square root of the count).
    """
    daily_counts = (
        filter_valid_start(rentals.filter(has("pickup_location")))
        .groupBy("pickup_location", to_epoch_day("start").alias("day"))
        .count()
        .withColumn("opened", F.min("day").over(Window.partitionBy("pickup_location")))
    )
    # Exploding each count into the following weeks also generates rows for days with no pickups.
    week_offset = F.col("weeks_later")
    count = F.col("count")
    day = F.col("day")
    return (
        daily_counts.withColumn(
            "weeks_later", F.explode(F.sequence(F.lit(0), F.lit(lookback_weeks)))
        )
        .withColumn("day", day + 7 * week_offset)
        .filter(
            (day >= F.col("opened") + 7 * lookback_weeks)
            & (day < date_to_epoch_seconds(run_date) // SECONDS_PER_DAY)
        )
        .groupBy("pickup_location", F.date_from_unix_date(day).alias("day"))
        .agg(
            sum_or_zero(F.when(week_offset == 0, count)).alias("pickups"),
            (sum_or_zero(F.when(week_offset > 0, count)) / lookback_weeks).alias(
                "usual_pickups"
            ),
        )
        .withColumn(
            "deviation",
            _anscombe_transform("pickups") - _anscombe_transform("usual_pickups"),
        )
        .filter(F.abs("deviation") > threshold)
        .filter(
            F.abs(F.col("pickups") - F.col("usual_pickups"))
            > F.col("usual_pickups") * _MIN_RELATIVE_CHANGE
        )
    )


def _anscombe_transform(count_column: str) -> Column:
    """Stabilize the variance of a Poisson count, giving a standard deviation of about 1 regardless of its mean."""
    return 2 * F.sqrt(F.col(count_column) + 3 / 8)


def compute_value_drift(baseline: DataFrame, recent: DataFrame) -> DataFrame:
    """Measure the drift in each feature's binned distribution between two sets of rentals. Nulls get their own bin.

    `stability_index` is the population stability index (PSI): by convention, below 0.1 is stable and above 0.25 is
    a significant shift. Sampling noise adds about `noise_level`, which matters with many bins and few rentals.
    Each bin gets a pseudocount of 0.5, which keeps the index finite when a bin appears in only one dataset.
    """
    features = {
        "amount": _bin_index(finite_or_null("total_amount"), _AMOUNT_BIN_EDGES),
        "duration": _bin_index(duration_seconds() / SECONDS_PER_HOUR, _HOUR_BIN_EDGES),
        "weekday": iso_weekday(utc_day("start")),
        "hour_of_day": utc_hour_of_day("start"),
        "pickup_location": F.col("pickup_location"),
        "one_way": F.col("pickup_location") != F.col("dropoff_location"),
    }
    datasets = {"baseline": baseline, "recent": recent}
    combined = union_all(
        with_epoch_times(df).withColumn("side", F.lit(label))
        for label, df in datasets.items()
    )
    bin_counts = (
        combined.select(
            "side",
            *(value.cast("long").alias(name) for name, value in features.items()),
        )
        .unpivot("side", list(features), "feature", "band")
        .groupBy("feature", "band")
        .agg(*(F.count_if(F.col("side") == label).alias(label) for label in datasets))
    )
    baseline_share, recent_share = (
        (F.col(label) + 0.5)
        / F.sum(F.col(label) + 0.5).over(Window.partitionBy("feature"))
        for label in datasets
    )
    return (
        bin_counts.withColumn(
            "shift",
            (recent_share - baseline_share) * F.log(recent_share / baseline_share),
        )
        .groupBy("feature")
        .agg(
            *(F.sum(label).alias(f"{label}_rentals") for label in datasets),
            F.count("*").alias("bands"),
            F.sum("shift").alias("stability_index"),
            sum(
                (F.count("*") - 1) / F.sum(F.col(label) + 0.5) for label in datasets
            ).alias("noise_level"),
        )
    )


def _bin_index(value: Column, bin_edges: Sequence[int]) -> Column:
    """Return the number of bin edges that `value` exceeds, or null if `value` is null."""
    return sum((value > edge).cast("int") for edge in bin_edges)
