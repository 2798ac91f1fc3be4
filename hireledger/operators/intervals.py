"""Per-key time interval operators: union, overlap detection, peak concurrency and sessionization.

Intervals are half-open, [`start`, `end`), with both bounds in seconds. None of these operators compares
all pairs of intervals within a key, and their cost is independent of interval length.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hireledger.functions.times import to_epoch_day
from hireledger.functions.values import null_to_zero
from hireledger.operators.ordered import (
    RunningAggregate,
    with_running_aggregates_per_key,
)
from hireledger.operators.skew import HotKeys
from hireledger.storage.scratch import stage

_PARTNERS_PER_CHUNK = 1_024


def _explode_endpoints(intervals: DataFrame) -> DataFrame:
    """Explode each interval into two events with a time `at` and a `change`: +1 at the start, -1 at the end."""
    endpoints = (
        F.struct(F.col(endpoint).alias("at"), F.lit(change).alias("change"))
        for endpoint, change in (("start", 1), ("end", -1))
    )
    return intervals.select("*", F.inline(F.array(*endpoints)))


def to_disjoint_intervals(intervals: DataFrame, hot: HotKeys) -> DataFrame:
    """Return non-overlapping intervals that cover the same time as the input for each key."""
    spans = hot.sliceable(intervals.select(hot.column, "start", "end"))
    with_coverage = with_running_aggregates_per_key(
        spans,
        hot,
        ["start", "end"],
        covered_until=RunningAggregate(F.max, F.col("end")),
    )
    trimmed = with_coverage.select(
        hot.column, F.greatest("start", "covered_until").alias("start"), "end"
    )
    return trimmed.filter(F.col("start") < F.col("end"))


def _filter_overlapping(intervals: DataFrame, key: str) -> DataFrame:
    """Keep only intervals that overlap another with the same key. This usually drops nearly all rows."""
    window = Window.partitionBy(key).orderBy("start")
    max_prior_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    overlaps = (F.col("start") < max_prior_end) | (
        F.lead("start").over(window) < F.col("end")
    )
    return (
        intervals.withColumn("_overlaps", overlaps)
        .filter("_overlaps")
        .drop("_overlaps")
    )


def find_overlapping_pairs(intervals: DataFrame, hot: HotKeys, name: str) -> DataFrame:
    """Return each overlapping pair within a key as `earlier`, `later` and the `start` and `end` of the overlap.

    The column given by `name` must uniquely identify intervals within a key. With intervals indexed by start
    time, an interval's later matches are exactly those between its own index and the number of starts before
    its end. Matches are joined by index, so the cost scales with the number of intervals plus output pairs.
    """
    key, is_start = hot.column, F.col("change") == 1
    events = with_running_aggregates_per_key(
        _explode_endpoints(
            intervals if hot.values else _filter_overlapping(intervals, key)
        ),
        hot,
        ["at", "change", name],
        starts_before=RunningAggregate(F.sum, is_start.cast("long")),
        open_before=RunningAggregate(F.sum, F.col("change").cast("long")),
    )
    indexed = events.groupBy(key, name, "start", "end").agg(
        F.min(null_to_zero("starts_before")).alias("number"),
        (F.max("starts_before") - 1).alias("last_partner"),
        F.bool_or(is_start & (null_to_zero("open_before") > 0)).alias("has_earlier"),
    )
    has_later = F.col("last_partner") > F.col("number")
    overlapping = stage(indexed.filter(has_later | F.col("has_earlier")))

    # A long interval can overlap many others, so distribute its match indices across tasks in chunks.
    chunk_starts = F.sequence(
        F.col("number") + 1, "last_partner", F.lit(_PARTNERS_PER_CHUNK)
    )
    match_indices = F.sequence(
        "chunk", F.least(F.col("chunk") + _PARTNERS_PER_CHUNK - 1, "last_partner")
    )
    matches = (
        overlapping.filter(has_later)
        .withColumn("chunk", F.explode(chunk_starts))
        .repartition(key, name, "chunk")
        .withColumn("number", F.explode(match_indices))
        .select(
            key, "number", F.col(name).alias("earlier"), F.col("end").alias("until")
        )
    )
    return matches.join(overlapping.filter("has_earlier"), [key, "number"]).select(
        key,
        "earlier",
        F.col(name).alias("later"),
        "start",
        F.least("end", "until").alias("end"),
    )


def compute_peak_concurrency(intervals: DataFrame, key: str) -> DataFrame:
    """Return each key's count of `intervals`, maximum concurrency (`peak`) and earliest peak time (`peak_at`).

    Running counts start from zero each day and are then offset by the net change of all previous days.
    """
    change = F.col("change")
    events = (
        _explode_endpoints(intervals)
        .groupBy(key, "at")
        .agg(F.sum(change).alias("change"), F.count_if(change == 1).alias("intervals"))
        .withColumn("day", to_epoch_day("at"))
    )
    change_since_midnight = F.sum(change).over(
        Window.partitionBy(key, "day").orderBy("at")
    )
    earliest_peak = F.max(F.struct("peak", (-F.col("at")).alias("earliness"))).alias(
        "best"
    )
    daily_peaks = (
        events.withColumn("peak", change_since_midnight)
        .groupBy(key, "day")
        .agg(
            F.sum(change).alias("change"),
            F.sum("intervals").alias("intervals"),
            earliest_peak,
        )
    )
    open_at_midnight = (
        F.sum(change).over(Window.partitionBy(key).orderBy("day")) - change
    )
    return (
        daily_peaks.withColumns(
            {
                "peak": open_at_midnight + F.col("best.peak"),
                "at": -F.col("best.earliness"),
            }
        )
        .groupBy(key)
        .agg(F.sum("intervals").alias("intervals"), earliest_peak)
        .select(
            key, "intervals", "best.peak", (-F.col("best.earliness")).alias("peak_at")
        )
    )


def with_session_start(spans: DataFrame, key: str, max_gap: int) -> DataFrame:
    """Sessionize spans (`first` to `last`), giving those at most `max_gap` apart the same `session_start`.

    Pre-aggregate raw events into one span per key and `max_gap`-second time bucket before calling this. That
    produces the same sessions and bounds the spans per key by the number of buckets.
    """
    window = Window.partitionBy(key).orderBy("first", "last")
    max_prior_end = F.max("last").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_session_start = F.when(
        max_prior_end.isNull() | (F.col("first") - max_prior_end > max_gap),
        F.col("first"),
    )
    with_boundaries = spans.withColumn("session_start", new_session_start)
    return with_boundaries.withColumn(
        "session_start", F.max("session_start").over(window)
    )
