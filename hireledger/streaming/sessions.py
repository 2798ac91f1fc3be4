"""Incremental sessionization of customer activity from a rental stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireledger.functions.times import SECONDS_PER_HOUR
from hireledger.functions.values import finite_or_null, has, sum_or_zero
from hireledger.operators.intervals import with_session_start
from hireledger.plans.rentals import filter_valid_start
from hireledger.sources.feeds import BIGINT, DOUBLE, TEXT, TIMESTAMP, build_schema
from hireledger.storage.cache import materialized
from hireledger.storage.keyed import KeyedTable
from hireledger.storage.warehouse import Warehouse
from hireledger.streaming.runner import Sink, run_streams

JOB = "user_sessions"

_SESSION_SCHEMA = build_schema(
    user_id=TEXT,
    first_start=TIMESTAMP,
    last_start=TIMESTAMP,
    rentals=BIGINT,
    spending=DOUBLE,
)


def stored_sessions(warehouse: Warehouse) -> KeyedTable:
    """Return the sessions table, bucketed by user."""
    return KeyedTable(
        warehouse.spark,
        warehouse.path(JOB),
        _SESSION_SCHEMA,
        ["user_id", "first_start"],
        bucketed=True,
    )


def maintain_user_sessions(
    rentals: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    max_gap_seconds: int = 72 * SECONDS_PER_HOUR,
) -> DataFrame:
    """Group each user's rentals into sessions, with at most `max_gap_seconds` between consecutive start times.

    Spark's session windows either need a watermark to finalize sessions or emit all of them on every trigger.
    The sessions table serves as the state instead: each batch reads its users' buckets and upserts the affected
    sessions, so an arbitrarily late rental can still extend a session or merge two.
    """
    table = stored_sessions(warehouse)

    def process_batch(batch_id: str, batch_df: DataFrame) -> None:
        with materialized(_spans(batch_df, max_gap_seconds)) as spans:
            changes = _compute_session_changes(
                spans, table.read(among=spans.select("user_id")), max_gap_seconds
            )
            table.upsert(batch_id, changes, removed=F.col("absorbed"))

    rental_starts = filter_valid_start(rentals.filter(has("user_id"))).select(
        "user_id", "start", "total_amount"
    )
    run_streams(warehouse, JOB, interval, sessions=Sink(rental_starts, process_batch))
    return table.read()


def _spans(rental_starts: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Pre-aggregate to one span per user and `max_gap_seconds` window, whose rentals always share a session."""
    by_period = rental_starts.groupBy(
        "user_id", F.floor(F.col("start") / max(max_gap_seconds, 1)).alias("period")
    )
    return by_period.agg(
        F.min("start").alias("first"),
        F.max("start").alias("last"),
        F.count("*").alias("rentals"),
        sum_or_zero(finite_or_null("total_amount")).alias("spending"),
        F.lit(True).alias("is_new"),
    ).drop("period")


def _compute_session_changes(
    new_spans: DataFrame, existing_sessions: DataFrame, max_gap_seconds: int
) -> DataFrame:
    """Return new and updated sessions, plus existing ones flagged `absorbed` because their start moved earlier."""
    existing_spans = existing_sessions.select(
        "user_id",
        F.unix_seconds("first_start").alias("first"),
        F.unix_seconds("last_start").alias("last"),
        "rentals",
        "spending",
        F.lit(False).alias("is_new"),
    )
    spans = with_session_start(
        new_spans.unionByName(existing_spans), "user_id", max_gap_seconds
    )
    has_stale_key = ~F.col("is_new") & (F.col("first") != F.col("session_start"))
    keys = F.when(has_stale_key, F.array("session_start", "first")).otherwise(
        F.array("session_start")
    )
    return (
        spans.withColumn("key", F.explode(keys))
        .groupBy("user_id", "key")
        .agg(
            F.timestamp_seconds("key").alias("first_start"),
            F.timestamp_seconds(F.max("last")).alias("last_start"),
            F.sum("rentals").alias("rentals"),
            F.sum("spending").alias("spending"),
            F.bool_or("is_new").alias("grew"),
            F.bool_or(F.col("key") != F.col("session_start")).alias("absorbed"),
        )
        .filter(F.col("grew") | F.col("absorbed"))
    )
