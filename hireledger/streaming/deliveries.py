"""Streaming jobs over the deliveries feed, whose events arrive out of order and may be duplicated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireledger.functions.times import SECONDS_PER_DAY, SECONDS_PER_HOUR
from hireledger.functions.values import finite_or_null, has, sum_or_zero
from hireledger.plans.rentals import filter_valid_end
from hireledger.sources.feeds import DELIVERIES, RENTALS
from hireledger.storage.batches import BatchTable
from hireledger.storage.keyed import KeyedTable
from hireledger.storage.warehouse import Warehouse
from hireledger.streaming.runner import (
    Sink,
    aggregate_sink,
    dead_letter_sink,
    run_streams,
)

HOURLY_RETURNS_JOB = "hourly_returns"
DISTINCT_RENTALS_JOB = "distinct_rentals"
POSITIONS_JOB = "vehicle_positions"


def late_deliveries(warehouse: Warehouse) -> BatchTable:
    """Return the table of late deliveries written by `maintain_hourly_returns`."""
    return BatchTable(
        warehouse.spark, warehouse.path("late_deliveries"), DELIVERIES.schema
    )


def maintain_hourly_returns(
    deliveries: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    grace_seconds: int = SECONDS_PER_DAY,
) -> DataFrame:
    """Count returns and sum on-time revenue per dropoff location and UTC hour.

    A delivery received more than `grace_seconds` after the return is counted as late and written to
    `late_deliveries`. Unlike a watermark, this check is per row, so batch boundaries do not affect the result.
    """
    returns = filter_valid_end(deliveries.filter(has("dropoff_location")))
    is_late = F.col("received_at") > F.timestamp_seconds(F.col("end") + grace_seconds)
    hour_start = F.timestamp_seconds(
        F.col("end") - F.pmod("end", F.lit(SECONDS_PER_HOUR))
    ).alias("hour_start")
    hourly_totals = returns.groupBy("dropoff_location", hour_start).agg(
        F.count_if(~is_late).alias("on_time"),
        F.count_if(is_late).alias("late"),
        sum_or_zero(F.when(~is_late, finite_or_null("total_amount"))).alias("revenue"),
    )
    path = warehouse.path(HOURLY_RETURNS_JOB)
    table = KeyedTable(
        warehouse.spark, path, hourly_totals.schema, ["dropoff_location", "hour_start"]
    )
    run_streams(
        warehouse,
        HOURLY_RETURNS_JOB,
        interval,
        hours=aggregate_sink(hourly_totals, table, table.upsert),
        late=Sink(returns.filter(is_late), late_deliveries(warehouse).append),
    )
    return table.read()


def maintain_distinct_rentals(
    deliveries: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> DataFrame:
    """Deduplicate deliveries, appending each rental version once no matter how late a duplicate arrives.

    Uses an aggregation because `dropDuplicates` would shuffle all duplicates of a row to one task.
    A row is new if it was first and last seen in the same batch.
    """
    # In a stream this is the batch timestamp, which the checkpoint preserves when a batch is replayed.
    timestamped = deliveries.filter(has("rental_id")).withColumn(
        "batch_time", F.current_timestamp()
    )
    is_new = (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    versions = timestamped.groupBy(*RENTALS.columns).agg(is_new)
    missing_id_df = deliveries.filter(~has("rental_id"))
    table = BatchTable(
        warehouse.spark, warehouse.path(DISTINCT_RENTALS_JOB), RENTALS.schema
    )
    run_streams(
        warehouse,
        DISTINCT_RENTALS_JOB,
        interval,
        versions=aggregate_sink(versions.filter("is_new"), table, table.append),
        rejects=dead_letter_sink(
            warehouse, DISTINCT_RENTALS_JOB, DELIVERIES, missing_id_df
        ),
    )
    return table.read()


def maintain_vehicle_positions(
    deliveries: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> DataFrame:
    """Track where and when each vehicle was last returned.

    Keeps the latest return by event time, regardless of arrival order. Future-dated returns, whose end
    time is after `received_at`, are ignored.
    """
    returns = (
        filter_valid_end(deliveries.filter(has("vehicle_id", "dropoff_location")))
        .withColumn("returned_at", F.timestamp_seconds("end"))
        .filter(F.col("returned_at") <= F.col("received_at"))
    )
    latest = F.max(
        F.struct(
            "returned_at", "received_at", "delivery_id", "dropoff_location", "rental_id"
        )
    )
    positions = returns.groupBy("vehicle_id").agg(
        latest.returned_at.alias("returned_at"),
        latest.dropoff_location.alias("location_id"),
        latest.rental_id.alias("rental_id"),
        F.count("*").alias("deliveries"),
    )
    table = KeyedTable(
        warehouse.spark, warehouse.path(POSITIONS_JOB), positions.schema, ["vehicle_id"]
    )
    run_streams(
        warehouse,
        POSITIONS_JOB,
        interval,
        positions=aggregate_sink(positions, table, table.upsert),
    )
    return table.read()
