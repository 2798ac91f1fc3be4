"""Incrementally update user spending and location metrics from a rental stream, reusing the batch jobs' plans."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireledger.operators.rows import union_all
from hireledger.operators.validation import rejected
from hireledger.plans import fleet_figures, user_figures
from hireledger.plans.enrichment import USER_DETAIL_COLUMNS
from hireledger.sources import feeds
from hireledger.sources.feeds import BIGINT, DOUBLE, FLOAT, RENTALS, TEXT, build_schema
from hireledger.storage.cache import materialized
from hireledger.storage.keyed import KeyedTable
from hireledger.storage.published import (
    LOCATION_PERFORMANCE,
    USER_SUMMARY,
    PublishedTable,
)
from hireledger.storage.scratch import stage
from hireledger.storage.warehouse import Warehouse
from hireledger.streaming.runner import (
    Sink,
    aggregate_sink,
    dead_letter_sink,
    run_streams,
)

USER_SPENDING_JOB = "live_user_spending"
LOCATION_JOB = "live_location_performance"

_LOCATION_KEYS = ("pickup_state", "pickup_city", "location_id", "location_name")
_VEHICLE_PICKUP_SCHEMA = build_schema(vehicle_id=TEXT, pickup_location=BIGINT)
_PICKUP_TOTALS_SCHEMA = build_schema(
    pickup_location=BIGINT,
    rentals=BIGINT,
    revenue=DOUBLE,
    timed_rentals=BIGINT,
    seconds=DOUBLE,
    max_amount=FLOAT,
    min_amount=FLOAT,
    vehicles=BIGINT,
)


def _live_table(
    warehouse: Warehouse,
    job: str,
    published_table: PublishedTable,
    keys: tuple[str, ...],
) -> KeyedTable:
    schema = build_schema(
        *(field for field in published_table.schema if field.name != "execution_date")
    )
    return KeyedTable(warehouse.spark, warehouse.path(job), schema, keys)


def stored_visits(warehouse: Warehouse) -> KeyedTable:
    """Return the table of (vehicle, pickup location) pairs seen so far, bucketed by vehicle."""
    path = warehouse.path(f"{LOCATION_JOB}_vehicles")
    return KeyedTable(
        warehouse.spark,
        path,
        _VEHICLE_PICKUP_SCHEMA,
        _VEHICLE_PICKUP_SCHEMA.names,
        bucketed=True,
    )


def maintain_user_spending(
    rentals: DataFrame,
    users: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update and return the per-user summary. Each batch upserts only the affected users.

    The state is a count and a sum per `user_id`; user details are joined to the changed totals.
    """
    summary = _live_table(
        warehouse, USER_SPENDING_JOB, USER_SUMMARY, USER_DETAIL_COLUMNS
    )
    profiles = stage(user_figures.get_user_profiles(users))

    def upsert_batch(batch_id: str, spending: DataFrame) -> None:
        # Materialize first: a join may short-circuit, but state is committed only once the whole batch is computed.
        with materialized(spending):
            summary.upsert(
                batch_id,
                user_figures.join_spending_to_profiles(spending, profiles, users),
            )

    rejected_df = rejected(rentals, feeds.USER_RENTALS_RULE, distinct=False)
    run_streams(
        warehouse,
        USER_SPENDING_JOB,
        interval,
        totals=aggregate_sink(
            user_figures.aggregate_spending_by_user(rentals), summary, upsert_batch
        ),
        rejects=dead_letter_sink(warehouse, USER_SPENDING_JOB, RENTALS, rejected_df),
    )
    return summary.read()


def maintain_location_performance(
    rentals: DataFrame,
    vehicles: DataFrame,
    locations: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update and return the location metrics.

    Streaming aggregations do not support exact distinct counts, so the (vehicle, pickup location) pairs seen
    so far are stored. Each batch adds its totals and its count of new pairs to the stored totals.
    """
    spark = warehouse.spark
    metrics = _live_table(warehouse, LOCATION_JOB, LOCATION_PERFORMANCE, _LOCATION_KEYS)
    totals = KeyedTable(
        spark,
        warehouse.path(f"{LOCATION_JOB}_totals"),
        _PICKUP_TOTALS_SCHEMA,
        ["pickup_location"],
    )
    visits = stored_visits(warehouse)
    vehicle_record_counts = stage(fleet_figures.count_vehicle_records(vehicles))

    # Each upsert is idempotent per batch and reads the previous table's stored rows, so a crash between them is safe.
    def process_batch(batch_id: str, batch_df: DataFrame) -> None:
        with materialized(
            fleet_figures.aggregate_vehicle_totals(batch_df, locations)
        ) as batch_totals:
            matched_totals = batch_totals.join(vehicle_record_counts, "vehicle_id")
            existing_visits = visits.read(among=batch_totals.select("vehicle_id"))
            visits.upsert(
                batch_id,
                matched_totals.join(
                    existing_visits, _VEHICLE_PICKUP_SCHEMA.names, "left_anti"
                ),
            )

            new_visits = visits.upserted_by(batch_id).select(
                "pickup_location", F.lit(1).alias("vehicles")
            )
            existing_totals = totals.read(
                among=batch_totals.select("pickup_location").distinct()
            )
            by_location = union_all(
                [matched_totals, new_visits, existing_totals]
            ).groupBy("pickup_location")
            agg_exprs = fleet_figures.weighted_total_aggregates(
                weight=F.coalesce("copies", F.lit(1))
            )
            totals.upsert(
                batch_id,
                by_location.agg(*agg_exprs, F.sum("vehicles").alias("vehicles")),
            )
        metrics.upsert(
            batch_id,
            fleet_figures.compute_location_metrics(
                totals.upserted_by(batch_id), locations
            ),
        )

    rejected_df = rejected(rentals, feeds.FLEET_RENTALS_RULE, distinct=False)
    run_streams(
        warehouse,
        LOCATION_JOB,
        interval,
        totals=Sink(rentals, process_batch),
        rejects=dead_letter_sink(warehouse, LOCATION_JOB, RENTALS, rejected_df),
    )
    return metrics.read()
