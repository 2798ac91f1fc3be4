"""Vehicle register history (SCD Type 2) and point-in-time compliance checks on rentals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireledger.functions.times import to_epoch_day, to_epoch_seconds
from hireledger.functions.values import has
from hireledger.operators.ordered import (
    RunningAggregate,
    with_running_aggregates_per_key,
)
from hireledger.operators.rows import union_all, with_epoch_seconds
from hireledger.operators.skew import HotKeys
from hireledger.plans.rentals import filter_valid_start

TRACKED_COLUMNS = ("active", "vehicle_type", "expiration_date")


def _get_timestamped_records(vehicles: DataFrame) -> DataFrame:
    vehicles_with_id = vehicles.filter(has("vehicle_id"))
    return with_epoch_seconds(vehicles_with_id, updated="last_update_timestamp").filter(
        has("updated")
    )


def find_invalid_history_records(vehicles: DataFrame) -> DataFrame:
    """Return records excluded from the history because they lack a vehicle id or a parseable update timestamp."""
    return vehicles.filter(
        ~has("vehicle_id") | to_epoch_seconds("last_update_timestamp").isNull()
    )


def vehicle_history(vehicles: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each vehicle's tracked columns, without gaps or overlaps.

    If several records share an update timestamp, the one with the greatest tracked values is kept.
    """

    def build_validity_periods(df: DataFrame, hot_keys: HotKeys) -> DataFrame:
        deduplicated = df.groupBy("vehicle_id", "updated").agg(
            F.max("tracked").alias("tracked")
        )
        previous_record = RunningAggregate(F.max, F.struct("updated", "tracked"))
        with_previous = with_running_aggregates_per_key(
            deduplicated, hot_keys, ["updated"], previous=previous_record
        )
        changes = with_previous.filter(
            ~F.col("tracked").eqNullSafe(F.col("previous.tracked"))
        ).drop("previous")
        return with_running_aggregates_per_key(
            changes,
            hot_keys,
            [F.desc("updated")],
            until=RunningAggregate(F.min, F.col("updated")),
        )

    records = _get_timestamped_records(vehicles).select(
        "vehicle_id", "updated", F.struct(*TRACKED_COLUMNS).alias("tracked")
    )
    versions = HotKeys.find("vehicle_id", vehicles).apply(
        build_validity_periods, records
    )
    return versions.select(
        "vehicle_id",
        F.timestamp_seconds("updated").alias("valid_from"),
        F.timestamp_seconds("until").alias("valid_to"),
        F.col("until").isNull().alias("is_current"),
        "tracked.*",
    )


def find_rentals_on_inactive_vehicles(
    rentals: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Find rentals whose vehicle was inactive or past its registration expiration date at the start time.

    Implements an as-of join by unioning vehicle records with rental starts and forward-filling the latest
    record per vehicle. This avoids joining each rental to every record of its vehicle.
    """
    is_inactive = F.col("in_force.active") == 0
    is_expired = to_epoch_day("in_force.expires") < to_epoch_day("at")

    def find_violations(df: DataFrame, hot_keys: HotKeys) -> DataFrame:
        # Vehicle records have a null rental id and sort first, so they apply to rentals starting at the same timestamp.
        latest_record = RunningAggregate(F.max, F.col("record"))
        matched = with_running_aggregates_per_key(
            hot_keys.sliceable(df),
            hot_keys,
            ["at", "rental_id"],
            in_force=latest_record,
        )
        return matched.filter(has("rental_id") & (is_inactive | is_expired)).distinct()

    record_struct = F.struct(
        "updated", "active", to_epoch_seconds("expiration_date").alias("expires")
    ).alias("record")
    records = _get_timestamped_records(vehicles).select(
        "vehicle_id", F.col("updated").alias("at"), record_struct
    )
    rental_starts = filter_valid_start(rentals.filter(has("rental_id", "vehicle_id")))
    events = union_all(
        [
            records,
            rental_starts.select("vehicle_id", F.col("start").alias("at"), "rental_id"),
        ]
    )
    violations = HotKeys.find("vehicle_id", rentals, vehicles).apply(
        find_violations, events
    )
    return violations.select(
        "rental_id",
        "vehicle_id",
        F.timestamp_seconds("at").alias("start_time"),
        F.timestamp_seconds("in_force.updated").alias("record_time"),
        is_inactive.eqNullSafe(True).alias("inactive"),
        is_expired.eqNullSafe(True).alias("expired"),
    )
