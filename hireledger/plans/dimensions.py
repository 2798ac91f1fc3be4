"""Prepare the user, vehicle and location dimensions for joins, handling duplicate and missing ids."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireledger.functions.values import has
from hireledger.operators.rows import (
    first_per_key,
    desc_nulls_last_order,
    deduplicate_by_key,
    asc_nulls_last_order,
    with_epoch_seconds,
)
from hireledger.operators.validation import accepted
from hireledger.sources.feeds import ValidationRule


@dataclass(frozen=True)
class Cleaning:
    """Options for cleaning a dimension before joining rentals to it.

    No cleaning is applied by default: incomplete vehicles and locations still match, and an id that appears
    twice double-counts its rentals. `valid_only` keeps only rows that pass the job's validation rule, and
    `unique_ids` deduplicates by id.
    """

    valid_only: bool = False
    unique_ids: bool = False

    def apply(self, df: DataFrame, rule: ValidationRule) -> DataFrame:
        if self.valid_only:
            df = accepted(df, rule)
        return deduplicate_by_key(df, rule.feed.key) if self.unique_ids else df


NO_CLEANING = Cleaning()


def get_latest_vehicles(vehicles: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns from each vehicle's latest record, breaking ties by their lowest values."""
    records = with_epoch_seconds(
        vehicles.filter(has("vehicle_id")), updated="last_update_timestamp"
    )
    latest = first_per_key(
        records,
        ["vehicle_id"],
        [*desc_nulls_last_order("updated"), *asc_nulls_last_order(*columns)],
    )
    return latest.select("vehicle_id", *columns)


def typed_vehicles(vehicles: DataFrame) -> DataFrame:
    """Return the vehicles whose latest record has a `vehicle_type`."""
    return get_latest_vehicles(vehicles, "vehicle_type").filter(has("vehicle_type"))


def get_location_cities(locations: DataFrame, key: str = "location_id") -> DataFrame:
    """Return each location's first `state` and `city` in sort order, with the id aliased as `key`."""
    cities = locations.filter(has("location_id")).select(
        F.col("location_id").alias(key), "state", "city"
    )
    return first_per_key(cities, [key], asc_nulls_last_order("state", "city"))


def get_location_coordinates(
    locations: DataFrame, key: str = "location_id", output_column: str = "position"
) -> DataFrame:
    """Return the minimum valid (latitude, longitude) struct as `output_column` for each location that has one."""
    has_valid_coordinates = F.col("latitude").between(-90, 90) & F.col(
        "longitude"
    ).between(-180, 180)
    coordinates = F.struct(
        *(F.col(axis).cast("double").alias(axis) for axis in ("latitude", "longitude"))
    )
    valid_locations = locations.filter(has("location_id") & has_valid_coordinates)
    return valid_locations.groupBy(F.col("location_id").alias(key)).agg(
        F.min(coordinates).alias(output_column)
    )
