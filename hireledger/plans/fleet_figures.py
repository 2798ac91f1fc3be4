"""How pickup locations and vehicle types perform.

A rental counts once for every combination of a record of its vehicle, a row of its pickup and a row of
its dropoff; an unknown vehicle drops it and an unknown location does not. Rentals are reduced to
additive totals per vehicle before they meet the register and the repeats become weights, so neither a
busy airport nor a busy vehicle weighs on a single task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hireledger.functions.times import SECONDS_PER_HOUR
from hireledger.operators.rows import count_row_occurrences
from hireledger.operators.skew import skewed_join
from hireledger.operators.validation import accepted
from hireledger.plans.enrichment import prefix_location_columns, select_vehicle_types
from hireledger.plans.rentals import duration_seconds, with_epoch_times
from hireledger.sources.feeds import FLEET_RENTALS_RULE

_ADDITIVE_MEASURES = ("rentals", "revenue", "timed_rentals", "seconds")


def with_location_multiplicity(
    rentals: DataFrame, locations: DataFrame, role: str
) -> DataFrame:
    """Add `<role>_copies`, the number of rows each rental would fan out to in a left join to that location."""
    join_key = f"{role}_location"
    count_column = f"{role}_copies"
    location_counts = count_row_occurrences(
        locations.select(F.col("location_id").alias(join_key)), count_column
    )
    return skewed_join(rentals, location_counts, join_key, "left").withColumn(
        count_column, F.coalesce(count_column, F.lit(1))
    )


def count_vehicle_records(vehicles: DataFrame) -> DataFrame:
    """Return the number of records (`copies`) per `vehicle_id`."""
    return count_row_occurrences(vehicles.select("vehicle_id"))


def weighted_total_aggregates(weight: Column | int = 1) -> list[Column]:
    """Return aggregate expressions that roll up partial totals, multiplying additive measures by `weight`."""
    return [
        *(
            F.sum(F.col(measure) * weight).alias(measure)
            for measure in _ADDITIVE_MEASURES
        ),
        F.max("max_amount").alias("max_amount"),
        F.min("min_amount").alias("min_amount"),
    ]


def compute_rental_totals(rentals: DataFrame, locations: DataFrame) -> DataFrame:
    """Return each valid rental's vehicle, pickup and measures, weighted by dropoff location multiplicity."""
    valid_rentals = with_epoch_times(
        with_location_multiplicity(
            accepted(rentals, FLEET_RENTALS_RULE), locations, "dropoff"
        )
    )
    weight = F.col("dropoff_copies")
    amount = F.col("total_amount")
    return valid_rentals.select(
        "vehicle_id",
        "pickup_location",
        weight.alias("rentals"),
        (amount.cast("double") * weight).alias("revenue"),
        F.when(duration_seconds().isNotNull(), weight).alias("timed_rentals"),
        (duration_seconds().cast("double") * weight).alias("seconds"),
        amount.alias("max_amount"),
        amount.alias("min_amount"),
    )


def aggregate_vehicle_totals(rentals: DataFrame, locations: DataFrame) -> DataFrame:
    """Aggregate the output of `compute_rental_totals` by vehicle and pickup location."""
    return (
        compute_rental_totals(rentals, locations)
        .groupBy("vehicle_id", "pickup_location")
        .agg(*weighted_total_aggregates())
    )


def _aggregate_by_vehicle_type(
    totals: DataFrame, vehicles: DataFrame, *extra_keys: str
) -> DataFrame:
    """Roll up per-vehicle totals by type. The `vehicles` column counts each vehicle under only one of its types."""
    is_first_type = (
        F.row_number().over(Window.partitionBy("vehicle_id").orderBy("vehicle_type"))
        == 1
    )
    vehicle_types = count_row_occurrences(select_vehicle_types(vehicles)).withColumn(
        "is_first_type", is_first_type
    )
    return (
        totals.join(vehicle_types, "vehicle_id")
        .groupBy("vehicle_type", *extra_keys)
        .agg(
            *weighted_total_aggregates(F.col("copies")),
            F.count_if("is_first_type").alias("vehicles"),
        )
    )


def _aggregate_across_pickups(
    totals: DataFrame, locations: DataFrame, key: str
) -> DataFrame:
    """Aggregate totals by `key`, weighting each row by its pickup location multiplicity."""
    weighted = with_location_multiplicity(totals, locations, "pickup")
    return weighted.groupBy(key).agg(*weighted_total_aggregates(F.col("pickup_copies")))


def aggregate_fleet_totals(
    rentals: DataFrame, vehicles: DataFrame, locations: DataFrame
) -> DataFrame:
    """Aggregate totals by pickup location and vehicle type.

    The result stays small regardless of rental volume, and both performance tables are derived from it.
    """
    return _aggregate_by_vehicle_type(
        aggregate_vehicle_totals(rentals, locations), vehicles, "pickup_location"
    )


def _mean_amount() -> Column:
    return F.col("revenue") / F.col("rentals")


def _mean_hours() -> Column:
    return F.try_divide("seconds", "timed_rentals") / SECONDS_PER_HOUR


def compute_location_metrics(
    pickup_totals: DataFrame, locations: DataFrame
) -> DataFrame:
    """Compute metrics per distinct location id, name, city and state from pickup totals and `vehicles` counts."""
    joined = pickup_totals.join(
        count_row_occurrences(prefix_location_columns(locations, "pickup")),
        "pickup_location",
        "left",
    )
    weight = F.coalesce("copies", F.lit(1))
    return joined.select(
        "pickup_state",
        "pickup_city",
        F.col("pickup_location").alias("location_id"),
        F.col("pickup_location_name").alias("location_name"),
        (F.col("revenue") * weight).alias("total_revenue_at_location"),
        (F.col("rentals") * weight).alias("total_transactions_at_location"),
        _mean_amount().alias("avg_transaction_amount_at_location"),
        F.col("max_amount").alias("max_transaction_amount_at_location"),
        F.col("min_amount").alias("min_transaction_amount_at_location"),
        F.col("vehicles").alias("unique_vehicles_rented_at_location"),
        _mean_hours().alias("avg_rental_duration_hours_at_location"),
    )


def location_performance(
    totals: DataFrame, locations: DataFrame, run_date: str
) -> DataFrame:
    """Compute revenue, transactions, amounts, distinct vehicles and mean duration per pickup location.

    `totals` is the output of `aggregate_fleet_totals`.
    """
    pickup_totals = totals.groupBy("pickup_location").agg(
        *weighted_total_aggregates(), F.sum("vehicles").alias("vehicles")
    )
    metrics = compute_location_metrics(pickup_totals, locations)
    state, city, *other_columns = metrics.columns
    return metrics.select(
        state, city, F.lit(run_date).alias("execution_date"), *other_columns
    )


def vehicle_type_performance(
    totals: DataFrame, locations: DataFrame, run_date: str
) -> DataFrame:
    """Compute revenue, transactions, mean duration and mean amount per vehicle type.

    `totals` is the output of `aggregate_fleet_totals`. Type names are not normalized.
    """
    return _select_vehicle_type_metrics(
        _aggregate_across_pickups(totals, locations, "vehicle_type"), run_date
    )


def compute_standalone_vehicle_type_performance(
    rentals: DataFrame, vehicles: DataFrame, locations: DataFrame, run_date: str
) -> DataFrame:
    """Compute the same result as `vehicle_type_performance` when location metrics are not needed.

    Skipping the grouping by pickup location saves a shuffle.
    """
    vehicle_totals = _aggregate_across_pickups(
        compute_rental_totals(rentals, locations), locations, "vehicle_id"
    )
    return _select_vehicle_type_metrics(
        _aggregate_by_vehicle_type(vehicle_totals, vehicles), run_date
    )


def _select_vehicle_type_metrics(type_totals: DataFrame, run_date: str) -> DataFrame:
    return type_totals.select(
        "vehicle_type",
        F.lit(run_date).alias("execution_date"),
        F.col("revenue").alias("total_revenue_by_vehicle_type"),
        F.col("rentals").alias("total_transactions_by_vehicle_type"),
        _mean_hours().alias("avg_rental_duration_hours_by_vehicle_type"),
        _mean_amount().alias("avg_transaction_amount_by_vehicle_type"),
    )
