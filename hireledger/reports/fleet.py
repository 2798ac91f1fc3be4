"""Vehicle utilization and revenue reports."""

from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireledger.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    date_to_epoch_seconds,
)
from hireledger.functions.values import has, is_finite, null_to_zero, sum_or_zero
from hireledger.operators.intervals import to_disjoint_intervals, find_overlapping_pairs
from hireledger.operators.ordered import (
    RunningAggregate,
    with_running_aggregates_per_key,
)
from hireledger.operators.quantiles import lower_middle, get_values_at_ranks
from hireledger.operators.skew import HotKeys, skewed_join
from hireledger.plans.dimensions import get_latest_vehicles, typed_vehicles
from hireledger.plans.rentals import (
    ROUTE_COLUMNS,
    daily_rate,
    duration_seconds,
    filter_paid_trips,
    trips,
)
from hireledger.storage.scratch import stage


def utilization(rentals: DataFrame, vehicles: DataFrame, year: int) -> DataFrame:
    """Compute monthly utilization in `year` for every registered vehicle; overlapping time is counted once."""
    month_bounds = [
        date_to_epoch_seconds(f"{year + month // 12:04d}-{month % 12 + 1:02d}-01")
        for month in range(13)
    ]
    overlaps_year = (F.col("start") < month_bounds[-1]) & (
        F.col("end") > month_bounds[0]
    )
    rental_intervals = (
        trips(rentals.filter(has("vehicle_id")))
        .filter(overlaps_year)
        .select("vehicle_id", "start", "end")
    )
    monthly_exprs = (
        f"sum(greatest(least(end, {end}) - greatest(start, {begin}), 0))"
        for begin, end in pairwise(month_bounds)
    )
    monthly_seconds = F.array(*map(F.expr, monthly_exprs)).alias("seconds")

    def sum_rented_seconds(df: DataFrame, hot_keys: HotKeys) -> DataFrame:
        return (
            to_disjoint_intervals(df, hot_keys)
            .groupBy("vehicle_id")
            .agg(monthly_seconds)
        )

    vehicle_usage = HotKeys.find("vehicle_id", rentals).apply(
        sum_rented_seconds, rental_intervals
    )
    fleet = vehicles.filter(has("vehicle_id")).select("vehicle_id").distinct()
    month_starts = F.sequence(
        F.lit(date(year, 1, 1)), F.lit(date(year, 12, 1)), F.expr("INTERVAL 1 MONTH")
    )
    rented_seconds = null_to_zero(F.col("seconds")[F.month("month") - 1])
    return (
        fleet.join(vehicle_usage, "vehicle_id", "left")
        .withColumn("month", F.explode(month_starts))
        .select(
            "vehicle_id",
            "month",
            rented_seconds.alias("rented_seconds"),
            (
                rented_seconds / (F.dayofmonth(F.last_day("month")) * SECONDS_PER_DAY)
            ).alias("utilization"),
        )
    )


def find_double_bookings(rentals: DataFrame) -> DataFrame:
    """Find pairs of overlapping rentals of the same vehicle, merging each rental's rows into one booking."""
    booking_key = ("vehicle_id", "rental_id")

    def find_overlapping_bookings(df: DataFrame, hot_keys: HotKeys) -> DataFrame:
        bookings = df.groupBy(*booking_key).agg(
            F.min("start").alias("start"), F.max("end").alias("end")
        )
        return find_overlapping_pairs(bookings, hot_keys, "rental_id")

    rental_intervals = trips(rentals.filter(has(*booking_key))).select(
        *booking_key, "start", "end"
    )
    pairs = HotKeys.find("vehicle_id", rentals).apply(
        find_overlapping_bookings, rental_intervals
    )
    return pairs.select(
        "vehicle_id",
        F.least("earlier", "later").alias("rental_id_a"),
        F.greatest("earlier", "later").alias("rental_id_b"),
        F.timestamp_seconds("start").alias("overlap_start"),
        duration_seconds().alias("overlap_seconds"),
    )


def compute_turnaround(rentals: DataFrame) -> DataFrame:
    """Compute idle time, overlaps and relocations between consecutive trips for each vehicle."""
    order_by = ["start", "end", *ROUTE_COLUMNS]
    trip = F.struct(*order_by)
    gap_seconds = F.col("start") - F.col("previous.end")
    idle_seconds = F.when(gap_seconds >= 0, gap_seconds)

    def aggregate_trip_gaps(df: DataFrame, hot_keys: HotKeys) -> DataFrame:
        trips_with_previous = with_running_aggregates_per_key(
            hot_keys.sliceable(df),
            hot_keys,
            order_by,
            previous=RunningAggregate(F.max, trip),
        )
        distinct_trips = trips_with_previous.filter(~trip.eqNullSafe(F.col("previous")))
        return distinct_trips.groupBy("vehicle_id").agg(
            F.count("*").alias("trips"),
            F.count_if(gap_seconds < 0).alias("overlapping_trips"),
            (F.avg(idle_seconds) / SECONDS_PER_HOUR).alias("avg_idle_hours"),
            (F.max(idle_seconds) / SECONDS_PER_HOUR).alias("max_idle_hours"),
            F.count_if(
                F.col("pickup_location") != F.col("previous.dropoff_location")
            ).alias("relocations"),
        )

    vehicle_trips = trips(rentals.filter(has("vehicle_id", *ROUTE_COLUMNS))).select(
        "vehicle_id", *order_by
    )
    return HotKeys.find("vehicle_id", rentals).apply(aggregate_trip_gaps, vehicle_trips)


def compute_brand_year_performance(
    rentals: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Compute fleet size, rentals and revenue by brand and model year; fleet size includes never-rented vehicles."""
    vehicle_revenue = (
        rentals.filter(has("vehicle_id") & is_finite("total_amount"))
        .groupBy("vehicle_id")
        .agg(F.count("*").alias("rentals"), F.sum("total_amount").alias("revenue"))
    )
    return (
        get_latest_vehicles(vehicles, "brand", "vehicle_year")
        .join(vehicle_revenue, "vehicle_id", "left")
        .groupBy("brand", "vehicle_year")
        .agg(
            F.count("*").alias("fleet_size"),
            F.count("rentals").alias("rented_vehicles"),
            sum_or_zero("rentals").alias("rentals"),
            sum_or_zero("revenue").alias("revenue"),
        )
        .withColumn("revenue_per_vehicle", F.col("revenue") / F.col("fleet_size"))
    )


def find_price_outliers(
    rentals: DataFrame, vehicles: DataFrame, factor: float = 8.0
) -> DataFrame:
    """Find rentals whose daily rate is more than `factor` times above or below their vehicle type's exact median."""
    trips_with_rate = filter_paid_trips(rentals).withColumn("daily_rate", daily_rate())
    trips_with_type = skewed_join(
        trips_with_rate, typed_vehicles(vehicles), "vehicle_id", keys_from=rentals
    )
    rates = stage(
        trips_with_type.select(
            "rental_id", "vehicle_id", "vehicle_type", "total_amount", "daily_rate"
        )
    )
    medians = stage(
        get_values_at_ranks(
            rates, ["vehicle_type"], "daily_rate", median_rate=lower_middle
        )
    )
    rate = F.col("daily_rate")
    median = F.col("median_rate")
    direction = (
        F.when(rate > median * factor, "high")
        .when(rate < median / factor, "low")
        .alias("direction")
    )
    return (
        skewed_join(rates, medians, "vehicle_type")
        .select("*", direction)
        .filter(has("direction"))
    )
