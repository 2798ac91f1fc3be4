"""Demand and revenue reports by location and time.

Window functions run over rentals already aggregated by day, hour or vehicle type, so partition size is
bounded by those dimensions rather than by a location's rental volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hireledger.functions.geo import great_circle_km
from hireledger.functions.times import (
    SECONDS_PER_HOUR,
    to_epoch_day,
    iso_weekday,
    utc_day,
    utc_hour_of_day,
)
from hireledger.functions.values import (
    cents,
    finite_or_null,
    has,
    is_finite,
    null_to_zero,
    sum_or_zero,
)
from hireledger.operators.intervals import compute_peak_concurrency
from hireledger.operators.quantiles import (
    lower_middle,
    upper_middle,
    get_values_at_ranks,
)
from hireledger.operators.rows import (
    first_per_key,
    deduplicate_by_key,
    asc_nulls_last_order,
    top_n_per_key,
    count_row_occurrences,
)
from hireledger.operators.skew import skewed_join
from hireledger.operators.validation import accepted
from hireledger.plans.dimensions import (
    get_location_cities,
    get_location_coordinates,
    typed_vehicles,
)
from hireledger.plans.rentals import (
    ROUTE_COLUMNS,
    duration_seconds,
    filter_valid_start,
    trips,
)
from hireledger.sources.feeds import FLEET_RENTALS_RULE, LOCATIONS_RULE, VEHICLES_RULE
from hireledger.storage.scratch import stage

_GEOGRAPHY_COLUMNS = ("state", "city", "location_id")
_ROLLUP_LEVELS = ("total", "state", "city", "location")


def compute_deduplicated_performance(
    rentals: DataFrame, vehicles: DataFrame, locations: DataFrame
) -> DataFrame:
    """Compute location metrics from deduplicated rentals, joining only valid vehicle and location rows."""
    valid_vehicles = accepted(vehicles, VEHICLES_RULE).select("vehicle_id").distinct()
    location_details = first_per_key(
        accepted(locations, LOCATIONS_RULE),
        ["location_id"],
        asc_nulls_last_order("state", "city", "location_name"),
    )
    metrics = (
        deduplicate_by_key(accepted(rentals, FLEET_RENTALS_RULE), "rental_id")
        .groupBy(F.col("pickup_location").alias("location_id"), "vehicle_id")
        .agg(F.sum("total_amount").alias("revenue"), F.count("*").alias("transactions"))
        .join(valid_vehicles, "vehicle_id")
        .groupBy("location_id")
        .agg(
            F.sum("revenue").alias("revenue"),
            F.sum("transactions").alias("transactions"),
            F.count("*").alias("unique_vehicles"),
        )
    )
    return metrics.join(location_details, "location_id", "left").select(
        "location_id",
        F.col("state").alias("pickup_state"),
        F.col("city").alias("pickup_city"),
        "location_name",
        *metrics.columns[1:],
    )


def compute_daily_revenue_trend(rentals: DataFrame) -> DataFrame:
    """Compute gap-filled daily revenue per location, with a 7-day rolling sum and a 7-day lag."""
    daily_window = Window.partitionBy("pickup_location").orderBy("day")
    daily_totals = (
        filter_valid_start(
            rentals.filter(has("pickup_location") & is_finite("total_amount"))
        )
        .groupBy("pickup_location", to_epoch_day("start").alias("day"))
        .agg(F.count("*").alias("rentals"), F.sum(cents("total_amount")).alias("cents"))
        .withColumn(
            "quiet_days",
            null_to_zero(F.lead("day").over(daily_window) - F.col("day") - 1),
        )
    )
    gap_filled = daily_totals.withColumn(
        "later", F.explode(F.sequence(F.lit(0), "quiet_days"))
    ).select(
        "pickup_location",
        (F.col("day") + F.col("later")).alias("day"),
        *(
            null_to_zero(F.when(F.col("later") == 0, F.col(name))).alias(name)
            for name in ("rentals", "cents")
        ),
    )
    return gap_filled.select(
        "pickup_location",
        F.date_from_unix_date("day").alias("day"),
        "rentals",
        (F.col("cents") / 100).alias("revenue"),
        (F.sum("cents").over(daily_window.rowsBetween(-6, 0)) / 100).alias(
            "revenue_7d"
        ),
        (F.lag("cents", 7).over(daily_window) / 100).alias("revenue_week_before"),
    )


def compute_geography_rollup(rentals: DataFrame, locations: DataFrame) -> DataFrame:
    """Roll up rentals, revenue and exact distinct users and vehicles by location, city, state and overall.

    A native rollup with two distinct counts would expand every rental into twelve rows. Instead, reduce
    each user and vehicle to one row per location, sort those rows by state and city, and count the id only
    at its first occurrence in each area of a level. The resulting counts are additive.
    """
    entity_totals = (
        rentals.filter(has("pickup_location") & is_finite("total_amount"))
        .select(
            "pickup_location",
            "total_amount",
            F.posexplode(F.array("user_id", "vehicle_id")),
        )
        .toDF("pickup_location", "total_amount", "kind", "id")
        .groupBy("pickup_location", "kind", "id")
        .agg(F.count("*").alias("rentals"), F.sum("total_amount").alias("revenue"))
    )
    enriched = skewed_join(
        entity_totals,
        get_location_cities(locations, "pickup_location"),
        "pickup_location",
        "left",
        keys_from=rentals,
    )
    entity_window = Window.partitionBy("id", "kind").orderBy("state", "city")
    coarsest_changed_level = (
        F.when(
            F.lag("location_id").over(entity_window).isNull(),
            _ROLLUP_LEVELS.index("total"),
        )
        .when(
            ~F.lag("state").over(entity_window).eqNullSafe(F.col("state")),
            _ROLLUP_LEVELS.index("state"),
        )
        .when(
            ~F.lag("city").over(entity_window).eqNullSafe(F.col("city")),
            _ROLLUP_LEVELS.index("city"),
        )
        .otherwise(_ROLLUP_LEVELS.index("location"))
    )
    partial_aggregates = (
        enriched.withColumnRenamed("pickup_location", "location_id")
        .withColumn("new_from", coarsest_changed_level)
        .groupBy(*_GEOGRAPHY_COLUMNS, "kind", "new_from")
        .agg(
            F.sum("rentals").alias("rentals"),
            F.sum("revenue").alias("revenue"),
            F.count("id").alias("ids"),
        )
        .select("*", F.posexplode(F.lit(list(_ROLLUP_LEVELS))).alias("depth", "level"))
    )
    is_user = F.col("kind") == 0
    is_first_in_area = F.col("new_from") <= F.col("depth")
    area_columns = (
        F.when(F.col("depth") > index, F.col(name)).alias(name)
        for index, name in enumerate(_GEOGRAPHY_COLUMNS)
    )
    return partial_aggregates.groupBy("level", *area_columns).agg(
        F.sum(F.when(is_user, F.col("rentals"))).alias("rentals"),
        F.sum(F.when(is_user, F.col("revenue"))).alias("revenue"),
        sum_or_zero(F.when(is_user & is_first_in_area, F.col("ids"))).alias(
            "unique_users"
        ),
        sum_or_zero(F.when(~is_user & is_first_in_area, F.col("ids"))).alias(
            "unique_vehicles"
        ),
    )


def get_top_vehicle_types_by_city(
    rentals: DataFrame, vehicles: DataFrame, locations: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each pickup city's most rented vehicle types, with their share of its rentals of known type."""
    type_counts = (
        count_row_occurrences(
            rentals.filter(has("pickup_location")).select(
                "vehicle_id", "pickup_location"
            ),
            "rentals",
        )
        .join(typed_vehicles(vehicles), "vehicle_id")
        .groupBy("pickup_location", "vehicle_type")
        .agg(F.sum("rentals").alias("rentals"))
        .join(
            get_location_cities(locations, "pickup_location"), "pickup_location", "left"
        )
        .groupBy("state", "city", "vehicle_type")
        .agg(F.sum("rentals").alias("rentals"))
        .withColumn("share", _share("rentals", "state", "city"))
    )
    rank_order = [F.desc("rentals"), F.asc("vehicle_type")]
    ranked = top_n_per_key(
        type_counts, ["state", "city"], rank_order, top_n, "type_rank"
    )
    return ranked.select(
        "state", "city", "type_rank", "vehicle_type", "rentals", "share"
    )


def compute_route_performance(rentals: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute rental count, revenue, exact median duration and distance per ordered (pickup, dropoff) pair."""
    rentals_with_route = rentals.filter(has(*ROUTE_COLUMNS))
    durations = stage(
        trips(rentals_with_route).select(
            *ROUTE_COLUMNS, duration_seconds().alias("seconds")
        )
    )
    median_bounds = get_values_at_ranks(
        durations, ROUTE_COLUMNS, "seconds", lower=lower_middle, upper=upper_middle
    )
    return (
        rentals_with_route.groupBy(*ROUTE_COLUMNS)
        .agg(
            F.count("*").alias("rentals"),
            sum_or_zero(finite_or_null("total_amount")).alias("revenue"),
        )
        .join(median_bounds, list(ROUTE_COLUMNS), "left")
        .join(
            get_location_coordinates(locations, "pickup_location", "origin"),
            "pickup_location",
            "left",
        )
        .join(
            get_location_coordinates(locations, "dropoff_location", "destination"),
            "dropoff_location",
            "left",
        )
        .select(
            *ROUTE_COLUMNS,
            "rentals",
            "revenue",
            ((F.col("lower") + F.col("upper")) / 2 / SECONDS_PER_HOUR).alias(
                "median_hours"
            ),
            great_circle_km("origin", "destination").alias("distance_km"),
        )
    )


def compute_fleet_balance(rentals: DataFrame) -> DataFrame:
    """Compute daily departures, arrivals and the cumulative net change in vehicles per location."""
    movements = (
        F.struct(
            F.col(location_column).alias("location_id"),
            utc_day(time_column).alias("day"),
            F.lit(is_arrival).alias("back"),
        )
        for location_column, time_column, is_arrival in (
            ("pickup_location", "start", False),
            ("dropoff_location", "end", True),
        )
    )
    daily_counts = (
        trips(rentals.filter(has(*ROUTE_COLUMNS)), min_seconds=0)
        .select(F.inline(F.array(*movements)))
        .groupBy("location_id", "day")
        .agg(
            F.count_if(~F.col("back")).alias("departures"),
            F.count_if("back").alias("arrivals"),
        )
    )
    cumulative_window = Window.partitionBy("location_id").orderBy("day")
    return daily_counts.withColumn(
        "balance",
        F.sum(F.col("arrivals") - F.col("departures")).over(cumulative_window),
    )


def compute_peak_load(rentals: DataFrame) -> DataFrame:
    """Compute peak concurrent rentals per pickup location and the time the peak was first reached."""
    intervals = trips(rentals.filter(has("pickup_location"))).select(
        "pickup_location", "start", "end"
    )
    return compute_peak_concurrency(intervals, "pickup_location").select(
        "pickup_location",
        F.col("intervals").alias("rentals"),
        F.col("peak").alias("peak_rentals"),
        F.timestamp_seconds("peak_at").alias("peak_time"),
    )


def compute_hourly_demand(rentals: DataFrame) -> DataFrame:
    """Compute pickups, share of the location's total and mean amount per location, UTC weekday and hour."""
    hourly_metrics = (
        filter_valid_start(rentals.filter(has("pickup_location")))
        .groupBy(
            "pickup_location",
            iso_weekday(utc_day("start")).alias("weekday"),
            utc_hour_of_day("start").alias("hour_of_day"),
        )
        .agg(
            F.count("*").alias("pickups"),
            F.avg(finite_or_null("total_amount")).alias("avg_amount"),
        )
    )
    share = _share("pickups", "pickup_location").alias("share")
    return hourly_metrics.select(
        "pickup_location", "weekday", "hour_of_day", "pickups", share, "avg_amount"
    )


def _share(measure: str, *partition_columns: str) -> Column:
    return F.col(measure) / F.sum(measure).over(Window.partitionBy(*partition_columns))
