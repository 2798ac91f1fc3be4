"""Reports on month-over-month revenue drivers and time to repeat rental."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hireledger.functions.times import (
    SECONDS_PER_DAY,
    to_epoch_day,
    date_to_epoch_seconds,
    utc_month,
)
from hireledger.functions.values import cents, has, null_to_zero, sum_or_zero
from hireledger.operators.rows import top_n_per_key
from hireledger.operators.skew import skewed_join
from hireledger.plans.dimensions import get_location_cities, typed_vehicles
from hireledger.plans.rentals import (
    billed_days,
    filter_paid_rentals,
    filter_paid_trips,
    filter_valid_start,
)


def compute_revenue_bridge(rentals: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Decompose the monthly change in paid-trip revenue into volume, length and rate effects.

    One row per vehicle type and start month. Revenue is rentals * days per rental * daily rate. The factors
    are updated sequentially, so the effects sum to the total change. The change and its effects are null
    if the previous month had no paid trips.
    """
    trips_with_type = skewed_join(
        filter_paid_trips(rentals),
        typed_vehicles(vehicles),
        "vehicle_id",
        keys_from=rentals,
    )
    monthly_totals = trips_with_type.groupBy(
        "vehicle_type", utc_month("start").alias("month")
    ).agg(
        F.count("*").alias("rentals"),
        F.sum(billed_days()).alias("billed_days"),
        (F.sum(cents("total_amount")) / 100).alias("revenue"),
    )
    previous_row = F.lag(F.struct(*monthly_totals.columns)).over(
        Window.partitionBy("vehicle_type").orderBy("month")
    )
    previous_month = F.when(
        previous_row.month == F.add_months("month", -1), previous_row
    )
    revenue_at_new_volume = (
        previous_month.revenue * F.col("rentals") / previous_month.rentals
    )
    revenue_at_new_length = (
        previous_month.revenue * F.col("billed_days") / previous_month.billed_days
    )
    return monthly_totals.withColumns(
        {
            "revenue_change": F.col("revenue") - previous_month.revenue,
            "volume_effect": revenue_at_new_volume - previous_month.revenue,
            "length_effect": revenue_at_new_length - revenue_at_new_volume,
            "rate_effect": F.col("revenue") - revenue_at_new_length,
        }
    )


def compute_customer_movement(rentals: DataFrame, run_date: str) -> DataFrame:
    """Segment customers by month-over-month change in spending, for each month starting before the run date.

    A customer is 'new' in their first paid month, 'lapsed' in the month their spending stops and 'won_back'
    when it resumes; otherwise the label is 'grew', 'shrank' or 'steady'. The segments' revenue changes sum
    to the month's total change.
    """
    user_window = Window.partitionBy("user_id").orderBy("month")
    month = F.col("month")
    previous_active_month = F.lag(month).over(user_window)
    next_month = F.add_months(month, 1)
    user_months = (
        filter_valid_start(filter_paid_rentals(rentals.filter(has("user_id"))))
        .filter(F.col("start") < date_to_epoch_seconds(run_date))
        .groupBy("user_id", utc_month("start").alias("month"))
        .agg(F.sum(cents("total_amount")).alias("now"))
        .withColumns(
            {
                "before": F.when(
                    previous_active_month == F.add_months(month, -1),
                    F.lag("now").over(user_window),
                ),
                "is_first": previous_active_month.isNull(),
                "stays": F.lead(month).over(user_window).eqNullSafe(next_month),
            }
        )
    )
    current_cents = F.col("now")
    previous_cents = F.col("before")
    movement = (
        F.when(F.col("is_first"), "new")
        .when(previous_cents.isNull(), "won_back")
        .when(current_cents > previous_cents, "grew")
        .when(current_cents < previous_cents, "shrank")
        .otherwise("steady")
    )
    active_row = F.struct(
        month, movement.alias("movement"), current_cents, previous_cents
    )
    lapsed_row = F.struct(
        next_month.alias("month"),
        F.lit("lapsed").alias("movement"),
        F.lit(0.0).alias("now"),
        current_cents.alias("before"),
    )
    return (
        user_months.select(
            F.inline(
                F.when(F.col("stays"), F.array(active_row)).otherwise(
                    F.array(active_row, lapsed_row)
                )
            )
        )
        .filter(F.unix_date(month) < date_to_epoch_seconds(run_date) // SECONDS_PER_DAY)
        .groupBy("month", "movement")
        .agg(
            F.count("*").alias("customers"),
            (F.sum(current_cents) / 100).alias("revenue"),
            (F.sum(current_cents - null_to_zero(previous_cents)) / 100).alias(
                "revenue_change"
            ),
        )
    )


def compute_repeat_curve(
    rentals: DataFrame, locations: DataFrame, run_date: str
) -> DataFrame:
    """Estimate the cumulative repeat rate by state of first pickup and weeks since that pickup.

    A repeat is a rental on a later day. Uses the Kaplan-Meier estimator with right-censoring: a customer is
    at risk (`waiting`) only in weeks fully observed before the run date, so recently acquired customers do
    not bias later weeks downward.
    """
    run_epoch_day = date_to_epoch_seconds(run_date) // SECONDS_PER_DAY
    active_days = (
        filter_valid_start(rentals.filter(has("user_id", "pickup_location")))
        .filter(F.col("start") < run_epoch_day * SECONDS_PER_DAY)
        .groupBy("user_id", to_epoch_day("start").alias("day"))
        .agg(F.min("pickup_location").alias("location_id"))
    )
    first_two_days = top_n_per_key(
        active_days, ["user_id"], [F.asc("day")], 2, "visit"
    ).groupBy("user_id")
    customers = first_two_days.agg(
        F.min_by("location_id", "day").alias("location_id"),
        F.ceil((F.max("day") - F.min("day")) / 7).alias("back_in"),
        F.floor((run_epoch_day - 1 - F.min("day")) / 7).alias("watched"),
    )
    has_returned = F.col("back_in").between(1, F.col("watched"))
    weekly_counts = (
        customers.groupBy(
            "location_id",
            F.when(has_returned, F.col("back_in"))
            .otherwise(F.col("watched"))
            .alias("week"),
        )
        .agg(F.count("*").alias("leaving"), F.count_if(has_returned).alias("returned"))
        .join(get_location_cities(locations), "location_id", "left")
        .groupBy("state", "week")
        .agg(
            F.sum("leaving").alias("leaving"), sum_or_zero("returned").alias("returned")
        )
    )
    state_window = Window.partitionBy("state")
    survival_probability = F.product(1 - F.col("returned") / F.col("waiting")).over(
        state_window.orderBy("week")
    )
    return (
        weekly_counts.withColumn(
            "waiting", F.sum("leaving").over(state_window.orderBy(F.desc("week")))
        )
        .filter(F.col("returned") > 0)
        .select(
            "state",
            "week",
            "waiting",
            "returned",
            (1 - survival_probability).alias("share_returned"),
        )
    )
