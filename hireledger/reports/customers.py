"""Customer value, retention and driver license compliance reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hireledger.functions.times import (
    SECONDS_PER_DAY,
    to_epoch_day,
    date_to_epoch_seconds,
    utc_day,
    utc_month,
)
from hireledger.functions.values import (
    cents,
    finite_or_null,
    has,
    is_finite,
    null_to_zero,
    sum_or_zero,
)
from hireledger.operators.ordered import (
    RunningAggregate,
    with_global_running_aggregates,
    split_into_sorted_slices,
)
from hireledger.operators.quantiles import get_values_at_ranks
from hireledger.operators.rows import union_all, with_epoch_seconds
from hireledger.operators.skew import skewed_join
from hireledger.plans.rentals import filter_valid_start, trips
from hireledger.storage.scratch import stage


def compute_rfm_scores(rentals: DataFrame) -> DataFrame:
    """Score each renter from 1 to 5 on recency, frequency and monetary value (RFM); ties get the same score.

    A score is one plus the number of quintile boundaries strictly below the value. Only the boundaries
    are needed, which avoids a global sort of the users.
    """
    user_metrics = stage(
        filter_valid_start(rentals.filter(has("user_id") & is_finite("total_amount")))
        .groupBy("user_id")
        .agg(
            to_epoch_day(F.max("start")).alias("recency"),
            F.count("*").alias("frequency"),
            F.sum(cents("total_amount")).alias("monetary"),
        )
    )
    measures = user_metrics.columns[1:]
    quintile_ranks = {
        f"end_{quintile}": lambda size, quintile=quintile: F.ceil(size * quintile / 5)
        for quintile in range(1, 5)
    }
    boundaries = get_values_at_ranks(
        user_metrics.unpivot([], measures, "measure", "value"),
        ["measure"],
        "value",
        **quintile_ranks,
    )
    thresholds = {measure: values for measure, *values in boundaries.collect()}

    def score_measure(measure: str) -> Column:
        return sum(
            (
                (F.col(measure) > threshold).cast("int")
                for threshold in thresholds.get(measure, [])
            ),
            F.lit(1),
        )

    return user_metrics.select(
        "user_id",
        F.date_from_unix_date("recency").alias("last_rental_day"),
        F.col("frequency").alias("rentals"),
        (F.col("monetary") / 100).alias("spending"),
        *(score_measure(measure).alias(f"{measure}_score") for measure in measures),
    )


def compute_spend_concentration(
    rentals: DataFrame, cutoff_percent: int = 80
) -> DataFrame:
    """Rank paying users by spending and flag the top spenders who account for `cutoff_percent` of the total."""
    order_by = [F.desc("cents"), F.asc("user_id")]
    paying_users = (
        rentals.filter(has("user_id") & is_finite("total_amount"))
        .groupBy("user_id")
        .agg(F.sum(cents("total_amount")).alias("cents"))
        .filter(F.col("cents") > 0)
    )
    slices = split_into_sorted_slices(paying_users, order_by)
    total_cents = F.lit(slices.agg(F.sum("cents")).first()[0]).cast("double")
    ranked_users = with_global_running_aggregates(
        slices,
        order_by,
        users_ahead=RunningAggregate(F.sum, F.lit(1).cast("long")),
        cents_ahead=RunningAggregate(F.sum, F.col("cents")),
    )
    preceding_cents = null_to_zero("cents_ahead")
    return ranked_users.select(
        "user_id",
        (F.col("cents") / 100).alias("spending"),
        (null_to_zero("users_ahead") + 1).alias("spend_rank"),
        ((preceding_cents + F.col("cents")) / total_cents).alias("cumulative_share"),
        (preceding_cents * 100 < total_cents * cutoff_percent).alias("is_key_customer"),
    )


def compute_cohort_retention(rentals: DataFrame) -> DataFrame:
    """Compute monthly active users, retention and revenue for cohorts defined by first rental month."""
    user_months = (
        filter_valid_start(rentals.filter(has("user_id")))
        .groupBy("user_id", utc_month("start").alias("month"))
        .agg(F.sum(finite_or_null("total_amount")).alias("revenue"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    )
    months_since = (
        F.months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    cohort_activity = user_months.groupBy("cohort_month", "month").agg(
        F.count("*").alias("active_users"), sum_or_zero("revenue").alias("revenue")
    )
    # Every user is active in their cohort's first month, so the maximum equals the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_month"))
    return cohort_activity.select(
        "cohort_month",
        months_since,
        cohort_size.alias("cohort_size"),
        "active_users",
        (F.col("active_users") / cohort_size).alias("retention"),
        "revenue",
    )


def _get_active_days(rentals: DataFrame) -> DataFrame:
    """Return distinct (user, rental start day) pairs, limiting each user to one row per calendar day."""
    valid_rentals = filter_valid_start(rentals.filter(has("user_id")))
    return valid_rentals.select(
        "user_id", to_epoch_day("start").alias("day")
    ).distinct()


def compute_signup_conversion(rentals: DataFrame, users: DataFrame) -> DataFrame:
    """Compute total conversions, 30-day conversions and mean days to first rental per signup month."""
    signups = (
        with_epoch_seconds(users.filter(has("user_id")), created="creation_date")
        .filter(has("created"))
        .groupBy("user_id")
        .agg(F.min("created").alias("created"))
    )
    days_since_signup = to_epoch_day("start") - to_epoch_day("created")
    conversions = (
        filter_valid_start(skewed_join(rentals, signups, "user_id"))
        .filter(days_since_signup >= 0)
        .groupBy("user_id", "created")
        .agg(F.min(days_since_signup).alias("wait"))
    )
    return (
        union_all([signups, conversions.drop("user_id")])
        .groupBy(utc_month("created").alias("signup_month"))
        .agg(
            F.count("user_id").alias("accounts"),
            F.count("wait").alias("converted"),
            F.count_if(F.col("wait") <= 30).alias("converted_30d"),
            F.avg("wait").alias("avg_wait_days"),
        )
    )


def count_rolling_active_users(
    rentals: DataFrame, window_days: tuple[int, ...] = (1, 7, 28)
) -> DataFrame:
    """Compute the exact number of distinct active users in each trailing window, for every day.

    Each active day is carried forward only until the user's next one, which prevents double counting.
    Users can therefore be pre-aggregated by day before the counts are exploded over the following days.
    """
    user_window = Window.partitionBy("user_id").orderBy("day")
    days_since_active = F.col("age")
    activity_intervals = _get_active_days(rentals).select(
        "day",
        F.least(
            F.lead("day").over(user_window) - F.col("day"), F.lit(max(window_days))
        ).alias("reach"),
        F.lag("day").over(user_window).isNull().alias("is_first"),
    )
    interval_counts = stage(
        activity_intervals.groupBy("day", "reach").agg(
            F.count("*").alias("users"), F.count_if("is_first").alias("new")
        )
    )
    exploded_counts = interval_counts.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.col("reach") - 1))
    )
    date_spine = interval_counts.select(
        F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day")
    )
    return (
        date_spine.join(
            exploded_counts.withColumn("day", F.col("day") + days_since_active),
            "day",
            "left",
        )
        .groupBy(F.date_from_unix_date("day").alias("day"))
        .agg(
            *(
                sum_or_zero(F.when(days_since_active < days, F.col("users"))).alias(
                    f"active_{days}d"
                )
                for days in window_days
            ),
            sum_or_zero(F.when(days_since_active == 0, F.col("new"))).alias(
                "new_users"
            ),
        )
    )


def find_dormant_users(
    rentals: DataFrame, users: DataFrame, run_date: str, idle_days: int = 90
) -> DataFrame:
    """Return active accounts with no rental in the `idle_days` before the run date, with their past spending."""
    run_date_seconds = date_to_epoch_seconds(run_date)
    rental_history = (
        filter_valid_start(rentals.filter(has("user_id")))
        .filter(F.col("start") < run_date_seconds)
        .groupBy("user_id")
        .agg(
            F.max("start").alias("last_start"),
            F.count("*").alias("rentals"),
            F.sum(finite_or_null("total_amount")).alias("spending"),
        )
    )
    active_accounts = (
        users.filter(has("user_id") & (F.col("is_active") == 1))
        .select("user_id")
        .distinct()
    )
    return (
        active_accounts.join(rental_history, "user_id", "left")
        .filter(
            ~has("last_start")
            | (F.col("last_start") < run_date_seconds - idle_days * SECONDS_PER_DAY)
        )
        .select(
            "user_id",
            utc_day("last_start").alias("last_rental_day"),
            (run_date_seconds // SECONDS_PER_DAY - to_epoch_day("last_start")).alias(
                "idle_days"
            ),
            null_to_zero("rentals").alias("rentals"),
            null_to_zero("spending").alias("spending"),
        )
    )


def find_expired_license_rentals(rentals: DataFrame, users: DataFrame) -> DataFrame:
    """Return rentals that ended after the user's latest license expiry date, flagging those that began after it."""
    licenses = (
        with_epoch_seconds(
            users.filter(has("user_id")), expires="driver_license_expiry"
        )
        .filter(has("expires"))
        .groupBy("user_id")
        .agg(utc_day(F.max("expires")).alias("license_expiry"))
    )
    rental_periods = (
        trips(rentals.filter(has("rental_id", "user_id")), min_seconds=0)
        .groupBy("rental_id", "user_id")
        .agg(
            utc_day(F.min("start")).alias("first_day"),
            utc_day(F.max("end")).alias("last_day"),
        )
    )
    expiry = F.col("license_expiry")
    return (
        skewed_join(rental_periods, licenses, "user_id", keys_from=rentals)
        .filter(F.col("last_day") > expiry)
        .select(
            "rental_id",
            "user_id",
            expiry,
            F.datediff("last_day", expiry).alias("days_over"),
            (F.col("first_day") > expiry).alias("expired_at_pickup"),
        )
    )
