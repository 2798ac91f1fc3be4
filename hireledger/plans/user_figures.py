"""User spending metrics: per-user summaries, overall statistics and top spenders.

A rental counts once per valid user row with the same `user_id`. This multiplicity is applied as a weight
instead of materializing the join fan-out. A skewed key, such as a corporate account with a third of all
rentals, is aggregated map-side before the join to user details, and is salted for row-level joins.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hireledger.functions.times import date_to_epoch_seconds, utc_month
from hireledger.functions.values import has, sum_or_zero
from hireledger.operators.rows import (
    asc_nulls_last_order,
    top_n_per_key,
    union_all,
    count_row_occurrences,
)
from hireledger.operators.skew import HotKeys, fits_broadcast_threshold, skewed_join
from hireledger.operators.validation import accepted
from hireledger.plans.enrichment import USER_DETAIL_COLUMNS, select_user_details
from hireledger.plans.rentals import filter_valid_start
from hireledger.sources.feeds import USER_RENTALS_RULE
from hireledger.storage.scratch import stage, stage_and_count

TOP_USER_COUNT = 100


def get_user_profiles(users: DataFrame) -> DataFrame:
    """Return the distinct profiles of valid users, each with its row count (`copies`)."""
    return count_row_occurrences(select_user_details(users))


def user_copies(users: DataFrame) -> DataFrame:
    """Return the number of valid rows (`copies`) per `user_id`."""
    return count_row_occurrences(select_user_details(users).select("user_id"))


def _spending_aggregates() -> list[Column]:
    return [F.count("*").alias("rentals"), F.sum("total_amount").alias("spending")]


def _with_user_multiplicity(rentals: DataFrame, users: DataFrame) -> DataFrame:
    """Return the valid rentals of valid users, each with its number of matching user rows (`copies`)."""
    return skewed_join(
        accepted(rentals, USER_RENTALS_RULE), user_copies(users), "user_id"
    )


def aggregate_spending_by_user(rentals: DataFrame) -> DataFrame:
    """Return the count and total amount of valid rentals per `user_id`. Supports batch and streaming input."""
    return (
        accepted(rentals, USER_RENTALS_RULE)
        .groupBy("user_id")
        .agg(*_spending_aggregates())
    )


def aggregate_spending_by_user_and_vehicle(
    rentals: DataFrame, users: DataFrame, shared: bool = False
) -> DataFrame:
    """Return one row per valid user with rentals, including `copies`, and one row per vehicle those users rented.

    Each row has either a `user_id` or a `vehicle_id`, never both. All three user tables derive from this result.
    Raw rentals are never shuffled: users are broadcast if small enough, otherwise aggregated with the rentals.
    Set `shared` when both the summary and the statistics use the result, so user totals are staged exactly once.
    """
    rentals = accepted(rentals, USER_RENTALS_RULE)
    user_counts = user_copies(users)
    if fits_broadcast_threshold(user_counts):
        user_keys = ["user_id", "copies"]
        vehicle_keys = ["vehicle_id"]
        grouped = skewed_join(rentals, user_counts, "user_id").groupingSets(
            [user_keys, vehicle_keys], *user_keys, *vehicle_keys
        )
        spending = grouped.agg(*_spending_aggregates())
        return stage(spending, "zstd") if shared else spending

    totals = stage(_aggregate_renter_totals(rentals, users), "zstd")
    return union_all(
        [totals.filter(has("copies")), _find_vehicles_of_valid_users(totals, rentals)]
    )


def _aggregate_renter_totals(rentals: DataFrame, users: DataFrame) -> DataFrame:
    """Compute each renter's totals and `copies` (null without a valid user row) in a single shuffle."""
    union_inputs = [
        rentals.select("user_id", F.lit(1).alias("rentals"), "total_amount"),
        select_user_details(users).select("user_id", F.lit(1).alias("copies")),
    ]
    return (
        union_all(union_inputs)
        .groupBy("user_id")
        .agg(
            F.sum("rentals").alias("rentals"),
            F.sum("total_amount").alias("spending"),
            F.sum("copies").alias("copies"),
        )
        .filter(has("rentals"))
    )


def _pick_renter_per_vehicle(rentals: DataFrame) -> DataFrame:
    """Pick one `renter` hash per vehicle. Aggregating string IDs would make Spark sort and spill all rentals."""
    # XOR with the vehicle hash so one user isn't picked for all their vehicles. A second XOR restores the user hash.
    xor_vehicle_hash = F.hash("vehicle_id").bitwiseXOR
    return rentals.groupBy("vehicle_id").agg(
        xor_vehicle_hash(F.min(xor_vehicle_hash(F.hash("user_id")))).alias("renter")
    )


def _find_vehicles_of_valid_users(totals: DataFrame, rentals: DataFrame) -> DataFrame:
    """Return each `vehicle_id` rented by a valid user, given `totals` from `_aggregate_renter_totals`.

    If the unmatched users (renters with no valid user row) can be broadcast, they are anti-joined in one scan.
    Otherwise, a vehicle is confirmed if its `renter` hash belongs to no unmatched user. The remaining vehicles
    are checked against the IDs of all their renters, so hash collisions never affect the result.
    """
    unmatched_users = stage(totals.filter(~has("copies")).select("user_id"))

    def get_matched_vehicle_ids(df: DataFrame) -> DataFrame:
        return (
            skewed_join(df, unmatched_users, "user_id", "left_anti")
            .select("vehicle_id")
            .distinct()
        )

    if fits_broadcast_threshold(unmatched_users):
        return get_matched_vehicle_ids(rentals)
    unmatched_hashes = unmatched_users.select(
        F.hash("user_id").alias("renter"), F.lit(True).alias("doubtful")
    ).distinct()
    vehicles = skewed_join(
        stage(_pick_renter_per_vehicle(rentals), "zstd"),
        unmatched_hashes,
        "renter",
        "left",
    )
    vehicles, unconfirmed_count = stage_and_count(
        vehicles.drop("renter"), has("doubtful")
    )
    confirmed_vehicles = vehicles.filter(~has("doubtful")).select("vehicle_id")
    if not unconfirmed_count:
        return confirmed_vehicles
    unconfirmed_vehicles = stage(vehicles.filter(has("doubtful")).select("vehicle_id"))
    vehicle_renters = skewed_join(
        rentals, unconfirmed_vehicles, "vehicle_id", "left_semi"
    ).select("vehicle_id", "user_id")
    return union_all(
        [
            confirmed_vehicles,
            get_matched_vehicle_ids(stage(vehicle_renters.distinct(), "zstd")),
        ]
    )


def join_spending_to_profiles(
    spending: DataFrame, profiles: DataFrame, users: DataFrame
) -> DataFrame:
    """Join the outputs of `aggregate_spending_by_user` and `get_user_profiles(users)`.

    The join is skew-aware because one `user_id` may have a very large number of profiles.
    """
    return _select_profile_metrics(
        skewed_join(profiles, spending, "user_id", keys_from=users)
    )


def _select_profile_metrics(profiles_with_spending: DataFrame) -> DataFrame:
    return profiles_with_spending.select(
        *USER_DETAIL_COLUMNS,
        (F.col("rentals") * F.col("copies")).alias("total_rental_transactions"),
        (F.col("spending") * F.col("copies")).alias("total_spending"),
        (F.col("spending") / F.col("rentals")).alias("average_transaction_value"),
    )


def build_user_summary(
    spending: DataFrame, users: DataFrame, run_date: str
) -> DataFrame:
    """Compute the transaction count and total and average spending for each distinct user profile with rentals.

    `spending` comes from `aggregate_spending_by_user` or `aggregate_spending_by_user_and_vehicle`.
    """
    user_spending = spending.filter(has("user_id")).select(
        "user_id", "rentals", "spending"
    )
    if fits_broadcast_threshold(user_spending):
        summary = join_spending_to_profiles(
            user_spending, get_user_profiles(users), users
        )
    else:
        # Partitioning by user ID lets the profile count and the join share a single shuffle.
        hot_keys = HotKeys.find("user_id", users)
        user_details = select_user_details(users)
        summary = _select_profile_metrics(
            hot_keys.apply(
                lambda df, keys: keys.join(count_row_occurrences(df), user_spending),
                user_details,
            )
        )
    return summary.withColumn("execution_date", F.lit(run_date))


def get_top_users(summary: DataFrame, top_n: int = TOP_USER_COUNT) -> DataFrame:
    """Return the `top_n` summary rows by spending. Ties are broken by ascending user details for determinism."""
    return summary.orderBy(
        F.desc("total_spending"), *asc_nulls_last_order(*USER_DETAIL_COLUMNS)
    ).limit(top_n)


def compute_overall_statistics(spending: DataFrame, run_date: str) -> DataFrame:
    """Compute total revenue, average value, transaction count, and distinct user and vehicle counts.

    Always returns one row, even if there are no rentals.
    `spending` comes from `aggregate_spending_by_user_and_vehicle`, where only user rows have a weight (`copies`).
    """
    revenue = F.sum(F.col("spending") * F.col("copies"))
    transactions = sum_or_zero(F.col("rentals") * F.col("copies"))
    return spending.agg(
        revenue.alias("overall_total_revenue"),
        F.try_divide(revenue, transactions).alias("overall_avg_transaction_value"),
        transactions.alias("overall_total_transactions"),
        F.count("user_id").alias("overall_total_unique_users"),
        F.count("vehicle_id").alias("overall_total_unique_vehicles_rented"),
        F.lit(run_date).alias("execution_date"),
    )


def compute_statistics_by_month_end(rentals: DataFrame, users: DataFrame) -> DataFrame:
    """Compute cumulative overall statistics for each month with rentals, as of the first day of the next month.

    Users and vehicles are counted in the month of their first rental, so running totals give exact
    distinct counts. Rentals are scanned once, regardless of the number of run dates.
    """
    weight = F.col("copies")
    grouping_keys = ["user_id", "vehicle_id", "rental_month"]
    aggregated = (
        filter_valid_start(_with_user_multiplicity(rentals, users))
        .withColumn("rental_month", utc_month("start"))
        .groupingSets([[key] for key in grouping_keys], *grouping_keys)
        .agg(
            utc_month(F.min("start")).alias("month"),
            F.sum(F.col("total_amount").cast("double") * weight).alias("revenue"),
            F.sum(weight).alias("transactions"),
        )
    )
    monthly_totals = aggregated.groupBy("month").agg(
        *(
            F.sum(F.when(has("rental_month"), F.col(name))).alias(name)
            for name in ("revenue", "transactions")
        ),
        F.count("user_id").alias("users"),
        F.count("vehicle_id").alias("vehicles"),
    )
    # An unpartitioned window is safe here because only one row per calendar month remains.
    running_totals = {
        name: F.sum(name).over(Window.orderBy("month"))
        for name in monthly_totals.columns[1:]
    }
    return monthly_totals.select(
        F.add_months("month", 1).cast("string").alias("execution_date"),
        running_totals["revenue"].alias("overall_total_revenue"),
        (running_totals["revenue"] / running_totals["transactions"]).alias(
            "overall_avg_transaction_value"
        ),
        running_totals["transactions"].alias("overall_total_transactions"),
        running_totals["users"].alias("overall_total_unique_users"),
        running_totals["vehicles"].alias("overall_total_unique_vehicles_rented"),
    )


def compute_top_users_movement(
    rentals: DataFrame,
    users: DataFrame,
    previous_date: str,
    current_date: str,
    top_n: int = TOP_USER_COUNT,
) -> DataFrame:
    """Return the users who entered, left or stayed in the top spenders between two run dates, with both ranks."""
    cutoff_dates = {"previous": previous_date, "current": current_date}
    spending_exprs = (
        F.sum(
            F.when(
                F.col("start") < date_to_epoch_seconds(cutoff_date),
                F.col("total_amount"),
            )
        ).alias(period)
        for period, cutoff_date in cutoff_dates.items()
    )
    spending = (
        filter_valid_start(accepted(rentals, USER_RENTALS_RULE))
        .groupBy("user_id")
        .agg(*spending_exprs)
        .join(user_copies(users), "user_id")
        .unpivot(["user_id", "copies"], list(cutoff_dates), "list", "spending")
        .filter(has("spending"))
        .withColumn("spending", F.col("spending") * F.col("copies"))
    )
    ranked = top_n_per_key(
        spending, ["list"], [F.desc("spending"), F.asc("user_id")], top_n, "rank"
    )
    pivoted = ranked.groupBy("user_id").agg(
        *(
            F.max(F.when(F.col("list") == period, F.col(metric))).alias(
                f"{period}_{metric}"
            )
            for metric in ("rank", "spending")
            for period in cutoff_dates
        )
    )
    movement = (
        F.when(~has("previous_rank"), "entered")
        .when(~has("current_rank"), "left")
        .otherwise("stayed")
    )
    return pivoted.withColumn("movement", movement)
