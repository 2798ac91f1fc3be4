"""Test user metrics when the users table is too large to broadcast. All users and rentals are synthetic."""

from pyspark.sql import functions as F

from hireledger.operators.rows import create_literal_df
from hireledger.plans.user_figures import (
    compute_overall_statistics,
    aggregate_spending_by_user_and_vehicle,
    build_user_summary,
)
from hireledger.sources.feeds import RENTALS, USERS
from tests.comparison import assert_same_rows

RUN_DATE = "2024-01-08"


def make_users_df(spark, *ids_and_names):
    rows = [
        (user_id, name, "Lee", "lee@example.com", None, None, None, "2023-01-01", 1)
        for user_id, name in ids_and_names
    ]
    return create_literal_df(spark, rows, USERS.schema)


def make_rentals_df(spark, *user_vehicle_pairs):
    rows = [
        ("r1", user_id, vehicle_id, None, None, None, None, 10.0)
        for user_id, vehicle_id in user_vehicle_pairs
    ]
    return create_literal_df(spark, rows, RENTALS.schema)


def test_hash_collision_with_unknown_user_does_not_affect_vehicle_count(
    spark, as_if_huge
):
    user_id, unknown_id = "u123324", "u128809"
    assert (
        spark.range(1)
        .select(F.hash(F.lit(user_id)) == F.hash(F.lit(unknown_id)))
        .first()[0]
    )
    users_df = make_users_df(
        spark,
        (user_id, "Ann"),
        (user_id, "Ann"),
        ("u2", "Bob"),
        ("u3", "Cat"),
        ("u4", None),
    )
    pairs = [
        (user_id, "v1"),
        (unknown_id, "v2"),
        (user_id, "v3"),
        (unknown_id, "v3"),
        ("u2", "v4"),
        ("u4", "v5"),
    ]
    spending_df = aggregate_spending_by_user_and_vehicle(
        make_rentals_df(spark, *pairs), users_df
    )
    assert_same_rows(
        spending_df.select("vehicle_id").dropna(), [("v1",), ("v3",), ("v4",)]
    )
    assert_same_rows(
        compute_overall_statistics(spending_df, RUN_DATE),
        [(50.0, 10.0, 5, 2, 3, RUN_DATE)],
    )


def test_user_summary_counts_duplicates_for_hot_and_regular_keys(spark, as_if_huge):
    users_df = make_users_df(
        spark,
        *[("u1", "Ann")] * 5,
        ("u1", "Anne"),
        *[("u2", "Bob")] * 2,
        *[(None, "Cat")] * 5
    )
    spending_df = aggregate_spending_by_user_and_vehicle(
        make_rentals_df(spark, ("u1", "v1"), ("u1", "v2"), ("u2", "v1")), users_df
    )
    summary_df = build_user_summary(spending_df, users_df, RUN_DATE).select(
        "first_name", "total_rental_transactions", "total_spending"
    )
    assert_same_rows(
        summary_df, [("Ann", 10, 100.0), ("Anne", 2, 20.0), ("Bob", 2, 20.0)]
    )
