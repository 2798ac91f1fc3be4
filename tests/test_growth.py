"""Tests for the growth reports and feed monitors against hand-computed results."""

import math
from datetime import date, timedelta

import pytest

from hireledger.operators.rows import create_literal_df
from hireledger.quality.monitoring import compute_value_drift, detect_volume_anomalies
from hireledger.reports.growth import (
    compute_customer_movement,
    compute_repeat_curve,
    compute_revenue_bridge,
)
from hireledger.sources.feeds import BIGINT, RENTALS, TEXT, build_schema
from tests.comparison import assert_same_rows, to_sorted_rows


def rental(start_date, user_id="ann", amount=100.0, days=1, location_id=1):
    return (
        "r",
        user_id,
        "v",
        str(start_date),
        str(start_date + timedelta(days)),
        location_id,
        location_id,
        amount,
    )


def table(spark, *rentals):
    return create_literal_df(
        spark, [*rentals, (None,) * len(RENTALS.columns)], RENTALS.schema
    )


def month(month_number):
    return date(2023, month_number, 1)


def test_revenue_bridge_effects_sum_to_revenue_change(spark):
    rentals_df = table(
        spark,
        rental(month(1)),
        *[rental(month(2), amount=240.0, days=3)] * 2,
        rental(month(4)),
    )
    vehicle_schema = build_schema(
        vehicle_id=TEXT, vehicle_type=TEXT, last_update_timestamp=TEXT
    )
    assert to_sorted_rows(
        compute_revenue_bridge(
            rentals_df,
            create_literal_df(spark, [("v", "suv", None)] * 2, vehicle_schema),
        )
    ) == [
        ("suv", month(1), 1, 1, 100.0, None, None, None, None),
        ("suv", month(2), 2, 6, 480.0, 380.0, 100.0, 400.0, -120.0),
        ("suv", month(4), 1, 1, 100.0, None, None, None, None),
    ]


def test_customer_movement_covers_every_state_with_no_lapse_after_run_date(spark):
    charges = {1: 10.0, 2: 30.0, 3: 30.0, 4: 5.0, 5: -5.0, 7: 8.0, 8: 9.0}
    rentals_df = table(
        spark,
        *(
            rental(month(month_number), amount=amount)
            for month_number, amount in charges.items()
        ),
    )
    assert to_sorted_rows(compute_customer_movement(rentals_df, "2023-08-01")) == [
        (month(1), "new", 1, 10.0, 10.0),
        (month(2), "grew", 1, 30.0, 20.0),
        (month(3), "steady", 1, 30.0, 0.0),
        (month(4), "shrank", 1, 5.0, -25.0),
        (month(5), "lapsed", 1, 0.0, -5.0),
        (month(7), "won_back", 1, 8.0, 8.0),
    ]


def test_censored_customers_do_not_lower_repeat_rate_in_later_weeks(spark):
    days_by_user = {
        "quick": [0, 7, 8],
        "slow": [0, 0, 15],
        "never": [0],
        "recent": [20],
        "yesterday": [26, 27],
    }
    rentals_df = table(
        spark,
        *(
            rental(month(1) + timedelta(day), user_id)
            for user_id in days_by_user
            for day in days_by_user[user_id]
        ),
    )
    locations_df = create_literal_df(
        spark,
        [(1, "CA", "LA")],
        build_schema(location_id=BIGINT, state=TEXT, city=TEXT),
    )
    assert_same_rows(
        compute_repeat_curve(rentals_df, locations_df, "2023-01-29"),
        [("CA", 1, 4, 1, 1 / 4), ("CA", 3, 2, 1, 5 / 8)],
    )


def test_volume_anomalies_flag_missing_and_doubled_days_but_not_weekly_seasonality(
    spark,
):
    missing_day = date(2023, 3, 1)
    doubled_day = date(2023, 3, 7)
    days = [month(1) + timedelta(offset) for offset in range(70)]
    pickup_counts = {day: 2 if day.isoweekday() == 7 else 20 for day in days} | {
        missing_day: 0,
        doubled_day: 40,
    }
    rentals_df = table(
        spark, *(rental(day) for day in days for _ in range(pickup_counts[day]))
    )
    assert to_sorted_rows(
        detect_volume_anomalies(rentals_df, "2023-03-12").drop("deviation")
    ) == [(1, missing_day, 0, 20), (1, doubled_day, 40, 20)]


def test_amounts_in_cents_cause_drift_only_in_amount_feature(spark):
    baseline_df, cents_df = (
        table(spark, *[rental(month(1), amount=amount)] * 50)
        for amount in (90.0, 9_000.0)
    )
    psi_by_feature = dict(
        to_sorted_rows(
            compute_value_drift(baseline_df, cents_df).select(
                "feature", "stability_index"
            )
        )
    )
    assert psi_by_feature.pop("amount") == pytest.approx(2 * 50 / 52.5 * math.log(101))
    assert list(psi_by_feature.values()) == [0] * 5
