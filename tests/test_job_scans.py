"""Tests for how many times the jobs scan their input feeds. All users and rentals are synthetic."""

import pytest
from pyspark.sql import functions as F

from hireledger.errors import TooManyRejectsError
from hireledger.jobs.queries import catalog_reopen, published_content_check
from hireledger.jobs.release import JobOptions, publish_job_outputs
from hireledger.jobs.user_job import publish_user_tables
from hireledger.operators.rows import create_literal_df
from hireledger.operators.skew import fits_broadcast_threshold
from hireledger.plans.user_figures import (
    compute_overall_statistics,
    aggregate_spending_by_user_and_vehicle,
    user_copies,
    build_user_summary,
)
from hireledger.session import configured
from hireledger.sources.feeds import RENTALS, RULES, USER_JOB, USER_RENTALS_RULE
from hireledger.sources.tables import read_table
from hireledger.storage import published
from hireledger.storage.scratch import stage
from hireledger.storage.warehouse import Warehouse, dead_letter_folder_name
from tests.comparison import assert_same_rows, to_sorted_rows
from tests.test_user_figures import RUN_DATE, make_rentals_df, make_users_df

DAY_BEFORE = "2024-01-07"
ALLOW_EMPTY_OPTIONS = JobOptions(allow_empty=True)
# In the users fixture, u1 has two rows, u2 has one, u3 has one that is rejected, and u9 has none.
KNOWN_PAIRS = [("u1", "v1"), ("u1", "v1"), ("u2", "v2")]
UNMATCHED_PAIRS = [("u9", "v2"), ("u9", "v3"), ("u3", "v4"), ("U1", "v5")]
REJECTED_PAIRS = [(None, "v6"), ("", "v7"), ("u2", None)]
PAIRS = KNOWN_PAIRS + UNMATCHED_PAIRS + REJECTED_PAIRS


@pytest.fixture(scope="module")
def users(spark):
    users_without_rentals = [(f"idle{i}", "Eve") for i in range(5_000)]
    return stage(
        make_users_df(
            spark,
            ("u1", "Ann"),
            ("u1", "Ann"),
            ("u2", "Bob"),
            ("u3", None),
            (None, "Cat"),
            *users_without_rentals,
        )
    )


@pytest.fixture
def too_many_users_to_broadcast(spark, users):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": 3_000}):
        assert not fits_broadcast_threshold(user_copies(users))
        yield


def watched(df):
    """Return the DataFrame instrumented with an accumulator, and a function that returns its scan count."""
    rows_scanned = df.sparkSession.sparkContext.accumulator(0)
    row_count = df.count()

    def count_row():
        rows_scanned.add(1)
        return True

    return (
        stage(df.coalesce(1)).filter(
            F.udf(count_row, "boolean").asNondeterministic()()
        ),
        lambda: rows_scanned.value / row_count,
    )


def test_user_metrics_scan_rentals_once_for_users_and_once_for_vehicles(
    spark, users, too_many_users_to_broadcast
):
    rentals_df, get_scan_count = watched(make_rentals_df(spark, *PAIRS))
    spending = aggregate_spending_by_user_and_vehicle(rentals_df, users)
    summary_df = build_user_summary(spending, users, RUN_DATE).select(
        "user_id", "total_rental_transactions", "total_spending"
    )
    assert_same_rows(summary_df, [("u1", 4, 40.0), ("u2", 1, 10.0)])
    assert_same_rows(
        compute_overall_statistics(spending, RUN_DATE),
        [(50.0, 10.0, 5, 2, 2, RUN_DATE)],
    )
    assert get_scan_count() == 2


@pytest.mark.parametrize("route", ["too_many_users_to_broadcast", "as_if_huge"])
@pytest.mark.parametrize(
    ("pairs", "statistics"),
    [
        (KNOWN_PAIRS, (50.0, 10.0, 5, 2, 2)),
        (UNMATCHED_PAIRS, (None, None, 0, 0, 0)),
        ([], (None, None, 0, 0, 0)),
    ],
    ids=["no strangers", "only strangers", "no rentals"],
)
def test_statistics_handle_all_matched_all_unmatched_and_empty_input(
    spark, request, users, warehouse, route, pairs, statistics
):
    request.getfixturevalue(route)
    publish_user_tables(
        make_rentals_df(spark, *pairs), users, warehouse, RUN_DATE, ALLOW_EMPTY_OPTIONS
    )
    assert_same_rows(
        warehouse.published(published.OVERALL_STATISTICS, RUN_DATE),
        [(*statistics, RUN_DATE)],
    )


@pytest.mark.parametrize(
    "distinct", [True, False], ids=["distinct rejects", "every reject"]
)
def test_row_counts_and_dead_letter_write_share_one_scan(spark, warehouse, distinct):
    valid = ("r1", "u1", "v1", None, "", None, None, 10.0)
    null_user, blank_user = (
        ("r2", user_id, "v1", "a\nb", None, 1, 2, 10.0) for user_id in (None, "")
    )
    nan_amount = ("r3", "u1", "v1", None, None, 1, 2, float("nan"))
    all_null = (None,) * 8
    rows = [
        valid,
        valid,
        null_user,
        blank_user,
        nan_amount,
        nan_amount,
        all_null,
        all_null,
    ]
    rentals_df, get_scan_count = watched(create_literal_df(spark, rows, RENTALS.schema))
    result = publish_job_outputs(
        warehouse,
        RUN_DATE,
        [(USER_RENTALS_RULE, rentals_df)],
        dict,
        JobOptions(distinct_rejects=distinct),
    )
    assert (result.rentals.read, result.rentals.rejected) == (8, 6)
    assert_same_rows(
        warehouse.dead_letters(USER_JOB, RENTALS),
        [null_user, nan_amount, all_null] * (1 if distinct else 2),
    )
    assert get_scan_count() == 1


@pytest.mark.parametrize(
    "distinct", [True, False], ids=["distinct rejects", "every reject"]
)
@pytest.mark.parametrize(
    ("pairs", "rejects"),
    [([], 0), (KNOWN_PAIRS, 0), (REJECTED_PAIRS, 3)],
    ids=["none", "all good", "all bad"],
)
def test_row_counts_handle_empty_all_valid_and_all_rejected_input(
    spark, warehouse, distinct, pairs, rejects
):
    for rentals_df in (
        make_rentals_df(spark, *pairs),
        stage(make_rentals_df(spark, *pairs)),
    ):
        result = publish_job_outputs(
            warehouse,
            RUN_DATE,
            [(USER_RENTALS_RULE, rentals_df)],
            dict,
            JobOptions(distinct_rejects=distinct),
        )
        assert (result.rentals.read, result.rentals.rejected) == (len(pairs), rejects)
        assert warehouse.dead_letters(USER_JOB, RENTALS).count() == rejects


def test_reject_threshold_counts_duplicates_in_every_feed(spark, warehouse):
    users_df = make_users_df(spark, ("u1", "Ann"), *[("u3", None)] * 3)
    with pytest.raises(TooManyRejectsError, match=r"75\.0% of users"):
        publish_user_tables(
            make_rentals_df(spark, *KNOWN_PAIRS),
            users_df,
            warehouse,
            RUN_DATE,
            JobOptions(max_rejected_share=0.6),
        )


def test_second_run_date_does_not_rescan_rentals(spark, awkward_dir, monkeypatch):
    rentals_df, get_scan_count = watched(read_table(spark, awkward_dir, RENTALS))
    monkeypatch.setattr(
        "hireledger.sources.tables.read_table",
        lambda spark, folder, feed: (
            rentals_df if feed is RENTALS else read_table(spark, folder, feed)
        ),
    )
    one_date_counts = to_sorted_rows(
        catalog_reopen(spark, awkward_dir, previous_date=RUN_DATE, run_date=RUN_DATE)
    )
    scans_for_one_date = get_scan_count()
    two_date_counts = to_sorted_rows(
        catalog_reopen(spark, awkward_dir, previous_date=DAY_BEFORE, run_date=RUN_DATE)
    )
    assert two_date_counts == [
        (table, 2 * row_count, 2 * partition_count)
        for table, row_count, partition_count in one_date_counts
    ]
    assert get_scan_count() - scans_for_one_date == scans_for_one_date > 0


def test_second_run_date_output_matches_standalone_run(
    spark, awkward_dir, warehouse, as_if_huge
):
    standalone_warehouse = Warehouse.at(spark)
    published_content_check(spark, awkward_dir, standalone_warehouse.root, DAY_BEFORE)
    catalog_reopen(spark, awkward_dir, warehouse.root, DAY_BEFORE, RUN_DATE)
    for table in published.TABLES:
        assert_same_rows(
            warehouse.published(table, DAY_BEFORE),
            to_sorted_rows(standalone_warehouse.published(table, DAY_BEFORE)),
        )
    for rule in RULES:
        expected_rejects = to_sorted_rows(
            standalone_warehouse.dead_letters(rule.job, rule.feed)
        )
        assert expected_rejects
        for run_date in (DAY_BEFORE, RUN_DATE):
            assert_same_rows(
                warehouse.dead_letters(
                    rule.job, rule.feed, dead_letter_folder_name(run_date)
                ),
                expected_rejects,
            )
