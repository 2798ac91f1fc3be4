"""Test the physical plan properties that determine whether a query scales to large data."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from hireledger.jobs import queries as jobs
from hireledger.models import queries as models
from hireledger.plans import queries as plans
from hireledger.reports import queries as reports
from hireledger.session import configured
from hireledger.uploads import queries as uploads


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(query):
        with configured(spark, {"spark.sql.maxMetadataStringLength": 2_000}):
            query(spark, sample_dir).explain()
        return capsys.readouterr().out

    return explain


def test_scan_prunes_columns_and_pushes_down_filters(plan_of):
    (scan,) = re.findall(
        r"FileScan parquet \[rental_id.*", plan_of(plans.user_transaction_summary)
    )
    assert "rental_start_time" not in scan and "pickup_location" not in scan
    assert re.search(
        r"PushedFilters: \[.*IsNotNull\(user_id\).*IsNotNull\(total_amount\)", scan
    )


def test_timestamp_used_in_filter_is_parsed_once(plan_of):
    assert (
        sum(
            "RLIKE" in line
            for line in plan_of(reports.daily_revenue_trend).splitlines()
        )
        == 1
    )


def test_vehicle_turnaround_shuffles_once_without_hot_keys(plan_of):
    assert plan_of(reports.vehicle_turnaround).count("Exchange") == 1


def test_partial_deduplication_runs_before_shuffle(plan_of):
    plan = plan_of(reports.deduplicated_location_performance)
    assert re.search(
        r"Exchange hashpartitioning\(rental_id.*\n.*WindowGroupLimit.*Partial", plan
    )


def test_user_summary_aggregates_rentals_before_join(spark, plan_of):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = plan_of(plans.user_transaction_summary)
    assert re.search(
        r"Exchange hashpartitioning\(user_id#\d+, \d+\).*\n.*partial_sum\(total_amount",
        plan,
    )
    assert "_salt" not in plan


def test_user_summary_shuffles_user_details_once(spark, plan_of):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = plan_of(plans.user_transaction_summary)
    assert (
        plan.count("Exchange")
        == len(re.findall(r"Exchange hashpartitioning\(user_id#\d+, \d+\)", plan))
        == 2
    )


@pytest.fixture
def plans_written(monkeypatch, capsys):
    """Return a function that lists the physical plans of all Parquet writes so far, including staging writes."""
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain()
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return lambda: capsys.readouterr().out.split("== Physical Plan ==")


def test_statistics_do_not_join_unaggregated_rentals_to_users(
    spark, sample_dir, plans_written
):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        jobs.overall_transaction_statistics(spark, sample_dir)
    rental_scan_plans = [
        plan for plan in plans_written() if "FileScan parquet [rental_id" in plan
    ]
    assert "partial_sum(total_amount" in rental_scan_plans[0]
    assert not any(
        re.search(r"Join \[(user_id|renter)", plan) for plan in rental_scan_plans
    )


def test_statistics_aggregate_rentals_and_users_in_one_shuffle_without_sorting(
    spark, sample_dir, plans_written
):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        jobs.overall_transaction_statistics(spark, sample_dir)
    (aggregation_plan,) = (
        plan for plan in plans_written() if "partial_sum(total_amount" in plan
    )
    assert "Sort" not in aggregation_plan
    assert (
        "FileScan parquet [user_id" in aggregation_plan
        and aggregation_plan.count("Exchange") == 1
    )


@pytest.mark.parametrize(
    ("query", "keys"),
    [
        (models.vehicle_type_imputation, ["brand"]),
        (models.location_recommendations, ["place", "location_id"]),
    ],
    ids=["vehicle types", "recommendations"],
)
def test_models_salt_low_cardinality_join_keys(
    spark, awkward_dir, as_if_huge, plans_written, query, keys
):
    query(spark, awkward_dir)
    plan_text = "".join(plans_written())
    assert all(re.search(rf"Join \[{key}#\w+, [^\]]*_salt", plan_text) for key in keys)


@pytest.mark.parametrize(
    "query", [uploads.feed_malformed_records, uploads.feed_schema_drift]
)
def test_uploaded_contents_are_scanned_once(plan_of, query):
    assert plan_of(query).count("FileScan") == 1


@pytest.mark.parametrize(
    "query",
    [
        plans.location_performance,
        plans.join_rentals_users,
        reports.geography_rollup,
        reports.rentals_on_inactive_vehicles,
        reports.vehicle_double_bookings,
        reports.vehicle_utilization,
        reports.location_peak_load,
        uploads.feed_schema_drift,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_no_cross_join_forced_broadcast_single_partition_or_python_udf(
    spark, plan_of, query
):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert not re.search(
            "Cartesian|Broadcast|SinglePartition|EvalPython", plan_of(query)
        )
