"""End-to-end tests for the user and fleet jobs and the daily refresh, from CSV input to the catalog."""

from dataclasses import dataclass, field
from pathlib import Path
from threading import Event

import pandas as pd
import pytest

from hireledger.errors import (
    EmptyOutputError,
    MissingColumnsError,
    StageFailedError,
    TooManyRejectsError,
)
from hireledger.jobs import analyst
from hireledger.jobs.backfill import backfill_statistics
from hireledger.jobs.consolidation import consolidate_rentals
from hireledger.jobs.daily_refresh import run_daily_refresh
from hireledger.jobs.fleet_job import run_fleet_job
from hireledger.jobs.gate import build_quality_gate_report, run_gated_user_job
from hireledger.jobs.history import job_outcomes, run_history
from hireledger.jobs.landing import Landing
from hireledger.jobs.queries import preview_user_summary, rental_consolidation_job
from hireledger.jobs.release import JobOptions
from hireledger.jobs.runs import Retry, recorded_run
from hireledger.jobs.user_job import run_user_job
from hireledger.plans.dimensions import Cleaning
from hireledger.plans.enrichment import USER_DETAIL_COLUMNS
from hireledger.plans.sql import USER_COLUMNS, USER_SUMMARY
from hireledger.quality.published_checks import (
    check_published,
    count_rows_per_run_date,
    build_schema_report,
    build_table_overview,
)
from hireledger.sources.feeds import (
    DELIVERIES,
    RENTALS,
    RULES,
    UPLOADS,
    USER_RENTALS_RULE,
    USERS,
    USERS_RULE,
)
from hireledger.sources.tables import read_tables
from hireledger.storage import published, scratch
from hireledger.storage.catalog import (
    is_registered,
    read_registered_table,
    register_existing_tables,
)
from hireledger.storage.warehouse import Warehouse, dead_letter_folder_name
from tests.comparison import assert_same_rows, query_duckdb_rows, to_sorted_rows
from tests.small_business import FEED_CSVS, snapshot_files, write_feeds

DAY, NEXT_DAY = "2024-01-08", "2024-01-09"
NO_BACKOFF_RETRY = Retry(first_pause_seconds=0)
ROW_COUNTS = {
    "user_transaction_summary": 3,
    "overall_transaction_statistics": 1,
    "top_users_by_spending": 3,
    "location_performance": 4,
    "vehicle_type_performance": 3,
}


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    return Landing.under(spark, write_feeds(tmp_path_factory.mktemp("raw")))


@pytest.fixture(scope="module")
def refreshed(spark, landing, tmp_path_factory):
    warehouse = Warehouse.at(
        spark, str(tmp_path_factory.mktemp("refreshed") / "it's here")
    )
    run_daily_refresh(landing, warehouse, DAY, retry=NO_BACKOFF_RETRY)
    return warehouse


@dataclass(frozen=True)
class FlakyWarehouse(Warehouse):
    """Warehouse that fails after a partial write of the location table, once per entry in `outages`."""

    outages: list = field(default_factory=list)

    def write_draft(self, table, df, folder):
        if table is published.LOCATION_PERFORMANCE and self.outages:
            super().write_draft(table, df.where("location_id > 2"), folder)
            raise OSError(self.outages.pop())
        super().write_draft(table, df, folder)


def test_daily_refresh_publishes_user_tables(refreshed):
    expected_users = [
        ("u1", "Ann", "Lee", "ann@example.com", 1, "2023-01-01", 4, 205.0, 51.25, DAY),
        ("u2", "Bob", "Ray", "bob@example.com", 0, "2023-02-01", 2, 100.0, 50.0, DAY),
        ("u4", "Dan", "Fox", "dan@example.com", None, "2023-04-01", 1, 10.0, 10.0, DAY),
    ]
    assert_same_rows(refreshed.published(published.USER_SUMMARY, DAY), expected_users)
    assert_same_rows(refreshed.published(published.TOP_USERS, DAY), expected_users)
    assert_same_rows(
        refreshed.published(published.OVERALL_STATISTICS, DAY),
        [(315.0, 45.0, 7, 3, 4, DAY)],
    )


def test_daily_refresh_publishes_fleet_tables(refreshed):
    assert_same_rows(
        refreshed.published(published.LOCATION_PERFORMANCE, DAY),
        [
            ("CA", "LA", DAY, 1, "Airport", 240.0, 4, 60.0, 100.0, 30.0, 2, 7.875),
            ("CA", "SF", DAY, 2, "Downtown", 100.0, 2, 50.0, 74.5, 25.5, 2, -11.5),
            ("NV", "Reno", DAY, 3, None, 10.0, 1, 10.0, 10.0, 10.0, 1, None),
            (None, None, DAY, 99, None, 20.0, 1, 20.0, 20.0, 20.0, 1, 6.0),
        ],
    )
    assert_same_rows(
        refreshed.published(published.VEHICLE_TYPE_PERFORMANCE, DAY),
        [
            ("SUV", DAY, 205.5, 4, 3.125, 51.375),
            ("Sedan", DAY, 90.0, 3, 13.0, 30.0),
            (None, DAY, 74.5, 1, -24.0, 74.5),
        ],
    )


def test_dead_letters_are_stored_per_job(refreshed):
    rejected_ids = [
        to_sorted_rows(
            refreshed.dead_letters(
                rule.job, rule.feed, dead_letter_folder_name(DAY)
            ).select(rule.feed.key)
        )
        for rule in RULES
    ]
    assert rejected_ids == [
        [("u3",)],
        [("r09",), ("r11",), ("r12",)],
        [("v3",)],
        [(3,)],
        [("r10",), ("r11",), ("r12",)],
    ]


@pytest.mark.parametrize(
    ("run_job", "job", "kept"),
    [
        (run_user_job, "user", ("r01", "u1", "v1", None, None, None, None, 100.0)),
        (
            run_fleet_job,
            "vehicle",
            (
                "r01",
                None,
                "v1",
                "2024-01-01 10:00:00",
                "2024-01-01 12:30:00",
                1,
                2,
                100.0,
            ),
        ),
    ],
    ids=["customers", "fleet"],
)
def test_standalone_job_stages_only_required_values_and_matches_daily_refresh(
    landing, warehouse, refreshed, monkeypatch, run_job, job, kept
):
    staged_rows = []

    def stage_spy(df, *args):
        staged_df = scratch.stage(df, *args)
        if RENTALS.key in staged_df.columns:
            staged_rows.extend(to_sorted_rows(staged_df.where("rental_id = 'r01'")))
        return staged_df

    monkeypatch.setattr("hireledger.jobs.landing.stage", stage_spy)
    row_counts = run_job(landing, warehouse, DAY)
    assert staged_rows == [kept]
    assert_same_rows(
        warehouse.dead_letters(job, RENTALS),
        to_sorted_rows(
            refreshed.dead_letters(job, RENTALS, dead_letter_folder_name(DAY))
        ),
    )
    for table in (table for table in published.TABLES if table.name in row_counts):
        assert_same_rows(
            warehouse.published(table, DAY),
            to_sorted_rows(refreshed.published(table, DAY)),
        )


def test_pruning_feed_for_one_rule_does_not_affect_other_rules(landing):
    pruned_landing = landing.afresh(trim_for=USER_RENTALS_RULE)
    rental_dfs = pruned_landing.load(*(rule for rule in RULES if rule.feed is RENTALS))
    assert [
        df.where("rental_id = 'r01'").first().pickup_location for df in rental_dfs
    ] == [None, 1]


def test_tables_are_partitioned_and_queryable_through_catalog(refreshed):
    for partition_path in (
        f"user_transaction_summary/date={DAY}",
        f"top_users_by_spending/date={DAY}",
        f"location_performance/execution_date={DAY}/pickup_state=CA/pickup_city=SF",
        f"vehicle_type_performance/execution_date={DAY}/vehicle_type=SUV",
    ):
        assert len(list(Path(refreshed.root, partition_path).glob("*.parquet"))) == 1
    overview = to_sorted_rows(build_table_overview(refreshed, DAY))
    assert {name: count for name, count, _ in overview} == ROW_COUNTS
    assert {revenue for _, _, revenue in overview} == {315.0, 370.0}
    column_counts = build_schema_report(refreshed).groupBy("ok", "is_partition").count()
    assert to_sorted_rows(column_counts) == [(True, False, 39), (True, True, 8)]
    with pytest.raises(EmptyOutputError, match="location_performance"):
        check_published(refreshed, NEXT_DAY)


def test_previews_are_saved(refreshed):
    for table in (published.OVERALL_STATISTICS, published.USER_SUMMARY):
        (preview_path,) = Path(refreshed.root, "previews", table.name, "result").glob(
            "*.csv"
        )
        assert len(pd.read_csv(preview_path)) == ROW_COUNTS[table.name]


def test_preview_contains_ten_distinct_rows_from_source_table(spark, sample_dir):
    preview = to_sorted_rows(
        preview_user_summary(spark, sample_dir).select(*USER_DETAIL_COLUMNS)
    )
    assert len(set(preview)) == 10
    assert set(preview) <= set(
        query_duckdb_rows(sample_dir, f"SELECT {USER_COLUMNS} FROM ({USER_SUMMARY})")
    )


def test_kpi_queries_return_expected_results(spark, refreshed):
    results = {
        name: analyst.execute_sql(refreshed, sql, run_date=DAY).first()
        for name, sql in analyst.KPIS.items()
    }
    assert results == {
        "top-location": ("Airport", "LA", "CA", 240.0),
        "top-vehicle-type": ("SUV", 4),
        "top-spenders": ("Ann", "Lee", "ann@example.com", 205.0),
    }
    assert analyst.execute_sql(
        refreshed, analyst.TOP_LOCATION, run_date=NEXT_DAY
    ).isEmpty()
    assert spark.catalog.currentDatabase() == "default"


def test_export_overwrites_result_and_preserves_other_files(refreshed, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    analyst.export_query(refreshed, "SELECT * FROM location_performance", str(tmp_path))
    statement = "SELECT user_id FROM top_users_by_spending WHERE is_active = :flag"
    assert to_sorted_rows(
        analyst.export_query(refreshed, statement, str(tmp_path), flag="0")
    ) == [("u2",)]
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_export_renames_duplicate_columns_without_data_loss(refreshed, tmp_path):
    statement = "SELECT * FROM user_transaction_summary s JOIN overall_transaction_statistics o ON s.date = o.date"
    saved_df = analyst.export_query(refreshed, statement, str(tmp_path))
    assert saved_df.columns[-2:] == ["execution_date_2", "date_2"]
    assert sorted(map(tuple, saved_df.collect())) == sorted(
        map(tuple, analyst.execute_sql(refreshed, statement).collect())
    )


def test_save_result_round_trips_nested_types_binary_and_microseconds(spark, tmp_path):
    result_df = spark.sql(
        """SELECT timestamp'2024-01-08 10:00:00.123456Z' AS a, timestamp_ntz'2024-01-08 10:00:00.000001' AS A, 1 AS a_2,
                  array('x, "y"', NULL) AS `b.c`, map(7, named_struct('at', timestamp'2024-01-08 00:00:00.654321')),
                  x'00ff0a', NULL, 1.50, interval 3 days"""
    )
    saved_df = analyst.save_result(result_df, str(tmp_path))
    assert saved_df.columns[:4] == ["a", "A_3", "a_2", "b.c"] and tuple(
        saved_df.first()
    ) == tuple(result_df.first())


def test_missing_column_fails_job_before_writing_output(spark, tmp_path, warehouse):
    raw_dir = write_feeds(
        tmp_path / "raw", users="user_id,first_name,last_name,creation_date\n"
    )
    with pytest.raises(MissingColumnsError, match="email, is_active"):
        run_user_job(Landing.under(spark, raw_dir), warehouse, DAY)
    assert [folder.name for folder in Path(warehouse.root).iterdir()] == ["run_history"]


def test_standalone_job_is_logged_and_notifies_once_across_retries(
    spark, landing, tmp_path
):
    warehouse = FlakyWarehouse(spark, str(tmp_path), outages=["disk full"] * 2)
    notifications = []
    with pytest.raises(OSError, match="disk full") as exc_info:
        run_fleet_job(
            landing,
            warehouse,
            DAY,
            retry=Retry(1, 0),
            on_failure=lambda *args: notifications.append(args),
        )
    assert notifications == [("fleet_job", exc_info.value)]
    history_snapshot = snapshot_files(tmp_path, "run_history")

    run_user_job(
        landing,
        warehouse,
        NEXT_DAY,
        on_failure=lambda *args: notifications.append(args),
    )
    assert to_sorted_rows(job_outcomes(warehouse)) == [
        (DAY, "vehicle", "failed", None, None, 1, None, None),
        (NEXT_DAY, "user", "succeeded", None, None, 0, 13, 4),
    ]
    assert (
        len(notifications) == 1
        and snapshot_files(tmp_path, f"run_history/{dead_letter_folder_name(DAY)}")
        == history_snapshot
    )


def test_notification_does_not_wait_for_other_stage_or_mask_failure(warehouse, caplog):
    callback_called, wait_results = Event(), []

    def failing_callback(stage, error):
        callback_called.set()
        raise ConnectionError

    run_context = recorded_run(warehouse, DAY, on_failure=failing_callback)
    with pytest.raises(StageFailedError, match="quick"), run_context as run:
        run.side_by_side(
            {
                "slow": lambda: wait_results.append(callback_called.wait(60)),
                "quick": lambda: 1 / 0,
            }
        )
    assert wait_results == [True] and "was not sent" in caplog.text
    assert to_sorted_rows(run_history(warehouse).select("stage", "notified")) == [
        ("quick", False),
        ("slow", False),
    ]


def test_write_failure_on_rerun_preserves_published_tables(
    spark, refreshed, tmp_path, monkeypatch
):
    rows_before = [
        to_sorted_rows(read_registered_table(refreshed, table))
        for table in published.FLEET_TABLES
    ]
    updated_landing = Landing.under(
        spark,
        write_feeds(tmp_path / "raw", vehicles=FEED_CSVS["vehicles"] + "Van,v1\n"),
    )
    monkeypatch.setattr(
        "hireledger.storage.scratch.shared_root",
        lambda spark: str(tmp_path / "scratch"),
    )
    with pytest.raises(OSError, match="disk full"):
        run_fleet_job(
            updated_landing,
            FlakyWarehouse(spark, refreshed.root, refreshed.database, ["disk full"]),
            DAY,
        )
    for table, rows in zip(published.FLEET_TABLES, rows_before, strict=True):
        assert_same_rows(read_registered_table(refreshed, table), rows)
        assert refreshed.published(table, DAY).count() == len(rows)
    assert not any(Path(refreshed.root, "drafts").iterdir()) and not any(
        (tmp_path / "scratch").iterdir()
    )


def test_new_session_registers_tables_from_output_directory(spark, refreshed):
    files_before = snapshot_files(refreshed.root)
    reader = Warehouse(spark.newSession(), refreshed.root, "another_reader")
    assert register_existing_tables(reader) == list(published.TABLES)
    assert analyst.execute_sql(
        reader, analyst.TOP_VEHICLE_TYPE, run_date=DAY
    ).first() == ("SUV", 4)
    assert snapshot_files(refreshed.root) == files_before


def test_consolidation_covers_all_sources_and_is_idempotent(
    spark, awkward_dir, warehouse
):
    def run_and_collect_outputs():
        rental_consolidation_job(spark, awkward_dir, warehouse.root)
        tables = map(
            spark.read.parquet,
            map(warehouse.path, ["consolidated_rentals", "monthly_rental_totals"]),
        )
        dead_letter_sources = [
            (RENTALS, "export"),
            (RENTALS, "uploads"),
            (DELIVERIES, "deliveries"),
        ]
        return [
            to_sorted_rows(df)
            for df in (
                *tables,
                *(
                    warehouse.dead_letters("consolidation", *source)
                    for source in dead_letter_sources
                ),
            )
        ]

    for first_rows, second_rows in zip(
        run_and_collect_outputs(), run_and_collect_outputs(), strict=True
    ):
        assert first_rows
        assert_same_rows(second_rows, first_rows)


def test_failed_consolidation_logs_notifies_and_preserves_existing_rentals(
    spark, awkward_dir, warehouse
):
    export_df, *other_dfs = read_tables(
        spark, awkward_dir, RENTALS, UPLOADS, DELIVERIES
    )
    rental_count = sum(
        month.rentals
        for month in consolidate_rentals(
            export_df, *other_dfs, warehouse, DAY
        ).collect()
    )
    select_exprs = (
        f"string(raise_error('unreadable')) AS {c}" if c == "rental_end_time" else c
        for c in export_df.columns
    )
    failing_df = export_df.selectExpr(*select_exprs)
    notifications = []
    with pytest.raises(Exception, match="unreadable"):
        consolidate_rentals(
            failing_df,
            *other_dfs,
            warehouse,
            DAY,
            on_failure=lambda stage, _: notifications.append(stage),
        )
    assert notifications == ["consolidation_job"]
    assert to_sorted_rows(run_history(warehouse).select("outcome", "notified")) == [
        ("failed", True),
        ("succeeded", False),
    ]
    assert (
        spark.read.parquet(warehouse.path("consolidated_rentals")).count()
        == rental_count
    )


def test_failed_job_is_reported_and_aborts_run_after_other_job_completes(
    spark, tmp_path, warehouse
):
    raw_dir = write_feeds(tmp_path / "raw", vehicles="vehicle_id\nv1\n")
    with pytest.raises(StageFailedError, match="fleet_job.*vehicle_type") as exc_info:
        run_daily_refresh(Landing.under(spark, raw_dir), warehouse, DAY)
    assert list(exc_info.value.failures) == ["fleet_job"]
    assert warehouse.published(published.USER_SUMMARY, DAY).count() == 3
    assert not any(is_registered(warehouse, table) for table in published.TABLES)
    outcomes = to_sorted_rows(
        run_history(warehouse).select("stage", "attempt", "outcome")
    )
    assert outcomes == [
        ("fleet_job", 1, "missing_column"),
        ("user_job", 1, "succeeded"),
    ]


def test_history_write_error_does_not_mask_stage_failure(spark, tmp_path, caplog):
    (tmp_path / "a file").write_text("")
    with pytest.raises(ZeroDivisionError), recorded_run(
        Warehouse(spark, str(tmp_path / "a file")), DAY
    ) as run:
        run.alone("stage", lambda: 1 / 0)
    assert "was not saved" in caplog.text


def test_exceeding_reject_threshold_quarantines_rows_and_fails_job(landing, warehouse):
    with pytest.raises(TooManyRejectsError, match=r"30\.8% of rental_transactions"):
        run_user_job(landing, warehouse, DAY, JobOptions(max_rejected_share=0.2))
    assert {folder.name for folder in Path(warehouse.root).iterdir()} == {
        "dead_letter",
        "run_history",
    }
    assert (
        run_user_job(
            landing, warehouse, DAY, JobOptions(max_rejected_share=0.35)
        ).items()
        <= ROW_COUNTS.items()
    )


def test_restart_recovers_failed_run_and_preserves_previous_day(
    spark, landing, tmp_path
):
    warehouse = FlakyWarehouse.at(spark, str(tmp_path))
    run_daily_refresh(landing, warehouse, DAY, retry=NO_BACKOFF_RETRY)
    first_day_files = snapshot_files(tmp_path, DAY)

    warehouse.outages.extend(["lost the connection"] * 2)
    with pytest.raises(StageFailedError, match="fleet_job.*lost the connection"):
        run_daily_refresh(landing, warehouse, NEXT_DAY, retry=Retry(times=0))
    assert read_registered_table(
        warehouse, published.LOCATION_PERFORMANCE, NEXT_DAY
    ).isEmpty()

    run_daily_refresh(landing, warehouse, NEXT_DAY, retry=NO_BACKOFF_RETRY)
    assert not warehouse.outages
    expected_counts = [
        (day, *table_count)
        for day in (DAY, NEXT_DAY)
        for table_count in ROW_COUNTS.items()
    ]
    assert_same_rows(count_rows_per_run_date(warehouse), expected_counts)
    assert (
        warehouse.dead_letters(
            "vehicle", RENTALS, dead_letter_folder_name(NEXT_DAY)
        ).count()
        == 3
    )
    assert snapshot_files(tmp_path, DAY) == first_day_files
    attempts = run_history(warehouse).where(
        f"stage = 'fleet_job' AND execution_date = '{NEXT_DAY}'"
    )
    assert attempts.select("attempt", "outcome").collect() == [
        (2, "succeeded"),
        (1, "failed"),
        (1, "failed"),
    ]


@pytest.mark.parametrize(
    ("error", "expected_pauses"), [(OSError(), [5, 10, 20]), (EmptyOutputError(), [])]
)
def test_retry_policy_backs_off_exponentially_and_does_not_retry_data_errors(
    monkeypatch, error, expected_pauses
):
    pauses = []
    monkeypatch.setattr("hireledger.jobs.runs.sleep", pauses.append)

    def failing_stage():
        raise error

    assert Retry().final_error("stage", failing_stage) is error
    assert pauses == expected_pauses


def test_only_runs_passing_quality_gate_are_published(landing, warehouse):
    rentals, users = landing.load(USER_RENTALS_RULE, USERS_RULE)
    statuses = {
        "2024-01-01": run_gated_user_job(
            rentals, users.drop("email"), warehouse, "2024-01-01"
        )
    }
    assert to_sorted_rows(build_quality_gate_report(warehouse, statuses)) == [
        ("2024-01-01", "missing_column", 0, 0)
    ]

    statuses[DAY] = run_gated_user_job(rentals, users, warehouse, DAY)
    files_before = snapshot_files(warehouse.root, "/date=")
    statuses[NEXT_DAY] = run_gated_user_job(
        rentals.where("user_id = 'u9'"), users, warehouse, NEXT_DAY
    )
    assert (
        run_gated_user_job(rentals.where("user_id = 'u9'"), users, warehouse, DAY)
        == "empty_output"
    )
    assert to_sorted_rows(build_quality_gate_report(warehouse, statuses))[1:] == [
        (DAY, "published", 3, 7),
        (NEXT_DAY, "empty_output", 0, 0),
    ]
    assert snapshot_files(warehouse.root, "/date=") == files_before


def test_allow_empty_permits_run_without_rentals(spark, tmp_path, warehouse):
    raw_dir = write_feeds(
        tmp_path / "raw", rental_transactions=",".join(RENTALS.columns)
    )
    overview = run_daily_refresh(
        Landing.under(spark, raw_dir),
        warehouse,
        DAY,
        JobOptions(allow_empty=True),
        NO_BACKOFF_RETRY,
    )
    assert [row[:2] for row in to_sorted_rows(overview) if row[1]] == [
        ("overall_transaction_statistics", 1)
    ]
    assert to_sorted_rows(warehouse.published(published.OVERALL_STATISTICS, DAY)) == [
        (None, None, 0, 0, 0, DAY)
    ]


@pytest.mark.parametrize(
    ("cleaning", "transactions"),
    [
        (Cleaning(), {"SUV": 12, "Sedan": 4, None: 4}),
        (Cleaning(valid_only=True), {"SUV": 8, "Sedan": 3}),
        (Cleaning(unique_ids=True), {"SUV": 4, "Sedan": 3, None: 1}),
    ],
    ids=["as delivered", "valid only", "unique ids"],
)
def test_duplicate_join_keys_fan_out_rentals_unless_cleaned(
    spark, tmp_path, warehouse, cleaning, transactions
):
    feeds_with_duplicates = {
        "vehicles": FEED_CSVS["vehicles"] + "SUV,v1\n",
        "locations": FEED_CSVS["locations"] + "2,Annex,,CA\n",
    }
    run_fleet_job(
        Landing.under(spark, write_feeds(tmp_path / "raw", **feeds_with_duplicates)),
        warehouse,
        DAY,
        JobOptions(cleaning),
    )
    vehicle_types_df = warehouse.published(published.VEHICLE_TYPE_PERFORMANCE, DAY)
    assert (
        dict(
            to_sorted_rows(
                vehicle_types_df.select(
                    "vehicle_type", "total_transactions_by_vehicle_type"
                )
            )
        )
        == transactions
    )
    location_rows = warehouse.published(published.LOCATION_PERFORMANCE, DAY).collect()
    assert sum(row.total_transactions_at_location for row in location_rows) == sum(
        transactions.values()
    )


def test_backfill_is_idempotent_and_preserves_daily_runs(
    spark, landing, awkward_dir, warehouse
):
    run_user_job(landing, warehouse, DAY)
    rentals, users = read_tables(spark, awkward_dir, RENTALS, USERS)
    history = to_sorted_rows(backfill_statistics(rentals, users, warehouse))
    assert (DAY, 315.0, 45.0, 7, 3, 4) in history
    assert_same_rows(backfill_statistics(rentals, users, warehouse), history)
