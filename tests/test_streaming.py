"""Test that every streaming query stays correct across incremental input, restarts and mid-batch failures."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hireledger.plans.sql import (
    RENTAL_IS_VALID_FOR_FLEET_JOB,
    RENTAL_IS_VALID_FOR_USER_JOB,
)
from hireledger.sources.feeds import (
    DELIVERIES,
    LOCATIONS,
    RENTALS,
    UPLOADS,
    USERS,
    VEHICLES,
)
from hireledger.sources.tables import stream_table
from hireledger.storage.batches import BatchTable
from hireledger.storage.files import StoragePath
from hireledger.streaming import deliveries, figures, ingest, queries, sessions, sql
from tests.awkward import write_rows
from tests.comparison import assert_matches_sql, query_duckdb_rows, to_sorted_rows


@pytest.fixture
def interrupted(spark, awkward_dir, tmp_path, warehouse, monkeypatch):
    """Return a function that runs a streaming query over a feed in three batches. The second fails just after
    its first commit and the third just before it; the query is restarted after each failure.
    """
    input_dir = tmp_path / "arriving"
    create_marker = StoragePath.create_marker

    def fail_after_commit(path):
        create_marker(path)
        raise OSError("lost the application")

    def fail_before_commit(path):
        raise OSError("lost the application")

    def run_with_failures(query, feed):
        (input_dir / f"{feed.name}.parquet").mkdir(parents=True)
        for static_feed in (USERS, VEHICLES, LOCATIONS):
            (input_dir / f"{static_feed.name}.parquet").symlink_to(
                Path(awkward_dir, f"{static_feed.name}.parquet")
            )
        source_table = pq.read_table(f"{awkward_dir}/{feed.name}.parquet")
        for batch_id, failing_commit in enumerate(
            [None, fail_after_commit, fail_before_commit]
        ):
            pq.write_table(
                source_table[batch_id::3],
                input_dir / f"{feed.name}.parquet" / f"{batch_id}.parquet",
            )
            if failing_commit:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="lost the"
                ):
                    patch.setattr(StoragePath, "create_marker", failing_commit)
                    query(spark, str(input_dir), warehouse.root)
            result_df = query(spark, str(input_dir), warehouse.root)
        assert not spark.streams.active
        return result_df

    return run_with_failures


def total(data_dir, statement):
    count = query_duckdb_rows(data_dir, statement)[0][0]
    assert count > 0
    return count


def test_user_spending(interrupted, awkward_dir, warehouse):
    assert_matches_sql(
        interrupted(queries.stream_user_spending, RENTALS),
        awkward_dir,
        sql.LIVE_USER_SPENDING,
    )
    rejected_count = total(
        awkward_dir,
        f"SELECT count(*) FROM rental_transactions WHERE NOT {RENTAL_IS_VALID_FOR_USER_JOB}",
    )
    assert (
        warehouse.dead_letters(figures.USER_SPENDING_JOB, RENTALS).count()
        == rejected_count
    )


def test_location_performance(interrupted, awkward_dir, warehouse):
    result_df = interrupted(queries.stream_location_performance, RENTALS)
    assert_matches_sql(result_df, awkward_dir, sql.LIVE_LOCATION_PERFORMANCE)
    rejected_count = total(
        awkward_dir,
        f"SELECT count(*) FROM rental_transactions WHERE NOT {RENTAL_IS_VALID_FOR_FLEET_JOB}",
    )
    assert (
        warehouse.dead_letters(figures.LOCATION_JOB, RENTALS).count() == rejected_count
    )


def test_user_sessions(interrupted, awkward_dir):
    assert_matches_sql(
        interrupted(queries.stream_user_sessions, RENTALS),
        awkward_dir,
        sql.USER_SESSIONS,
    )


def test_hourly_returns(interrupted, awkward_dir, warehouse):
    assert_matches_sql(
        interrupted(queries.stream_hourly_returns, DELIVERIES),
        awkward_dir,
        sql.HOURLY_RETURNS,
    )
    late_count = total(awkward_dir, f"SELECT sum(late) FROM ({sql.HOURLY_RETURNS})")
    assert deliveries.late_deliveries(warehouse).read().count() == late_count


def test_distinct_rentals(interrupted, awkward_dir, warehouse):
    result_df = interrupted(queries.stream_distinct_rentals, DELIVERIES)
    assert_matches_sql(result_df, awkward_dir, sql.DISTINCT_RENTALS)
    null_id_count = total(
        awkward_dir, "SELECT count(*) FROM rental_deliveries WHERE rental_id IS NULL"
    )
    assert (
        warehouse.dead_letters(deliveries.DISTINCT_RENTALS_JOB, DELIVERIES).count()
        == null_id_count
    )


def test_vehicle_positions(interrupted, awkward_dir):
    result_df = interrupted(queries.stream_vehicle_position, DELIVERIES)
    assert_matches_sql(result_df, awkward_dir, sql.VEHICLE_POSITIONS)


def test_file_ingest(interrupted, awkward_dir, warehouse):
    assert_matches_sql(
        interrupted(queries.stream_file_ingest, UPLOADS),
        awkward_dir,
        sql.INGESTED_FILES,
    )
    valid_count = total(
        awkward_dir, f"SELECT sum(valid_rows) FROM ({sql.INGESTED_FILES})"
    )
    rejected_count = total(
        awkward_dir, f"SELECT sum(rejected_rows) FROM ({sql.INGESTED_FILES})"
    )
    assert ingest.ingested_rentals(warehouse).read().count() == valid_count
    assert warehouse.dead_letters(ingest.JOB, RENTALS).count() == rejected_count


def test_backlog_is_processed_in_batches_and_late_rental_merges_sessions(
    spark, tmp_path, warehouse
):
    start_times_by_batch = [
        ["2023-01-01", "2023-01-07", "2023-01-10 00:00:01"],
        ["2023-01-04"],
    ]
    for batch_id, start_times in enumerate(start_times_by_batch):
        rows = [
            ("r", "u", "v", start_time, None, 1, 1, 10.0) for start_time in start_times
        ]
        write_rows(
            tmp_path / f"{RENTALS.name}.parquet" / f"{batch_id}.parquet", RENTALS, rows
        )
    sessions_df = sessions.maintain_user_sessions(
        stream_table(spark, str(tmp_path), RENTALS, bytes_per_batch=1), warehouse
    )
    assert [
        (first.day, last.day, n) for _, first, last, n, _ in to_sorted_rows(sessions_df)
    ] == [(1, 7, 3), (10, 10, 1)]
    assert BatchTable(
        spark, warehouse.path(sessions.JOB), sessions_df.schema
    ).batches == ["batch-0", "batch-1"]


@pytest.mark.parametrize(
    ("query", "state"),
    [
        (queries.stream_user_sessions, sessions.stored_sessions),
        (queries.stream_location_performance, figures.stored_visits),
    ],
    ids=["sessions", "locations"],
)
def test_single_row_batch_reads_only_matching_state_bucket(
    spark, sample_dir, tmp_path, warehouse, query, state
):
    rentals_dir = tmp_path / f"{RENTALS.name}.parquet"
    rentals_dir.mkdir()
    (rentals_dir / "0.parquet").symlink_to(Path(sample_dir, rentals_dir.name))
    for static_feed in (VEHICLES, LOCATIONS):
        (tmp_path / f"{static_feed.name}.parquet").symlink_to(
            Path(sample_dir, f"{static_feed.name}.parquet")
        )
    query(spark, str(tmp_path), warehouse.root)

    table = state(warehouse)
    rental = pq.read_table(rentals_dir / "0.parquet").drop_null()[:1]
    files = [Path(urlparse(file).path) for file in table.read().inputFiles()]
    other_bucket_files = [
        file
        for file in files
        if rental[table.keys[0]][0] not in pq.read_table(file)[table.keys[0]]
    ]
    assert len(other_bucket_files) == len(files) - 1 > 0
    for file in other_bucket_files:
        # Deliberately corrupt the other buckets so the batch fails if it reads them.
        file.write_text("not a table")
    pq.write_table(rental, rentals_dir / "1.parquet")
    query(spark, str(tmp_path), warehouse.root)
    assert state(warehouse).batches == ["batch-0", "batch-1"]
