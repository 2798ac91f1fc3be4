"""Tests for merging deliveries and uploads: ordering, idempotency, failure recovery and dead letters."""

from datetime import UTC, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from hireledger.functions.sql import filled
from hireledger.incremental import queries, sql
from hireledger.incremental.changes import classify_delivery_changes
from hireledger.incremental.current_rentals import JOB, CurrentRentals
from hireledger.incremental.deliveries import iter_delivery_batches
from hireledger.incremental.user_totals import UserTotals
from hireledger.operators.rows import create_literal_df
from hireledger.sources.feeds import DELIVERIES, RENTALS, UPLOADS, USERS, VEHICLES
from hireledger.sources.tables import read_table, read_tables
from hireledger.uploads import loading
from hireledger.uploads.sql import HEADER_REPORT, MERGED_USERS
from tests.comparison import assert_matches_sql, assert_same_rows, to_sorted_rows
from tests.small_business import snapshot_files


def make_deliveries_df(spark, *rows):
    """Build deliveries from (day, rental ID, user ID, amount) tuples. The day received is also the delivery ID."""
    delivery_rows = [
        (
            day,
            datetime(2024, 1, day, tzinfo=UTC),
            rental_id,
            user_id,
            "v",
            None,
            None,
            None,
            None,
            amount,
        )
        for day, rental_id, user_id, amount in rows
    ]
    return create_literal_df(spark, delivery_rows, DELIVERIES.schema)


def test_batches_partition_deliveries_and_ids_change_only_with_content(
    spark, awkward_dir
):
    deliveries_df = read_table(spark, awkward_dir, DELIVERIES)
    batches = dict(iter_delivery_batches(deliveries_df))
    assert (
        len(batches) == 3
        and sum(batch_df.count() for batch_df in batches.values())
        == deliveries_df.count()
    )
    filtered_df = deliveries_df.filter(
        F.col("delivery_id") != deliveries_df.first().delivery_id
    )
    assert len(batches.keys() & dict(iter_delivery_batches(filtered_df)).keys()) == 2


def test_merge_handles_failed_out_of_order_and_duplicate_batches(
    spark, awkward_dir, warehouse
):
    rentals_df, deliveries_df = read_tables(spark, awkward_dir, RENTALS, DELIVERIES)
    table = CurrentRentals(warehouse)
    table.start_from(rentals_df)
    initial_rows = to_sorted_rows(table.read())

    batches = [batch_df for _, batch_df in iter_delivery_batches(deliveries_df)][::-1]
    failing_col = F.when(F.col("rental_id").isNotNull(), F.raise_error("stopped")).cast(
        "string"
    )
    with pytest.raises(PySparkException, match="stopped"):
        table.merge(batches[1].withColumn("user_id", failing_col))
    assert_same_rows(CurrentRentals(warehouse).read(), initial_rows)

    for df in [*batches, batches[0], deliveries_df]:
        CurrentRentals(warehouse).merge(df)
    for feed, df in ((RENTALS, rentals_df), (DELIVERIES, deliveries_df)):
        assert (
            warehouse.dead_letters(JOB, feed).count()
            == df.filter("rental_id IS NULL").count()
            > 0
        )
    assert_matches_sql(
        CurrentRentals(warehouse).read(), awkward_dir, sql.CURRENT_RENTALS
    )


def test_merge_writes_only_new_deliveries(spark, warehouse):
    initial_rows = [(1, "r1", "ann", 1.0), (2, None, "bob", 2.0)]
    for rows in (initial_rows, [*initial_rows, (3, "r2", "cy", 3.0)]):
        CurrentRentals(warehouse).merge(make_deliveries_df(spark, *rows))
    assert to_sorted_rows(
        spark.read.parquet(warehouse.path("current_rentals/batch-1")).select(
            "delivery_id"
        )
    ) == [(3,)]
    assert warehouse.dead_letters(JOB, DELIVERIES).count() == 1


def test_very_large_amount_is_added_and_retracted_without_precision_loss(
    spark, warehouse
):
    totals = UserTotals(warehouse)
    totals.apply(
        "first",
        make_deliveries_df(spark, (1, "r1", "ann", 2.0**127), (2, "r2", "ann", 0.5)),
    )
    assert_same_rows(totals.read(), [("ann", 2, 2.0**127, 2.0**126)])
    totals.apply("second", make_deliveries_df(spark, (3, "r1", "ann", 1.0)))
    assert_same_rows(totals.read(), [("ann", 2, 1.5, 0.75)])


def test_correction_retracts_previous_rental_contribution(spark, warehouse):
    totals = UserTotals(warehouse)
    totals.apply(
        "first",
        make_deliveries_df(
            spark,
            (2, "r1", "ann", 1e30),
            (3, "r2", "ann", 0.125),
            (4, "r3", "bob", 7.0),
        ),
    )
    totals.apply(
        "second",
        make_deliveries_df(
            spark, (5, "r1", "cy", 20.0), (1, "r2", "dee", 5.0), (6, "r3", "bob", None)
        ),
    )
    assert_same_rows(totals.read(), [("ann", 1, 0.13, 0.13), ("cy", 1, 20.0, 20.0)])


def test_totals_recover_from_interruption_and_are_idempotent(
    spark, awkward_dir, warehouse
):
    *_, latest_batch = iter_delivery_batches(read_table(spark, awkward_dir, DELIVERIES))
    UserTotals(warehouse).enter(*latest_batch)
    assert UserTotals(warehouse).read().isEmpty()

    queries.incremental_user_spending(spark, awkward_dir, warehouse.root)
    files_before_rerun = snapshot_files(warehouse.root)
    totals_df = queries.incremental_user_spending(spark, awkward_dir, warehouse.root)
    assert_matches_sql(totals_df, awkward_dir, sql.DELIVERED_USER_TOTALS)
    assert snapshot_files(warehouse.root) == files_before_rerun


def test_dead_letter_replay_writes_repaired_and_unresolved_rows_idempotently(
    spark, awkward_dir, warehouse
):
    for _ in range(2):
        queries.dead_letter_replay(spark, awkward_dir, warehouse.root)
    repaired_sql = f"SELECT rental_id, delivery_id FROM ({sql.REPLAYED_DEAD_LETTERS}) WHERE repaired"
    repaired_df = spark.read.parquet(warehouse.path("repaired_rentals"))
    assert_matches_sql(
        repaired_df.select("rental_id", "delivery_id"), awkward_dir, repaired_sql
    )
    assert_matches_sql(
        warehouse.dead_letters("replay", RENTALS),
        awkward_dir,
        f"""SELECT DISTINCT nullif(COLUMNS('_id$|_time$'), ''), pickup_location, dropoff_location, total_amount
            FROM rental_transactions ANTI JOIN ({repaired_sql}) USING (rental_id)
            WHERE NOT {filled(*RENTALS.columns)}""",
    )


def test_user_merge_is_order_independent_and_idempotent(spark, awkward_dir, warehouse):
    users_df, uploads_df = read_tables(spark, awkward_dir, USERS, UPLOADS)
    is_latest = F.col("uploaded_at") == F.lit(datetime(2024, 1, 3, tzinfo=UTC))
    for batch_df in (
        uploads_df.filter(is_latest),
        uploads_df.filter(~is_latest),
        uploads_df,
    ):
        merged_df = loading.USER_MERGE.run(users_df, batch_df, warehouse)
    assert_matches_sql(merged_df, awkward_dir, MERGED_USERS)
    assert_matches_sql(
        spark.read.parquet(warehouse.path("refused_user_files")).drop("uploaded_at"),
        awkward_dir,
        f"SELECT file_path, missing_columns FROM ({HEADER_REPORT}) WHERE feed = 'users' AND NOT accepted",
    )
    dead_letters_df = warehouse.dead_letters(loading.USER_MERGE.job, USERS)
    assert (
        dead_letters_df.count()
        > warehouse.dead_letters(loading.USER_MERGE.job, USERS, "export").count()
        > 0
    )


def test_merge_parses_only_new_files_and_deduplicates_rejects(spark, warehouse):
    def make_upload(name, *records):
        return (
            name,
            VEHICLES.name,
            datetime(2024, 1, 1, tzinfo=UTC),
            "\n".join(["vehicle_id,vehicle_type", *records]),
        )

    # Synthetic uploads. The first file is modified after it is merged, to detect whether it gets parsed again.
    batches = [
        [make_upload("a", "v1,van", "v2,")],
        [make_upload("a", "v1,spoiled"), make_upload("b", "v2,", "v3,", "v4,suv")],
    ]
    for uploads in batches:
        uploads_df = create_literal_df(spark, uploads, UPLOADS.schema)
        merged_df = loading.VEHICLE_MERGE.run(
            create_literal_df(spark, [], VEHICLES.schema), uploads_df, warehouse
        )
    assert to_sorted_rows(merged_df.select("vehicle_id", "vehicle_type")) == [
        ("v1", "van"),
        ("v4", "suv"),
    ]
    assert loading.VEHICLE_MERGE.table(warehouse).upserted_by("batch-1").count() == 1
    assert to_sorted_rows(
        warehouse.dead_letters("vehicle_merge", VEHICLES).select("vehicle_id")
    ) == [("v2",), ("v3",)]


def test_stale_vehicle_record_does_not_overwrite_newer_record(spark, warehouse):
    exported_rows = [
        (*[None] * 10, vehicle_id, "2023-06-01", None, "suv")
        for vehicle_id in ("kept", "tied", "updated")
    ]
    # Synthetic upload with records timestamped before, equal to and after the exported ones.
    lines = [
        "vehicle_id,vehicle_type,last_update_timestamp",
        "kept,van,2023-05-31",
        "tied,van,2023-06-01",
    ]
    upload = (
        "file",
        VEHICLES.name,
        datetime(2024, 1, 1, tzinfo=UTC),
        "\n".join([*lines, "updated,van,2023-06-02"]),
    )
    vehicles_df = create_literal_df(spark, exported_rows, VEHICLES.schema)
    uploads_df = create_literal_df(spark, [upload], UPLOADS.schema)
    merged_df = loading.VEHICLE_MERGE.run(vehicles_df, uploads_df, warehouse).select(
        "vehicle_id", "vehicle_type", "file_path"
    )
    assert to_sorted_rows(merged_df) == [
        ("kept", "suv", None),
        ("tied", "van", "file"),
        ("updated", "van", "file"),
    ]


def test_delivery_changes_are_classified_against_previous_version(spark, as_if_huge):
    exported_df = make_deliveries_df(
        spark, (1, "r1", None, 10.0), (1, "untouched", "cy", 1.0)
    ).select(RENTALS.columns)
    versions = [
        (2, "r1", "ann", 10.0),
        (3, "r1", "ann", 10.0),
        (4, "r1", "bob", 7.5),
        (5, "r1", "bob", None),
    ]
    changes_df = classify_delivery_changes(
        exported_df,
        make_deliveries_df(
            spark, *versions, (6, "r2", "ann", 3.0), (7, None, "ann", 1.0)
        ),
    )
    assert to_sorted_rows(changes_df.drop("received_at")) == [
        (2, "r1", "completed", "user_id", 0.0),
        (3, "r1", "resent", None, 0.0),
        (4, "r1", "corrected", "total_amount,user_id", -2.5),
        (5, "r1", "corrected", "total_amount", -7.5),
        (6, "r2", "new", None, 3.0),
    ]


def test_load_rentals_reports_rejected_files(spark, warehouse):
    # Synthetic uploads: one loadable, one semicolon-delimited and one empty.
    contents = {
        "good": 'total_amount,vehicle_id,rental_id\r\n\r\n"1,5",v,"r""1"',
        "semi": "rental_id;x",
        "none": "",
    }
    rows = [
        (name, RENTALS.name, datetime(2024, 1, 1, tzinfo=UTC), text)
        for name, text in contents.items()
    ]
    loaded_df = loading.load_rentals(
        create_literal_df(spark, rows, UPLOADS.schema), warehouse
    )
    assert to_sorted_rows(loaded_df) == [
        ("good", 'r"1', None, "v", None, None, None, None, None)
    ]
    rejected_files_df = spark.read.parquet(warehouse.path("refused_rental_files")).drop(
        "uploaded_at"
    )
    assert to_sorted_rows(rejected_files_df) == [
        (name, "rental_id,total_amount,vehicle_id") for name in ("none", "semi")
    ]
