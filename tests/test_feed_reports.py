"""Tests for the feed reports on small inputs with known results. All IDs and files are synthetic."""

from datetime import UTC, datetime, timedelta

from hireledger.incremental.delays import compute_reporting_delays
from hireledger.operators.rows import create_literal_df
from hireledger.quality.integrity import find_misspelled_references
from hireledger.sources.feeds import DELIVERIES, FLOAT, TEXT, UPLOADS, build_schema
from hireledger.uploads.audits import find_duplicate_uploads
from tests.comparison import assert_same_rows

NEW_YEAR = datetime(2024, 1, 1, tzinfo=UTC)


def test_duplicate_upload_references_earliest_identical_file_in_same_feed(
    spark, as_if_huge
):
    text = "user_id\r\nu1\r\n\r\nu2"
    files = [
        ("z-first", "users", 0, text),
        *((f"copy-{n}", "users", 1, text) for n in range(5)),
        ("other-feed", "vehicles", 2, text),
        ("other-ending", "users", 2, text + "\n"),
        *(
            (f"no-records-{n}", "users", 0, content)
            for n, content in enumerate(["", "", "user_id\n", "user_id\n"])
        ),
    ]
    rows = [
        (path, feed, NEW_YEAR + timedelta(days=day), content)
        for path, feed, day, content in files
    ]
    duplicates_df = find_duplicate_uploads(
        create_literal_df(spark, rows, UPLOADS.schema)
    ).drop("uploaded_at")
    assert_same_rows(
        duplicates_df, [(f"copy-{n}", "users", 2, "z-first") for n in range(5)]
    )


def test_misspelled_id_is_matched_only_when_unambiguous(spark):
    users_df = create_literal_df(
        spark,
        [("ann",), ("ann",), ("bo",), ("BO",), ("é",), (None,)],
        build_schema(user_id=TEXT),
    )
    vehicles_df = create_literal_df(spark, [("V1",)], build_schema(vehicle_id=TEXT))
    rentals = [
        ("ANN ", "V1", 2.0),
        ("ANN ", "v1", float("nan")),
        ("ann", None, 1.0),
        ("Bo", "v2", 1.0),
        ("É", "", 1.0),
    ]
    schema = build_schema(user_id=TEXT, vehicle_id=TEXT, total_amount=FLOAT)
    assert_same_rows(
        find_misspelled_references(
            create_literal_df(spark, rentals, schema), users_df, vehicles_df
        ),
        [("user_id", "ANN ", "ann", 2, 2.0), ("vehicle_id", "v1", "V1", 1, 0.0)],
    )


def test_reporting_delay_uses_first_delivery_after_rental_end(spark):
    hours_after_end = [
        ("r1", -5),
        ("r1", 1),
        ("r1", 900),
        ("r2", 25),
        ("r3", 721),
        (None, 0),
    ]
    rows = [
        (
            delivery_id,
            NEW_YEAR + timedelta(hours=hours),
            rental_id,
            None,
            None,
            None,
            "2024-01-01",
            None,
            7,
            None,
        )
        for delivery_id, (rental_id, hours) in enumerate(hours_after_end)
    ]
    assert_same_rows(
        compute_reporting_delays(create_literal_df(spark, rows, DELIVERIES.schema)),
        [(7, 3, 1, 1, 2, 2, 721.0)],
    )
