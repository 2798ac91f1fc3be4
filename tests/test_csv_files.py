"""Tests for reading and writing CSV feeds. All data, including the malformed records, is synthetic."""

import gzip
import math

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from hireledger.errors import MissingColumnsError
from hireledger.jobs.landing import Landing
from hireledger.operators.rows import create_literal_df
from hireledger.operators.validation import accepted, rejected
from hireledger.sources.csv_files import (
    MULTILINE_DIALECT,
    CsvFeed,
    Dialect,
    read_written_csv,
    write_csv,
)
from hireledger.sources.feeds import (
    FLEET_RENTALS_RULE,
    FLOAT,
    RENTALS,
    TEXT,
    USER_RENTALS_RULE,
    build_schema,
)
from tests.comparison import assert_same_rows

SELECTED_COLUMNS = ("rental_id", "user_id", "vehicle_id", "total_amount")


def make_rentals_feed(spark, feed_dir, **files):
    for name, text in files.items():
        (feed_dir / f"{name}.csv").write_bytes(text.encode())
    return CsvFeed.open(spark, RENTALS, str(feed_dir))


def test_resolves_columns_by_name_in_each_file(spark, tmp_path):
    (tmp_path / "day 2").mkdir()
    (tmp_path / "day 2" / "packed.csv.gz").write_bytes(
        gzip.compress(b"user_id,rental_id\nu4,r4\n")
    )
    feed = make_rentals_feed(
        spark,
        tmp_path,
        plain="rental_id,user_id,vehicle_id,total_amount\nr1,u1,v1,1.5\n",
        reordered='\ufefftotal_amount,"note, long",vehicle_id,user_id,rental_id\r\n2.5,x,v2,u2,r2\r\n',
        repeated="\nRENTAL_ID,rental_id,rental_id\nno,r3,no",
        blank="",
    )
    df = feed.read()
    assert df.schema == RENTALS.schema
    assert_same_rows(
        df.select(*SELECTED_COLUMNS),
        [
            ("r1", "u1", "v1", 1.5),
            ("r2", "u2", "v2", 2.5),
            ("r3", None, None, None),
            ("r4", "u4", None, None),
        ],
    )


def test_supports_custom_separator_and_escape_character(spark, tmp_path):
    (tmp_path / "feed.csv").write_text(
        '"a\\";b";user_id;rental_id\nx;"say \\"hi\\"; bye";r,1\n'
    )
    df = CsvFeed.open(
        spark, RENTALS, str(tmp_path), Dialect(separator=";", escape="\\")
    ).read()
    assert_same_rows(df.select("rental_id", "user_id"), [("r,1", 'say "hi"; bye')])


def test_reads_many_files_when_one_has_different_column_order(spark, tmp_path):
    standard_files = {f"day {n}%": f"rental_id,user_id\nr{n},u{n}\n" for n in range(12)}
    df = make_rentals_feed(
        spark, tmp_path, **standard_files, swapped="user_id,rental_id\nu12,r12\n"
    ).read()
    assert_same_rows(
        df.select("rental_id", "user_id"), [(f"r{n}", f"u{n}") for n in range(13)]
    )


def test_ignores_file_added_after_header_check(spark, tmp_path):
    feed = make_rentals_feed(
        spark, tmp_path, **{"[a]{b}*?+": "rental_id,user_id\nr1,u1\n"}
    )
    (tmp_path / "abcd+.csv").write_text("user_id,rental_id\nu2,r2\n")
    assert_same_rows(feed.read().select("rental_id", "user_id"), [("r1", "u1")])


def test_file_modified_after_header_check_fails_load_and_is_revalidated_on_retry(
    spark, tmp_path
):
    file = tmp_path / "feed.csv"
    file.write_text("rental_id,user_id,vehicle_id,total_amount\nr1,u1,v,1\n")
    landing = Landing(spark, {RENTALS.name: str(tmp_path)})
    with pytest.raises(MissingColumnsError):
        landing.load(FLEET_RENTALS_RULE)

    file.write_text("user_id,rental_id,vehicle_id,total_amount\nu2,r2,v,1\n")
    with pytest.raises(Exception, match="feed.csv has changed"):
        landing.load(USER_RENTALS_RULE)
    assert_same_rows(
        landing.load(USER_RENTALS_RULE)[0].select("rental_id", "user_id"),
        [("r2", "u2")],
    )


def test_loaded_feed_uses_zstd_without_changing_session_config(spark, tmp_path):
    (tmp_path / "feed.csv").write_text(
        "rental_id,user_id,vehicle_id,total_amount\nr1,u1,v,1\n"
    )
    (df,) = Landing(spark, {RENTALS.name: str(tmp_path)}).load(USER_RENTALS_RULE)
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression
        for file in df.inputFiles()
    } == {"ZSTD"}
    assert spark.conf.get("spark.sql.parquet.compression.codec") == "snappy"


def test_header_check_reads_only_start_of_file(spark, tmp_path):
    text = "\n".join(
        [",".join(SELECTED_COLUMNS), *(f"r{n},u{n},v,1" for n in range(200_000))]
    )
    (tmp_path / "cut short.csv.gz").write_bytes(gzip.compress(text.encode())[:300_000])
    feed = make_rentals_feed(spark, tmp_path)
    feed.require(SELECTED_COLUMNS)
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        feed.read().count()


def test_header_check_reports_file_name_and_all_missing_columns(spark, tmp_path):
    feed = make_rentals_feed(
        spark,
        tmp_path,
        good=",".join(SELECTED_COLUMNS),
        poor="rental_id,USER_ID,total_amount\n",
    )
    with pytest.raises(MissingColumnsError, match=r"poor\.csv.* user_id, vehicle_id"):
        feed.require(SELECTED_COLUMNS)


@pytest.mark.parametrize("files", [{}, {"blank": ""}, {"blank": "\n \n"}])
def test_empty_feed_raises_missing_columns_error(spark, tmp_path, files):
    with pytest.raises(MissingColumnsError, match="rental_id"):
        make_rentals_feed(spark, tmp_path, **files).require(SELECTED_COLUMNS)


def test_malformed_records_are_passed_to_row_validation(spark, tmp_path):
    records = [
        "r1,u,v,abc",
        "r2,u",
        "r3,u,v,3,surplus",
        'r4,"",v,4',
        "r5,u,v,NaN",
        "r5,u,v,NaN",
        "r6, ,v,6",
    ]
    df = make_rentals_feed(
        spark, tmp_path, feed="\n".join([",".join(SELECTED_COLUMNS), *records])
    ).read()
    assert_same_rows(
        accepted(df, USER_RENTALS_RULE).select(*SELECTED_COLUMNS),
        [("r3", "u", "v", 3.0), ("r6", " ", "v", 6.0)],
    )
    assert_same_rows(
        rejected(df, USER_RENTALS_RULE).select(*SELECTED_COLUMNS),
        [
            ("r1", "u", "v", None),
            ("r2", "u", None, None),
            ("r4", None, "v", 4.0),
            ("r5", "u", "v", math.nan),
        ],
    )
    assert rejected(df, USER_RENTALS_RULE, distinct=False).count() == 5


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [
        " a ",
        " ",
        'say "hi"',
        '"',
        '""',
        "a,b",
        "back\\",
        '\\"',
        "#x",
        "𠮷",
        "a\nb",
        "a\r\nb",
        "a\r",
        "\t",
    ]
    numbers = [0.10000000149011612, -0.0, math.nan, math.inf, -math.inf, 2.0**100, None]
    rows = [(text, number, text) for text in [*texts, None] for number in numbers]
    schema = build_schema(rental_id=TEXT, total_amount=FLOAT, user_id=TEXT)
    write_csv(create_literal_df(spark, rows, schema), str(tmp_path / "rows"))
    assert_same_rows(read_written_csv(spark, str(tmp_path / "rows"), schema), rows)
    feed_df = CsvFeed.open(
        spark, RENTALS, str(tmp_path / "rows"), MULTILINE_DIALECT
    ).read()
    assert_same_rows(feed_df.select(schema.names), rows)


def test_gzipped_csv_round_trip_preserves_values(spark, tmp_path):
    rows = [("r1", ' say "hi", 𠮷 '), ("r2", "a\r\nb"), ("r3", None)]
    schema = build_schema(rental_id=TEXT, user_id=TEXT)
    feed_dir = tmp_path / "rows"
    write_csv(create_literal_df(spark, rows, schema), str(feed_dir), gzipped=True)
    headers = {
        gzip.decompress(file.read_bytes()).splitlines()[0]
        for file in feed_dir.glob("part-*")
    }
    assert headers == {b"rental_id,user_id"}
    assert_same_rows(
        CsvFeed.open(spark, RENTALS, str(feed_dir), MULTILINE_DIALECT)
        .read()
        .select(schema.names),
        rows,
    )


@pytest.mark.parametrize("rows", [[], [("a",), (None,)]])
def test_csv_round_trip_preserves_empty_result_and_single_column_null(
    spark, tmp_path, rows
):
    write_csv(
        create_literal_df(spark, rows, build_schema(name=TEXT)), str(tmp_path / "rows")
    )
    assert_same_rows(
        read_written_csv(spark, str(tmp_path / "rows"), build_schema(name=TEXT)), rows
    )
