import csv
import io
import math
import re
from datetime import UTC, date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hireledger.functions import csv_text, times
from hireledger.functions.geo import great_circle_km
from hireledger.functions.values import ascii_lower, cents, finite_or_null
from hireledger.operators.rows import create_literal_df
from hireledger.session import configured
from hireledger.sources.feeds import BIGINT, FLOAT, INT, TEXT, build_schema

hypothesis_settings = settings(
    max_examples=12, deadline=None, derandomize=True, database=None
)


@pytest.fixture(scope="module", params=["UTC", "America/St_Johns"])
def any_zone(spark, request):
    with configured(spark, {"spark.sql.session.timeZone": request.param}):
        yield


def evaluate(spark, expression, values, data_type=TEXT):
    df = create_literal_df(
        spark, [(value,) for value in values], build_schema(value=data_type)
    )
    return [row[0] for row in df.select(expression).collect()]


@hypothesis_settings
@given(
    st.lists(
        st.tuples(
            st.datetimes(datetime(1000, 1, 2), datetime(9999, 12, 30)),
            st.none() | st.integers(-23 * 60, 23 * 60),
            st.sampled_from(" T"),
        ),
        min_size=20,
    )
)
def test_timestamp_parsing_matches_python(spark, any_zone, cases):
    inputs, expected = [], []
    for naive_dt, offset_minutes, separator in cases:
        aware_dt = naive_dt.replace(
            tzinfo=timezone(timedelta(minutes=offset_minutes or 0))
        )
        inputs.append(
            (naive_dt if offset_minutes is None else aware_dt).isoformat(separator)
        )
        expected.append(int(aware_dt.replace(microsecond=0).timestamp()))
    assert evaluate(spark, times.to_epoch_seconds("value"), inputs) == expected


def test_date_only_parses_as_midnight_and_dst_gap_is_ignored(spark, any_zone):
    inputs = ["2023-03-12", "2023-03-12 02:30:00", "1969-12-31T23:59:59.5Z"]
    midnight = times.date_to_epoch_seconds("2023-03-12")
    assert evaluate(spark, times.to_epoch_seconds("value"), inputs) == [
        midnight,
        midnight + 9_000,
        -1,
    ]


def test_invalid_iso_8601_parses_to_null(spark, any_zone):
    malformed = [
        "2023",
        "2023-1-1",
        "10:00:00",
        "2023-01-01 10:00",
        " 2023-01-01",
        "2023-01-01\n",
        "2023-01-01Z",
    ]
    out_of_range = [
        "2023-02-30",
        "0000-00-00",
        "2023-01-01 25:00:00",
        "2023-01-01 10:00:00+24:00",
    ]
    non_iso = [
        "03/14/2023 09:30",
        "2023-01-01 10:00:00 UTC",
        "now",
        "epoch",
        "２０２３-01-01",
        "",
        None,
    ]
    assert set(
        evaluate(
            spark, times.to_epoch_seconds("value"), malformed + out_of_range + non_iso
        )
    ) == {None}


def test_malformed_timestamp_of_valid_length_parses_to_null(spark, any_zone):
    valid = "2021-01-01 01:01:01"
    mistyped = {
        valid[:i] + first_char + valid[i + 1 : j] + second_char + valid[j + 1 :]
        for i, j in combinations(range(len(valid)), 2)
        for first_char, second_char in product("1-+:.TZ \n", repeat=2)
    }
    field_variants = [[f"{separator}1", f"{separator}01"] for separator in "-- ::"]
    suffixes = ["", " ", ".", ".1", ".111", "Z", "+1", "+01", "+1:00", "UTC"]
    reformatted = {
        "".join(parts)
        for parts in product(
            ["2021", " 2021", "+2021", "02021"], *field_variants, suffixes
        )
    }
    inputs = [text for text in mistyped | reformatted if len(text) == len(valid)]
    inputs = [
        text
        for text in inputs
        if not re.fullmatch(r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d", text)
    ]
    assert set(evaluate(spark, times.to_epoch_seconds("value"), inputs)) == {None}


def test_calendar_values_are_in_utc_before_and_after_1970(spark):
    day = times.utc_day("value")
    parts = F.struct(
        day,
        times.utc_month("value"),
        times.iso_weekday(day),
        times.utc_hour_of_day("value"),
    )
    actual = evaluate(
        spark, parts, [-1, times.date_to_epoch_seconds("2024-01-01")], BIGINT
    )
    assert list(map(tuple, actual)) == [
        (date(1969, 12, 31), date(1969, 12, 1), 3, 23),
        (date(2024, 1, 1), date(2024, 1, 1), 1, 0),
    ]


def test_run_date_defaults_to_current_utc_date_and_rejects_paths():
    before = datetime.now(UTC).date().isoformat()
    assert before <= times.run_date_or_today() <= datetime.now(UTC).date().isoformat()
    with pytest.raises(ValueError):
        times.run_date_or_today("../..")


@hypothesis_settings
@given(st.lists(st.floats(-(2.0**40), 2.0**40, width=32), min_size=20))
def test_cents_rounds_half_away_from_zero(spark, amounts):
    amounts = [*amounts, 0.125, -0.125, 2.375]
    expected = [
        float(Decimal(amount).quantize(Decimal("0.01"), ROUND_HALF_UP) * 100)
        for amount in amounts
    ]
    assert evaluate(spark, cents("value"), amounts, FLOAT) == expected


def test_cents_does_not_overflow_on_large_amounts(spark):
    assert evaluate(spark, cents("value"), [2.0**120], FLOAT) == [2.0**120 * 100]


def test_finite_or_null_replaces_nan_and_infinity_with_null(spark):
    values = [1.5, math.nan, math.inf, -math.inf, None]
    assert evaluate(spark, finite_or_null("value"), values, FLOAT) == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_ascii_lower_preserves_non_ascii_letters(spark):
    assert evaluate(spark, ascii_lower("value"), ["AbÉİ"]) == ["abÉİ"]


@hypothesis_settings
@given(
    st.lists(st.lists(st.text('a," \\é𠮷\t'), min_size=2, max_size=6), min_size=20),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_csv_fields_round_trip(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="\n").writerows(records)
    fields = F.transform(csv_text.split_raw_fields("value"), csv_text.field_text)
    assert evaluate(spark, fields, buffer.getvalue().split("\n")[:-1]) == records


def test_long_quoted_field_is_not_truncated(spark):
    line = '1,"' + 'x,""' * 200_000 + '",2'
    lengths = F.transform(
        csv_text.split_raw_fields("value"),
        lambda field: F.length(csv_text.field_text(field)),
    )
    assert evaluate(spark, lengths, [line]) == [[1, 600_000, 1]]


def test_header_is_first_non_empty_line(spark):
    contents = ['\r\n\na,"b""c"\r\n1,2', "a", ""]
    assert evaluate(spark, csv_text.parse_header("value"), contents) == [
        ["a", 'b"c'],
        ["a"],
        [""],
    ]


@pytest.mark.parametrize(
    ("kind", "readings"),
    [
        (
            INT,
            {
                "+7": 7,
                "-007": -7,
                "134.0": None,
                " 4": None,
                "2147483648": None,
                "": None,
            },
        ),
        (
            FLOAT,
            {
                "12.5": 12.5,
                "-1E2": -100.0,
                "12,5": None,
                "$1": None,
                "1f": None,
                "Infinity": None,
            },
        ),
    ],
)
def test_numeric_upload_fields_are_cast_strictly(spark, kind, readings):
    cast_col = csv_text.cast_field(F.col("value"), build_schema(number=kind)[0])
    assert evaluate(spark, cast_col, readings) == list(readings.values())


def test_great_circle_distances(spark):
    def make_point(latitude, longitude):
        return F.struct(
            F.lit(latitude).alias("latitude"), F.lit(longitude).alias("longitude")
        )

    null_point = F.when(F.lit(False), make_point(0.0, 0.0))
    points = [
        make_point(12.5, 170.0),
        make_point(-12.5, -10.0),
        make_point(13.5, 170.0),
        null_point,
    ]
    actual = (
        spark.range(1)
        .select(*(great_circle_km(make_point(12.5, 170.0), point) for point in points))
        .first()
    )
    assert list(actual) == [
        0.0,
        pytest.approx(math.pi * 6371),
        pytest.approx(math.pi * 6371 / 180),
        None,
    ]
