"""Parse feed timestamps and derive calendar fields.

Timestamps are represented as integer Unix epoch seconds and calendar fields are derived
arithmetically, so results are independent of the session time zone.
"""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from hireledger.functions.values import as_column

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_DATE_PATTERN = r"\d\d\d\d-\d\d-\d\d"
_TIME_PATTERN = r"[ T]\d\d:\d\d:\d\d"
_UTC_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN}(?:{_TIME_PATTERN}(?:\.\d+)?Z?)?\z"
_OFFSET_TIMESTAMP_PATTERN = (
    rf"\A{_DATE_PATTERN}{_TIME_PATTERN}(?:\.\d+)?[+-](?:[01]\d|2[0-3]):[0-5]\d\z"
)


def _utc_seconds_sql(text: str) -> str:
    """Return SQL that parses a naive timestamp as UTC epoch seconds. Spark resolves the branch at planning time."""
    return f"""if(
        current_timezone() IN ('UTC', 'Etc/UTC'),
        unix_seconds(try_cast({text} AS TIMESTAMP_LTZ)),
        bigint(try_cast({text} AS TIMESTAMP_NTZ) - TIMESTAMP_NTZ '1970-01-01'))"""


def _is_simple_timestamp_sql(text: str) -> str:
    """Return a SQL predicate that detects `yyyy-MM-dd HH:mm:ss` at half the cost of a regex.

    No other format accepted by Spark's cast has this length, these separators and a trailing digit.
    """
    dash, colon, next_colon, last_char = (
        f"substr(binary({text}), {position}, 1)" for position in (5, 14, 17, 19)
    )
    return f"""octet_length({text}) = 19 AND {dash} = binary('-') AND {colon} = binary(':')
        AND {next_colon} = binary(':') AND {last_char} BETWEEN binary('0') AND binary('9')"""


def to_epoch_seconds(column: str) -> Column:
    """Parse an ISO 8601 string column to epoch seconds, returning null for invalid values.

    Accepts a valid `yyyy-MM-dd`, alone or followed by a space or `T` and `HH:mm:ss`, with optional
    fractional seconds (truncated) and an optional `Z`, `+HH:mm` or `-HH:mm` offset (default UTC). The
    regexes reject the lenient formats that Spark's cast would accept, such as `2023` or a time with no
    date. Nearly all values take the fast path and skip the regexes.
    """
    text = f"`{column}`"
    naive_seconds = _utc_seconds_sql(f"left({text}, 19)")
    offset_seconds = (
        f"60 * bigint(try_cast(right({text}, 6) AS INTERVAL HOUR TO MINUTE))"
    )
    return F.expr(f"""
        CASE WHEN {_is_simple_timestamp_sql(text)} THEN {_utc_seconds_sql(text)}
             WHEN {text} RLIKE r'{_UTC_TIMESTAMP_PATTERN}' THEN {naive_seconds}
             WHEN {text} RLIKE r'{_OFFSET_TIMESTAMP_PATTERN}' THEN {naive_seconds} - {offset_seconds}
        END""")


def to_epoch_day(epoch_seconds: Column | str) -> Column:
    """Convert epoch seconds to the number of UTC days since 1970-01-01."""
    return F.floor(as_column(epoch_seconds) / SECONDS_PER_DAY).cast("int")


def utc_day(epoch_seconds: Column | str) -> Column:
    return F.date_from_unix_date(to_epoch_day(epoch_seconds))


def utc_month(epoch_seconds: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.trunc(utc_day(epoch_seconds), "month")


def utc_hour_of_day(epoch_seconds: Column | str) -> Column:
    return F.floor(
        F.pmod(epoch_seconds, F.lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR
    ).cast("int")


def iso_weekday(day: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(day) + 1


def date_to_epoch_seconds(day: str) -> int:
    """Convert a `yyyy-MM-dd` date to epoch seconds at midnight UTC."""
    return (date.fromisoformat(day) - date(1970, 1, 1)).days * SECONDS_PER_DAY


def run_date_or_today(run_date: str | None = None) -> str:
    """Return the run date as `yyyy-MM-dd`, defaulting to today in UTC. Raises if it is not a valid date."""
    return (
        datetime.now(UTC).date() if run_date is None else date.fromisoformat(run_date)
    ).isoformat()
