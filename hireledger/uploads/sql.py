"""DuckDB reference queries that define the expected results of upload ingestion."""

from pyspark.sql.types import StructField

from hireledger.functions.sql import (
    split_csv_fields,
    filled,
    instant,
    concat_matching_names,
)
from hireledger.functions.values import is_floating_point, is_text
from hireledger.plans.sql import RENTAL_COLUMNS
from hireledger.sources.feeds import (
    LOCATIONS_RULE,
    RENTALS,
    RULES,
    USERS_RULE,
    VEHICLES_RULE,
    Feed,
    ValidationRule,
)

FILES_SUBQUERY = rf"""(
    SELECT *, {split_csv_fields("coalesce(lines[1], '')")} AS header
    FROM (SELECT * EXCLUDE (content),
                 list_filter(regexp_split_to_array(content, '\r?\n'), lambda l: l <> '') AS lines
          FROM feed_files))"""

_RECORDS_SUBQUERY = f"""(
    SELECT *, {split_csv_fields("record_text")} AS fields
    FROM (SELECT * EXCLUDE (lines),
                 unnest(lines[2:]) AS record_text, unnest(range(1, len(lines))) AS record_number
          FROM {FILES_SUBQUERY}))"""


def _cast_field(field: StructField) -> str:
    raw_expr = f"nullif(fields[list_position(header, '{field.name}')], '')"
    if is_text(field):
        return f"{raw_expr} AS {field.name}"
    pattern = (
        r"[+-]?\d+(\.\d+)?([eE][+-]?\d+)?|NaN"
        if is_floating_point(field)
        else r"[+-]?\d+"
    )
    cast_expr = f"TRY_CAST({raw_expr} AS {field.dataType.simpleString()})"
    return f"CASE WHEN regexp_full_match({raw_expr}, '{pattern}') THEN {cast_expr} END AS {field.name}"


def parse_records(feed: Feed, *required_columns: str) -> str:
    return f"""(
        SELECT file_path, uploaded_at, record_number, {", ".join(map(_cast_field, feed.schema))}
        FROM {_RECORDS_SUBQUERY} WHERE feed = '{feed.name}' AND list_has_all(header, {list(required_columns)}))"""


def _build_header_check(rule: ValidationRule) -> str:
    missing_columns = concat_matching_names(
        {name: f"NOT list_contains(header, '{name}')" for name in rule.required}
    )
    return f"""
        SELECT file_path, '{rule.job}' AS job, feed,
               {missing_columns} IS NULL AS accepted, {missing_columns} AS missing_columns
        FROM files WHERE feed = '{rule.feed.name}'"""


HEADER_REPORT = f"WITH files AS {FILES_SUBQUERY} " + " UNION ALL ".join(
    map(_build_header_check, RULES)
)

MALFORMED_RECORDS = f"""
    SELECT file_path, record_number, feed,
           len(header)::INT AS expected_fields, len(fields)::INT AS found_fields, record_text
    FROM {_RECORDS_SUBQUERY} WHERE len(fields) <> len(header)"""

SCHEMA_DRIFT = rf"""
    WITH named AS (
        SELECT file_path, feed, uploaded_at, unnest(list_distinct(header)) AS column_name FROM {FILES_SUBQUERY}
        WHERE list_contains(header, CASE feed
            WHEN 'rental_transactions' THEN 'rental_id' WHEN 'users' THEN 'user_id'
            WHEN 'vehicles' THEN 'vehicle_id' WHEN 'locations' THEN 'location_id' END)),
    cells AS (
        SELECT n.*, fields[list_position(header, column_name)] AS cell
        FROM named n LEFT JOIN {_RECORDS_SUBQUERY} r USING (file_path) WHERE column_name <> '')
    SELECT feed, column_name, count(DISTINCT file_path) AS file_count,
           timezone('UTC', min(uploaded_at)) AS first_seen, timezone('UTC', max(uploaded_at)) AS last_seen,
           count(*) FILTER (cell <> '') AS filled_values,
           count(*) FILTER (regexp_full_match(cell, '[+-]?\d+')) AS integer_values,
           count(*) FILTER (regexp_full_match(cell, '[+-]?\d+\.\d+')) AS decimal_values
    FROM cells GROUP BY feed, column_name"""

REPEATED_UPLOADS = f"""
    SELECT file_path, feed, timezone('UTC', f.uploaded_at) AS uploaded_at, len(lines) - 1 AS records,
           first(file_path) OVER (PARTITION BY feed, content ORDER BY f.uploaded_at, file_path) AS original_path
    FROM {FILES_SUBQUERY} f JOIN (SELECT file_path, content FROM feed_files) USING (file_path)
    WHERE len(lines) > 1 QUALIFY file_path <> original_path"""

LOADED_RENTALS = f"""
    SELECT file_path, {RENTAL_COLUMNS}
    FROM {parse_records(RENTALS, "rental_id", "vehicle_id", "total_amount")}"""


def _merged(rule: ValidationRule, *event_time_exprs: str) -> str:
    feed = rule.feed
    sort_keys = (
        *event_time_exprs,
        "uploaded_at",
        "file_path",
        "record_number",
        *feed.columns,
    )
    return f"""
        SELECT {", ".join(feed.columns)}, file_path
        FROM (SELECT * FROM {feed.name} UNION ALL BY NAME SELECT * FROM {parse_records(feed, *rule.required)})
        WHERE {filled(*rule.filled)}
        QUALIFY row_number() OVER (
            PARTITION BY {feed.key} ORDER BY {", ".join(f"{key} DESC NULLS LAST" for key in sort_keys)}) = 1"""


MERGED_USERS = _merged(USERS_RULE)
MERGED_VEHICLES = _merged(VEHICLES_RULE, instant("last_update_timestamp"))
MERGED_LOCATIONS = _merged(LOCATIONS_RULE)
