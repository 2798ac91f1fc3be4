"""DuckDB reference queries that define the expected results of the data quality reports."""

from pyspark.sql.types import StructField

from hireledger.functions.sql import (
    filled,
    finite_or_null,
    concat_matching_names,
    normalize_text,
)
from hireledger.functions.values import is_floating_point, is_text
from hireledger.plans.sql import (
    RENTAL_IS_VALID_FOR_FLEET_JOB,
    RENTAL_IS_VALID_FOR_USER_JOB,
    PARSED_RENTALS,
    USER_IS_VALID,
    parsed_rentals_sql,
)
from hireledger.sources import feeds
from hireledger.sources.feeds import FEEDS, RULES, Feed, ValidationRule


def _empty_to_null_sql(feed: Feed) -> str:
    columns = (
        f"nullif({f.name}, '') AS {f.name}" if is_text(f) else f.name
        for f in feed.schema
    )
    return f"(SELECT {', '.join(columns)} FROM {feed.name})"


def _rejected_rows_sql(job: str, feed: Feed, valid_rows_sql: str) -> str:
    return f"SELECT '{job}' AS job, * FROM (SELECT * FROM {_empty_to_null_sql(feed)} EXCEPT {valid_rows_sql})"


VALID_USERS = f"SELECT * FROM {_empty_to_null_sql(feeds.USERS)} WHERE {USER_IS_VALID}"
VALID_USER_RENTALS = f"SELECT * FROM {_empty_to_null_sql(feeds.RENTALS)} WHERE {RENTAL_IS_VALID_FOR_USER_JOB}"
VALID_FLEET_RENTALS = f"SELECT * FROM {_empty_to_null_sql(feeds.RENTALS)} WHERE {RENTAL_IS_VALID_FOR_FLEET_JOB}"
VALID_VEHICLES = f"SELECT * FROM {_empty_to_null_sql(feeds.VEHICLES)} WHERE {filled('vehicle_id', 'vehicle_type')}"
VALID_LOCATIONS = f"""
    SELECT * FROM {_empty_to_null_sql(feeds.LOCATIONS)}
    WHERE {filled("location_id", "location_name", "city", "state")}"""

REJECTED_USERS = _rejected_rows_sql("user", feeds.USERS, VALID_USERS)
REJECTED_VEHICLES = _rejected_rows_sql("vehicle", feeds.VEHICLES, VALID_VEHICLES)
REJECTED_LOCATIONS = _rejected_rows_sql("vehicle", feeds.LOCATIONS, VALID_LOCATIONS)
REJECTED_RENTALS = f"""
    {_rejected_rows_sql("user", feeds.RENTALS, VALID_USER_RENTALS)}
    UNION ALL {_rejected_rows_sql("vehicle", feeds.RENTALS, VALID_FLEET_RENTALS)}"""


def _rejection_counts_sql(rule: ValidationRule) -> str:
    missing_columns = concat_matching_names(
        {column: f"NOT {filled(column)}" for column in rule.filled}
    )
    return f"""
        SELECT '{rule.job}' AS job, '{rule.feed.name}' AS dataset, coalesce({missing_columns}, 'none') AS missing_columns,
               count(*) AS row_count, count(DISTINCT t) AS distinct_rows
        FROM {_empty_to_null_sql(rule.feed)} t GROUP BY missing_columns"""


REJECTION_SUMMARY = " UNION ALL ".join(map(_rejection_counts_sql, RULES))

RENTAL_ANOMALIES = f"""
    WITH versions AS (SELECT DISTINCT * FROM rental_transactions)
    SELECT count(*) AS row_count,
           count(*) - (SELECT count(*) FROM versions) AS repeated_rows,
           (SELECT count(rental_id) FROM (SELECT rental_id FROM versions GROUP BY rental_id HAVING count(*) > 1))
               AS conflicting_ids,
           count(*) FILTER (rental_start_time IS NOT NULL AND started IS NULL
                            OR rental_end_time IS NOT NULL AND ended IS NULL) AS unreadable_times,
           count(*) FILTER (ended < started) AS negative_durations,
           count(*) FILTER (ended = started) AS zero_durations,
           count(*) FILTER (total_amount < 0) AS negative_amounts,
           count(*) FILTER (total_amount = 0) AS zero_amounts,
           count(*) FILTER (isnan(total_amount)) AS nan_amounts
    FROM {PARSED_RENTALS}"""


def _column_profile_sql(feed: Feed, field: StructField) -> str:
    name = field.name
    value = (
        f"CASE WHEN NOT isnan({name}) THEN {name} END"
        if is_floating_point(field)
        else name
    )
    padded_count = (
        f"count(*) FILTER ({name} LIKE ' %' OR {name} LIKE '% ')"
        if is_text(field)
        else "NULL"
    )
    max_length = f"max(length({name}))" if is_text(field) else "NULL"
    return f"""
        SELECT '{feed.name}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
               count(*) - count({value}) AS missing_count, count(DISTINCT {value}) AS distinct_count,
               ({padded_count})::BIGINT AS padded_count, ({max_length})::INT AS max_length
        FROM {feed.name}"""


COLUMN_PROFILE = " UNION ALL ".join(
    _column_profile_sql(feed, field) for feed in FEEDS for field in feed.schema
)


def _orphan_keys_sql(column: str, feed: Feed) -> str:
    return f"""
        SELECT '{column}' AS column_name, {column}::VARCHAR AS missing_id, count(*) AS rentals,
               coalesce(sum({finite_or_null("total_amount")}), 0) AS revenue
        FROM rental_transactions r
        WHERE {column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {feed.name} k WHERE k.{feed.key} = r.{column})
        GROUP BY {column}"""


ORPHAN_KEYS = f"""
    {_orphan_keys_sql("user_id", feeds.USERS)} UNION ALL {_orphan_keys_sql("vehicle_id", feeds.VEHICLES)}
    UNION ALL {_orphan_keys_sql("pickup_location", feeds.LOCATIONS)}
    UNION ALL {_orphan_keys_sql("dropoff_location", feeds.LOCATIONS)}"""


def _misspelled_references_sql(feed: Feed) -> str:
    return f"""
        SELECT column_name, missing_id, min({feed.key}) AS known_id, rentals, revenue
        FROM ({_orphan_keys_sql(feed.key, feed)})
        JOIN {feed.name} ON {normalize_text(feed.key)} = {normalize_text("missing_id")}
        GROUP BY ALL HAVING count(DISTINCT {feed.key}) = 1"""


MISSPELLED_REFERENCES = f"{_misspelled_references_sql(feeds.USERS)} UNION ALL {_misspelled_references_sql(feeds.VEHICLES)}"


def _duplicate_ids_sql(feed: Feed, foreign_keys: str) -> str:
    return f"""
        SELECT '{feed.name}' AS dataset, id::VARCHAR AS repeated_id, row_count, distinct_rows,
               (SELECT count(*) FROM rental_transactions WHERE id IN ({foreign_keys})) AS affected_rentals
        FROM (SELECT {feed.key} AS id, count(*) AS row_count, count(DISTINCT t) AS distinct_rows
              FROM {feed.name} t WHERE {feed.key} IS NOT NULL GROUP BY id HAVING count(*) > 1)"""


DUPLICATE_KEYS = f"""
    {_duplicate_ids_sql(feeds.USERS, "user_id")} UNION ALL {_duplicate_ids_sql(feeds.VEHICLES, "vehicle_id")}
    UNION ALL {_duplicate_ids_sql(feeds.LOCATIONS, "pickup_location, dropoff_location")}"""

REVENUE_RECONCILIATION = f"""
    WITH weighed AS (
        SELECT CASE WHEN NOT isnan(total_amount) THEN total_amount END AS amount,
               {RENTAL_IS_VALID_FOR_USER_JOB}::BIGINT
                   * (SELECT count(*) FROM users u WHERE u.user_id = r.user_id AND {USER_IS_VALID}) AS user_copies,
               {RENTAL_IS_VALID_FOR_FLEET_JOB}::BIGINT
                   * (SELECT count(*) FROM vehicles v WHERE v.vehicle_id = r.vehicle_id)
                   * (SELECT greatest(count(*), 1) FROM locations WHERE location_id = r.pickup_location)
                   * (SELECT greatest(count(*), 1) FROM locations WHERE location_id = r.dropoff_location)
                   AS fleet_copies
        FROM rental_transactions r)
    SELECT user_copies, fleet_copies, count(*) AS rentals, coalesce(sum(amount), 0) AS raw_revenue,
           raw_revenue * user_copies AS user_job_revenue, raw_revenue * fleet_copies AS fleet_job_revenue
    FROM weighed GROUP BY user_copies, fleet_copies"""

VOLUME_ALERTS = f"""
    WITH busy AS (
        SELECT pickup_location, started::DATE AS day, count(*) AS starts FROM {PARSED_RENTALS}
        WHERE pickup_location IS NOT NULL AND started IS NOT NULL GROUP BY ALL),
    calendar AS (
        SELECT pickup_location, min(day) AS opened,
               unnest(generate_series(min(day), DATE '2023-12-31', INTERVAL 1 DAY))::DATE AS day
        FROM busy GROUP BY pickup_location)
    SELECT pickup_location, day, coalesce(starts, 0) AS pickups,
           avg(pickups) OVER (
               PARTITION BY pickup_location, isodow(day) ORDER BY day ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING
           ) AS usual_pickups,
           2 * sqrt(pickups + 0.375) - 2 * sqrt(usual_pickups + 0.375) AS deviation
    FROM calendar LEFT JOIN busy USING (pickup_location, day)
    QUALIFY day >= opened + 56 AND abs(deviation) > 3 AND abs(pickups - usual_pickups) > usual_pickups / 2"""

VALUE_DRIFT = f"""
    WITH sides AS (
        SELECT *, false AS is_recent FROM rental_transactions
        UNION ALL BY NAME SELECT *, true AS is_recent FROM rental_deliveries),
    features AS (
        SELECT is_recent,
               amount * 0 + len(list_filter([0, 25, 50, 100, 200, 400, 800, 1600], lambda b: amount > b)) AS amount,
               seconds * 0 + len(list_filter([0, 3, 6, 12, 24, 48, 96, 168, 336], lambda b: seconds > 3600 * b))
                   AS duration,
               isodow(started) AS weekday, hour(started) AS hour_of_day, pickup_location,
               pickup_location <> dropoff_location AS one_way
        FROM {parsed_rentals_sql("sides")}),
    bands AS (
        SELECT feature, count(*) FILTER (NOT is_recent) AS baseline, count(*) FILTER (is_recent) AS recent
        FROM (SELECT is_recent, COLUMNS(* EXCLUDE (is_recent))::VARCHAR FROM features)
        UNPIVOT INCLUDE NULLS (band FOR feature IN (amount, duration, weekday, hour_of_day, pickup_location, one_way))
        GROUP BY feature, band),
    shares AS (
        SELECT *, (baseline + 0.5) / sum(baseline + 0.5) OVER (PARTITION BY feature) AS before,
               (recent + 0.5) / sum(recent + 0.5) OVER (PARTITION BY feature) AS after
        FROM bands)
    SELECT feature, sum(baseline)::BIGINT AS baseline_rentals, sum(recent)::BIGINT AS recent_rentals,
           count(*) AS bands, sum((after - before) * ln(after / before)) AS stability_index,
           (count(*) - 1) / sum(baseline + 0.5) + (count(*) - 1) / sum(recent + 0.5) AS noise_level
    FROM shares GROUP BY feature"""
