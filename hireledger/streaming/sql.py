"""DuckDB batch queries giving the expected contents of the streaming tables once all input is processed."""

from hireledger.plans.sql import (
    LOCATION_PERFORMANCE,
    RENTAL_COLUMNS,
    RENTAL_IS_VALID_FOR_USER_JOB,
    PARSED_RENTALS,
    USER_SUMMARY,
    parsed_rentals_sql,
)
from hireledger.sources.feeds import RENTALS
from hireledger.uploads.sql import FILES_SUBQUERY, parse_records

_REQUIRED_COLUMNS = ["rental_id", "user_id", "vehicle_id", "total_amount"]
_RETURNS = f"(SELECT *, timezone('UTC', received_at) AS received FROM {parsed_rentals_sql('rental_deliveries')})"

INGESTED_FILES = f"""
    SELECT file_path, list_has_all(header, {_REQUIRED_COLUMNS}) AS accepted,
           count(record_number) FILTER ({RENTAL_IS_VALID_FOR_USER_JOB}) AS valid_rows,
           count(record_number) FILTER (NOT {RENTAL_IS_VALID_FOR_USER_JOB}) AS rejected_rows,
           coalesce(sum(total_amount) FILTER ({RENTAL_IS_VALID_FOR_USER_JOB}), 0) AS revenue
    FROM {FILES_SUBQUERY} LEFT JOIN {parse_records(RENTALS, *_REQUIRED_COLUMNS)} USING (file_path)
    WHERE feed = 'rental_transactions' GROUP BY file_path, accepted"""

LIVE_LOCATION_PERFORMANCE = f"""
    SELECT * EXCLUDE (execution_date, avg_rental_duration_hours_at_location) FROM ({LOCATION_PERFORMANCE})"""

LIVE_USER_SPENDING = f"SELECT * EXCLUDE (execution_date) FROM ({USER_SUMMARY})"

HOURLY_RETURNS = f"""
    SELECT dropoff_location, date_trunc('hour', ended) AS hour_start,
           count(*) FILTER (received <= ended + INTERVAL 24 HOUR) AS on_time,
           count(*) FILTER (received > ended + INTERVAL 24 HOUR) AS late,
           coalesce(sum(amount) FILTER (received <= ended + INTERVAL 24 HOUR), 0) AS revenue
    FROM {_RETURNS} WHERE dropoff_location IS NOT NULL AND ended IS NOT NULL
    GROUP BY dropoff_location, hour_start"""

DISTINCT_RENTALS = f"SELECT DISTINCT {RENTAL_COLUMNS} FROM rental_deliveries WHERE rental_id IS NOT NULL"

VEHICLE_POSITIONS = f"""
    SELECT vehicle_id, ended AS returned_at, dropoff_location AS location_id, rental_id,
           count(*) OVER (PARTITION BY vehicle_id) AS deliveries
    FROM {_RETURNS} WHERE vehicle_id IS NOT NULL AND dropoff_location IS NOT NULL AND ended <= received
    QUALIFY row_number() OVER (
        PARTITION BY vehicle_id ORDER BY ended DESC, received DESC, delivery_id DESC) = 1"""

USER_SESSIONS = f"""
    WITH marked AS (
        SELECT user_id, started, amount,
               started > lag(started) OVER (PARTITION BY user_id ORDER BY started) + INTERVAL 72 HOUR AS opens
        FROM {PARSED_RENTALS} WHERE user_id IS NOT NULL AND started IS NOT NULL),
    numbered AS (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY started) AS spell FROM marked)
    SELECT user_id, min(started) AS first_start, max(started) AS last_start, count(*) AS rentals,
           coalesce(sum(amount), 0) AS spending
    FROM numbered GROUP BY user_id, spell"""
