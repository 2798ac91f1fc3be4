"""DuckDB reference SQL that computes the expected results of published-table queries from the raw tables."""

from hireledger.functions.sql import filled, instant
from hireledger.plans.sql import (
    LOCATION_PERFORMANCE,
    OVERALL_STATISTICS,
    TOP_USERS,
    USER_COLUMNS,
    USER_SUMMARY,
    VEHICLE_TYPE_PERFORMANCE,
)
from hireledger.sources.feeds import RENTALS, USER_RENTALS_RULE
from hireledger.uploads.sql import parse_records

HIGHEST_REVENUE_LOCATION = f"""
    SELECT location_name, pickup_city AS city, pickup_state AS state, total_revenue_at_location
    FROM ({LOCATION_PERFORMANCE})
    ORDER BY total_revenue_at_location DESC, location_id, location_name, pickup_city, pickup_state LIMIT 1"""

MOST_RENTED_VEHICLE_TYPE = f"""
    SELECT vehicle_type, total_transactions_by_vehicle_type FROM ({VEHICLE_TYPE_PERFORMANCE})
    ORDER BY total_transactions_by_vehicle_type DESC, vehicle_type LIMIT 1"""

TEN_TOP_SPENDERS = f"""
    SELECT first_name, last_name, email, total_spending FROM ({TOP_USERS})
    ORDER BY total_spending DESC, {USER_COLUMNS} LIMIT 10"""

REVENUE_SHARE_PER_USER = f"""
    SELECT user_id, first_name, last_name, email, total_spending,
           total_spending / nullif(sum(total_spending) OVER (), 0) AS revenue_share
    FROM ({USER_SUMMARY})"""

TABLE_OVERVIEW = f"""
    SELECT 'user_transaction_summary' AS table_name, count(*) AS row_count, sum(total_spending) AS revenue
    FROM ({USER_SUMMARY})
    UNION ALL
    SELECT 'top_users_by_spending', count(*), sum(total_spending) FROM ({TOP_USERS})
    UNION ALL
    SELECT 'overall_transaction_statistics', count(*), sum(overall_total_revenue) FROM ({OVERALL_STATISTICS})
    UNION ALL
    SELECT 'location_performance', count(*), sum(total_revenue_at_location) FROM ({LOCATION_PERFORMANCE})
    UNION ALL
    SELECT 'vehicle_type_performance', count(*), sum(total_revenue_by_vehicle_type)
    FROM ({VEHICLE_TYPE_PERFORMANCE})"""

CONTENT_REPORT = f"SELECT table_name, row_count, row_count > 0 AS is_non_empty FROM ({TABLE_OVERVIEW})"

STATISTICS_PREVIEW = (
    f"SELECT *, execution_date::DATE AS date FROM ({OVERALL_STATISTICS})"
)

TABLES_AFTER_TWO_RUNS = f"""
    SELECT table_name, 2 * row_count AS row_count, 2 * CASE table_name
        WHEN 'location_performance'
            THEN (SELECT count(DISTINCT [pickup_state, pickup_city]) FROM ({LOCATION_PERFORMANCE}))
        WHEN 'vehicle_type_performance' THEN row_count
        ELSE least(row_count, 1) END AS partition_count
    FROM ({TABLE_OVERVIEW})"""

_VERSION_ORDER_COLUMNS = (
    "received_at",
    "delivery_id",
    "file_path",
    "record_number",
    *RENTALS.columns,
)

CONSOLIDATED_MONTHS = f"""
    WITH versions AS (
        FROM rental_transactions
        UNION ALL BY NAME FROM rental_deliveries
        UNION ALL BY NAME
        SELECT *, uploaded_at AS received_at FROM {parse_records(RENTALS, *USER_RENTALS_RULE.required)}),
    kept AS (
        FROM versions WHERE {filled(*USER_RENTALS_RULE.required)} AND isfinite(total_amount)
        QUALIFY row_number() OVER (
            PARTITION BY rental_id ORDER BY {", ".join(f"{name} DESC NULLS LAST" for name in _VERSION_ORDER_COLUMNS)}) = 1)
    SELECT date_trunc('month', {instant("rental_start_time")})::DATE AS month, sum(total_amount) AS total_revenue,
           avg(total_amount) AS avg_transaction_value, count(*) AS rentals,
           count(DISTINCT user_id) AS unique_users, count(DISTINCT vehicle_id) AS unique_vehicles
    FROM kept GROUP BY month"""
