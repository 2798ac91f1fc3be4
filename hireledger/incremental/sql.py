"""DuckDB reference queries that compute the expected result of applying all deliveries, without batching."""

from hireledger.functions.sql import (
    cents,
    filled,
    finite_or_null,
    concat_matching_names,
)
from hireledger.plans.sql import RENTAL_COLUMNS, parsed_rentals_sql
from hireledger.sources.feeds import RENTALS

_DEDUP_ORDER = ", ".join(f"{column} DESC NULLS LAST" for column in RENTALS.columns)
DEDUP_PREDICATE = (
    f"row_number() OVER (PARTITION BY rental_id ORDER BY {_DEDUP_ORDER}) = 1"
)
_IS_LATEST = "row_number() OVER (PARTITION BY rental_id ORDER BY received_at DESC, delivery_id DESC) = 1"

_DEDUPLICATED_EXPORT = f"(SELECT * FROM rental_transactions WHERE rental_id IS NOT NULL QUALIFY {DEDUP_PREDICATE})"
_LATEST_DELIVERIES = f"(SELECT * FROM rental_deliveries WHERE rental_id IS NOT NULL QUALIFY {_IS_LATEST})"

CURRENT_RENTALS = f"""
    SELECT {RENTAL_COLUMNS}, delivery_id FROM {_LATEST_DELIVERIES}
    UNION ALL
    SELECT {RENTAL_COLUMNS}, NULL FROM {_DEDUPLICATED_EXPORT} ANTI JOIN rental_deliveries USING (rental_id)"""

DELIVERED_USER_TOTALS = f"""
    SELECT user_id, count(*) AS rentals, sum({cents("total_amount")}) / 100 AS total_spending,
           avg({cents("total_amount")}) / 100 AS average_transaction_value
    FROM {_LATEST_DELIVERIES} WHERE user_id IS NOT NULL AND vehicle_id IS NOT NULL AND isfinite(total_amount)
    GROUP BY user_id"""

REPLAYED_DEAD_LETTERS = f"""
    SELECT rental_id, rejected_rows, delivery_id IS NOT NULL AS repaired, delivery_id,
           timezone('UTC', received_at) AS received_at, total_amount
    FROM (SELECT rental_id, count(*) AS rejected_rows FROM rental_transactions
          WHERE rental_id <> '' AND NOT {filled(*RENTALS.columns)} GROUP BY rental_id)
    LEFT JOIN (SELECT * FROM rental_deliveries WHERE {filled(*RENTALS.columns)} QUALIFY {_IS_LATEST})
    USING (rental_id)"""

REVENUE_RESTATEMENT = f"""
    WITH versions AS (
        SELECT {RENTAL_COLUMNS}, true AS exported FROM {_DEDUPLICATED_EXPORT}
        UNION ALL SELECT {RENTAL_COLUMNS}, false FROM ({CURRENT_RENTALS}))
    SELECT pickup_location, date_trunc('month', started)::DATE AS month,
           count(*) FILTER (exported) AS exported_rentals,
           coalesce(sum(amount) FILTER (exported), 0) AS exported_revenue,
           count(*) FILTER (NOT exported) AS current_rentals,
           coalesce(sum(amount) FILTER (NOT exported), 0) AS current_revenue
    FROM {parsed_rentals_sql("versions")}
    WHERE pickup_location IS NOT NULL AND started IS NOT NULL AND amount IS NOT NULL
    GROUP BY pickup_location, month"""

REPORTING_DELAYS = f"""
    SELECT dropoff_location, count(*) AS returns,
           count(*) FILTER (delay <= 3600) AS within_hour, count(*) FILTER (delay <= 86400) AS within_day,
           count(*) FILTER (delay <= 7 * 86400) AS within_week,
           count(*) FILTER (delay <= 30 * 86400) AS within_30_days, max(delay) / 3600 AS max_delay_hours
    FROM (SELECT *, floor(epoch(received_at)) - epoch(ended) AS delay FROM {parsed_rentals_sql("rental_deliveries")}
          WHERE rental_id IS NOT NULL AND dropoff_location IS NOT NULL AND delay >= 0
          QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY received_at, delivery_id) = 1)
    GROUP BY dropoff_location"""

_CHANGE_PREDICATES = {
    column: f"{column} IS DISTINCT FROM later.{column}"
    for column in RENTALS.columns[1:]
}
_OVERWRITE_PREDICATE = " OR ".join(
    f"{is_changed} AND {filled(column)}"
    for column, is_changed in _CHANGE_PREDICATES.items()
)

DELIVERY_CHANGES = f"""
    WITH versions AS (
        SELECT * FROM rental_deliveries WHERE rental_id IS NOT NULL UNION ALL BY NAME SELECT * FROM {_DEDUPLICATED_EXPORT}),
    pairs AS (
        SELECT v AS later, lag(v) OVER (PARTITION BY rental_id ORDER BY received_at NULLS FIRST, delivery_id) AS earlier
        FROM versions v QUALIFY delivery_id IS NOT NULL)
    SELECT later.delivery_id AS delivery_id, timezone('UTC', later.received_at) AS received_at,
           later.rental_id AS rental_id,
           CASE WHEN earlier IS NOT NULL THEN {concat_matching_names(_CHANGE_PREDICATES)} END AS changed_columns,
           CASE WHEN earlier IS NULL THEN 'new' WHEN changed_columns IS NULL THEN 'resent'
                WHEN {_OVERWRITE_PREDICATE} THEN 'corrected' ELSE 'completed' END AS kind,
           coalesce({finite_or_null("later.total_amount")}, 0) - coalesce({finite_or_null("total_amount")}, 0) AS amount_change
    FROM (SELECT later, earlier, earlier.* FROM pairs)"""
