"""DuckDB reference queries for this package's outputs, written as naive joins followed by aggregations."""

from hireledger.functions.sql import filled, finite_or_null, instant

USER_COLUMNS = "user_id, first_name, last_name, email, is_active, creation_date"
RENTAL_COLUMNS = """rental_id, user_id, vehicle_id, rental_start_time, rental_end_time,
    pickup_location, dropoff_location, total_amount"""

USER_IS_VALID = filled("user_id", "first_name", "last_name", "email", "creation_date")
RENTAL_IS_VALID_FOR_USER_JOB = filled(
    "rental_id", "user_id", "vehicle_id", "total_amount"
)
RENTAL_IS_VALID_FOR_FLEET_JOB = filled(
    "rental_id",
    "vehicle_id",
    "rental_start_time",
    "rental_end_time",
    "pickup_location",
    "dropoff_location",
    "total_amount",
)


def parsed_rentals_sql(rentals: str) -> str:
    """Build a rentals subquery that adds parsed `started` and `ended` times, duration `seconds` and finite `amount`."""
    return f"""(
        SELECT *, date_diff('second', started, ended) AS seconds, {finite_or_null("total_amount")} AS amount
        FROM (SELECT *, {instant("rental_start_time")} AS started, {instant("rental_end_time")} AS ended
              FROM {rentals}))"""


def latest_vehicles_sql(*columns: str) -> str:
    tiebreakers = ", ".join(f"{column} NULLS LAST" for column in columns)
    return f"""(
        SELECT vehicle_id, {", ".join(columns)} FROM vehicles WHERE vehicle_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY vehicle_id ORDER BY {instant("last_update_timestamp")} DESC NULLS LAST, {tiebreakers}) = 1)"""


def _join_locations_sql(rentals: str) -> str:
    return f"""
        SELECT r.*,
               nullif(p.location_name, '') AS pickup_location_name,
               nullif(p.city, '') AS pickup_city, nullif(p.state, '') AS pickup_state,
               nullif(d.location_name, '') AS dropoff_location_name,
               nullif(d.city, '') AS dropoff_city, nullif(d.state, '') AS dropoff_state
        FROM {rentals} r
        LEFT JOIN locations p ON p.location_id = r.pickup_location
        LEFT JOIN locations d ON d.location_id = r.dropoff_location"""


PARSED_RENTALS = parsed_rentals_sql("rental_transactions")

LOCATION_CITIES = """(
    SELECT location_id, state, city FROM locations
    QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY state NULLS LAST, city NULLS LAST) = 1)"""

LOCATION_COORDINATES = """(
    SELECT location_id, latitude::DOUBLE AS latitude, longitude::DOUBLE AS longitude FROM locations
    WHERE isfinite(latitude + longitude) AND abs(latitude) <= 90 AND abs(longitude) <= 180
    QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY latitude, longitude) = 1)"""

RENTAL_DURATION = f"""
    SELECT rental_id, user_id, vehicle_id, started AS rental_start_time, ended AS rental_end_time,
           pickup_location, dropoff_location, total_amount, seconds / 3600 AS rental_duration_hours
    FROM {PARSED_RENTALS}"""

RENTALS_WITH_USERS = f"""
    SELECT r.* REPLACE (nullif(rental_start_time, '') AS rental_start_time,
                        nullif(rental_end_time, '') AS rental_end_time),
           first_name, last_name, email, is_active, creation_date
    FROM (SELECT * FROM rental_transactions WHERE {RENTAL_IS_VALID_FOR_USER_JOB}) r
    JOIN (SELECT * FROM users WHERE {USER_IS_VALID}) u ON u.user_id = r.user_id"""

RENTALS_WITH_VEHICLES = f"""
    SELECT r.* REPLACE (nullif(user_id, '') AS user_id), nullif(vehicle_type, '') AS vehicle_type
    FROM (SELECT * FROM rental_transactions WHERE {RENTAL_IS_VALID_FOR_FLEET_JOB}) r
    JOIN vehicles v ON v.vehicle_id = r.vehicle_id"""

RENTALS_WITH_LOCATIONS = _join_locations_sql("rental_transactions")

USER_JOB_JOINED_RENTALS = parsed_rentals_sql(f"({RENTALS_WITH_USERS})")
FLEET_JOB_JOINED_RENTALS = parsed_rentals_sql(
    f"({_join_locations_sql(f'({RENTALS_WITH_VEHICLES})')})"
)

ENRICHED_RENTALS = f"""
    SELECT rental_id, user_id, vehicle_id, vehicle_type,
           started AS rental_start_time, ended AS rental_end_time, seconds / 3600 AS rental_duration_hours,
           pickup_location, pickup_location_name, pickup_city, pickup_state,
           dropoff_location, dropoff_location_name, dropoff_city, dropoff_state, total_amount
    FROM {FLEET_JOB_JOINED_RENTALS}"""

USER_SUMMARY = f"""
    SELECT {USER_COLUMNS}, count(*) AS total_rental_transactions, sum(total_amount) AS total_spending,
           avg(total_amount) AS average_transaction_value, '2024-01-01' AS execution_date
    FROM {USER_JOB_JOINED_RENTALS} GROUP BY {USER_COLUMNS}"""

TOP_USERS = f"SELECT * FROM ({USER_SUMMARY}) ORDER BY total_spending DESC, {USER_COLUMNS} LIMIT 100"

_OVERALL_MEASURES = """
    sum(total_amount) AS overall_total_revenue, avg(total_amount) AS overall_avg_transaction_value,
    count(*) AS overall_total_transactions, count(DISTINCT user_id) AS overall_total_unique_users,
    count(DISTINCT vehicle_id) AS overall_total_unique_vehicles_rented"""

OVERALL_STATISTICS = f"SELECT {_OVERALL_MEASURES}, '2024-01-01' AS execution_date FROM {USER_JOB_JOINED_RENTALS}"

STATISTICS_BY_MONTH_END = f"""
    WITH pairs AS {USER_JOB_JOINED_RENTALS},
    runs AS (SELECT DISTINCT last_day(started) + 1 AS run_date FROM pairs)
    SELECT run_date::VARCHAR AS execution_date, {_OVERALL_MEASURES}
    FROM runs JOIN pairs ON started < run_date GROUP BY run_date"""


def _top_spenders_before_sql(cutoff_date: str) -> str:
    return f"""(
        SELECT user_id, sum(total_amount) AS spending,
               (row_number() OVER (ORDER BY sum(total_amount) DESC, user_id))::INT AS place
        FROM {USER_JOB_JOINED_RENTALS} WHERE started < DATE '{cutoff_date}' GROUP BY user_id QUALIFY place <= 100)"""


TOP_USERS_MOVEMENT = f"""
    WITH p AS {_top_spenders_before_sql("2023-12-01")}, c AS {_top_spenders_before_sql("2024-01-01")}
    SELECT user_id, p.place AS previous_rank, c.place AS current_rank,
           p.spending AS previous_spending, c.spending AS current_spending,
           CASE WHEN p.place IS NULL THEN 'entered' WHEN c.place IS NULL THEN 'left' ELSE 'stayed' END
               AS movement
    FROM p FULL JOIN c USING (user_id)"""

LOCATION_PERFORMANCE = f"""
    SELECT pickup_state, pickup_city, '2024-01-01' AS execution_date,
           pickup_location AS location_id, pickup_location_name AS location_name,
           sum(total_amount) AS total_revenue_at_location, count(*) AS total_transactions_at_location,
           avg(total_amount) AS avg_transaction_amount_at_location,
           max(total_amount) AS max_transaction_amount_at_location,
           min(total_amount) AS min_transaction_amount_at_location,
           count(DISTINCT vehicle_id) AS unique_vehicles_rented_at_location,
           avg(seconds / 3600) AS avg_rental_duration_hours_at_location
    FROM {FLEET_JOB_JOINED_RENTALS} GROUP BY pickup_state, pickup_city, pickup_location, pickup_location_name"""

VEHICLE_TYPE_PERFORMANCE = f"""
    SELECT vehicle_type, '2024-01-01' AS execution_date, sum(total_amount) AS total_revenue_by_vehicle_type,
           count(*) AS total_transactions_by_vehicle_type,
           avg(seconds / 3600) AS avg_rental_duration_hours_by_vehicle_type,
           avg(total_amount) AS avg_transaction_amount_by_vehicle_type
    FROM {FLEET_JOB_JOINED_RENTALS} GROUP BY vehicle_type"""
