"""DuckDB reference queries defining the expected output of the exact reports, written for clarity over scale."""

from hireledger.functions.sql import cents, filled, great_circle_km, instant
from hireledger.incremental.sql import DEDUP_PREDICATE
from hireledger.plans.sql import (
    LOCATION_CITIES,
    LOCATION_COORDINATES,
    PARSED_RENTALS,
    latest_vehicles_sql,
)
from hireledger.quality.sql import VALID_FLEET_RENTALS, VALID_LOCATIONS

DEDUPLICATED_LOCATION_PERFORMANCE = f"""
    WITH once AS (SELECT * FROM ({VALID_FLEET_RENTALS}) QUALIFY {DEDUP_PREDICATE}),
    details AS (
        SELECT * FROM ({VALID_LOCATIONS})
        QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY state, city, location_name) = 1)
    SELECT pickup_location AS location_id, state AS pickup_state, city AS pickup_city, location_name,
           sum(total_amount) AS revenue, count(*) AS transactions,
           count(DISTINCT vehicle_id) AS unique_vehicles
    FROM once LEFT JOIN details ON details.location_id = pickup_location
    WHERE vehicle_id IN (SELECT vehicle_id FROM vehicles WHERE {filled("vehicle_type")})
    GROUP BY pickup_location, state, city, location_name"""

DAILY_REVENUE_TREND = f"""
    WITH busy AS (
        SELECT pickup_location, started::DATE AS day, count(*) AS rentals, sum({cents("amount")}) AS cents
        FROM {PARSED_RENTALS} WHERE pickup_location IS NOT NULL AND started IS NOT NULL AND amount IS NOT NULL
        GROUP BY ALL),
    calendar AS (
        SELECT pickup_location, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
        FROM busy GROUP BY pickup_location)
    SELECT pickup_location, day, coalesce(rentals, 0) AS rentals, coalesce(cents, 0) / 100 AS revenue,
           sum(coalesce(cents, 0)) OVER (by_day ROWS 6 PRECEDING) / 100 AS revenue_7d,
           lag(coalesce(cents, 0), 7) OVER by_day / 100 AS revenue_week_before
    FROM calendar LEFT JOIN busy USING (pickup_location, day)
    WINDOW by_day AS (PARTITION BY pickup_location ORDER BY day)"""

GEOGRAPHY_ROLLUP = f"""
    SELECT CASE grouping(state, city, pickup_location)
               WHEN 0 THEN 'location' WHEN 1 THEN 'city' WHEN 3 THEN 'state' ELSE 'total' END AS level,
           state, city, pickup_location AS location_id, count(*) AS rentals, sum(total_amount) AS revenue,
           count(DISTINCT user_id) AS unique_users, count(DISTINCT vehicle_id) AS unique_vehicles
    FROM rental_transactions LEFT JOIN {LOCATION_CITIES} p ON p.location_id = pickup_location
    WHERE pickup_location IS NOT NULL AND isfinite(total_amount)
    GROUP BY ROLLUP (state, city, pickup_location) HAVING count(*) > 0"""

TOP_VEHICLE_TYPES_BY_CITY = f"""
    SELECT state, city, (row_number() OVER (town ORDER BY count(*) DESC, vehicle_type))::INT AS type_rank,
           vehicle_type, count(*) AS rentals, count(*) / sum(count(*)) OVER town AS share
    FROM rental_transactions JOIN {latest_vehicles_sql("vehicle_type")} USING (vehicle_id)
    LEFT JOIN {LOCATION_CITIES} ON location_id = pickup_location
    WHERE pickup_location IS NOT NULL AND vehicle_type IS NOT NULL
    GROUP BY state, city, vehicle_type WINDOW town AS (PARTITION BY state, city) QUALIFY type_rank <= 3"""

ROUTE_PERFORMANCE = f"""
    SELECT routes.*, {great_circle_km("a", "b")} AS distance_km
    FROM (SELECT pickup_location, dropoff_location, count(*) AS rentals, coalesce(sum(amount), 0) AS revenue,
                 median(seconds) FILTER (seconds > 0) / 3600 AS median_hours
          FROM {PARSED_RENTALS} WHERE pickup_location IS NOT NULL AND dropoff_location IS NOT NULL
          GROUP BY pickup_location, dropoff_location) routes
    LEFT JOIN {LOCATION_COORDINATES} a ON a.location_id = pickup_location
    LEFT JOIN {LOCATION_COORDINATES} b ON b.location_id = dropoff_location"""

FLEET_BALANCE = f"""
    WITH moved AS (
        SELECT * FROM {PARSED_RENTALS}
        WHERE pickup_location IS NOT NULL AND dropoff_location IS NOT NULL AND seconds >= 0),
    movements AS (
        SELECT pickup_location AS location_id, started::DATE AS day, -1 AS change FROM moved
        UNION ALL SELECT dropoff_location, ended::DATE, 1 FROM moved)
    SELECT location_id, day,
           count(*) FILTER (change < 0) AS departures, count(*) FILTER (change > 0) AS arrivals,
           (sum(sum(change)) OVER (PARTITION BY location_id ORDER BY day))::BIGINT AS balance
    FROM movements GROUP BY location_id, day"""

PEAK_LOAD = f"""
    WITH trips AS (SELECT pickup_location, started, ended FROM {PARSED_RENTALS} WHERE seconds > 0),
    loads AS (
        SELECT pickup_location, moment, count(*) AS out_at_once, count(*) FILTER (started = moment) AS leaving
        FROM (SELECT DISTINCT pickup_location, started AS moment FROM trips)
        JOIN trips USING (pickup_location)
        WHERE started <= moment AND moment < ended GROUP BY pickup_location, moment)
    SELECT pickup_location, sum(leaving)::BIGINT AS rentals, max(out_at_once) AS peak_rentals,
           first(moment ORDER BY out_at_once DESC, moment) AS peak_time
    FROM loads GROUP BY pickup_location"""

HOURLY_DEMAND = f"""
    SELECT pickup_location, isodow(started)::INT AS weekday, hour(started)::INT AS hour_of_day,
           count(*) AS pickups, count(*) / sum(count(*)) OVER (PARTITION BY pickup_location) AS share,
           avg(amount) AS avg_amount
    FROM {PARSED_RENTALS} WHERE pickup_location IS NOT NULL AND started IS NOT NULL
    GROUP BY pickup_location, weekday, hour_of_day"""

_VEHICLE_RECORDS = f"""(
    SELECT *, {instant("last_update_timestamp")} AS updated, {instant("expiration_date")} AS expires
    FROM vehicles WHERE vehicle_id IS NOT NULL AND updated IS NOT NULL)"""

VEHICLE_HISTORY = f"""
    WITH instants AS (
        SELECT *, [active::VARCHAR, vehicle_type, expiration_date] AS tracked FROM {_VEHICLE_RECORDS}
        QUALIFY 1 = row_number() OVER (
            PARTITION BY vehicle_id, updated
            ORDER BY active DESC NULLS LAST, vehicle_type DESC NULLS LAST, expiration_date DESC NULLS LAST)),
    changes AS (
        SELECT * FROM instants
        QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY vehicle_id ORDER BY updated))
    SELECT vehicle_id, updated AS valid_from,
           lead(updated) OVER (PARTITION BY vehicle_id ORDER BY updated) AS valid_to,
           valid_to IS NULL AS is_current, active, vehicle_type, expiration_date
    FROM changes"""

RENTALS_ON_INACTIVE_VEHICLES = f"""
    SELECT rental_id, vehicle_id, started AS start_time, updated AS record_time,
           (active = 0) IS TRUE AS inactive, (expires::DATE < started::DATE) IS TRUE AS expired
    FROM {PARSED_RENTALS} JOIN {_VEHICLE_RECORDS} USING (vehicle_id)
    WHERE rental_id IS NOT NULL AND updated <= started
    QUALIFY (inactive OR expired) AND row_number() OVER (
        PARTITION BY rental_id, vehicle_id, started
        ORDER BY updated DESC, active DESC NULLS LAST, expires DESC NULLS LAST) = 1"""

VEHICLE_UTILIZATION = f"""
    WITH changes AS (
        SELECT vehicle_id, unnest([started, ended]) AS moment, unnest([1, -1]) AS change
        FROM {PARSED_RENTALS} WHERE seconds > 0),
    busy AS (
        SELECT vehicle_id, moment AS since, lead(moment) OVER moments AS until FROM changes
        WINDOW moments AS (PARTITION BY vehicle_id ORDER BY moment, change)
        QUALIFY sum(change) OVER moments > 0),
    calendar AS (
        SELECT vehicle_id, opens, opens + INTERVAL 1 MONTH AS closes
        FROM (SELECT *, unnest(range(DATE '2023-01-01', DATE '2024-01-01', INTERVAL 1 MONTH)) AS opens
              FROM (SELECT DISTINCT vehicle_id FROM vehicles WHERE vehicle_id IS NOT NULL)))
    SELECT vehicle_id, opens::DATE AS month,
           coalesce(sum(date_diff('second', greatest(since, opens), least(until, closes)))
                    FILTER (since < closes AND until > opens), 0)::BIGINT AS rented_seconds,
           rented_seconds / date_diff('second', opens, closes) AS utilization
    FROM calendar LEFT JOIN busy USING (vehicle_id) GROUP BY vehicle_id, opens, closes"""

DOUBLE_BOOKINGS = f"""
    WITH bookings AS (
        SELECT vehicle_id, rental_id, min(started) AS since, max(ended) AS until
        FROM {PARSED_RENTALS} WHERE seconds > 0 GROUP BY vehicle_id, rental_id)
    SELECT vehicle_id, a.rental_id AS rental_id_a, b.rental_id AS rental_id_b,
           greatest(a.since, b.since) AS overlap_start,
           date_diff('second', overlap_start, least(a.until, b.until)) AS overlap_seconds
    FROM bookings a JOIN bookings b USING (vehicle_id)
    WHERE a.rental_id < b.rental_id AND a.since < b.until AND b.since < a.until"""

VEHICLE_TURNAROUND = f"""
    WITH trips AS (
        SELECT DISTINCT vehicle_id, started, ended, pickup_location, dropoff_location FROM {PARSED_RENTALS}
        WHERE vehicle_id IS NOT NULL AND pickup_location IS NOT NULL AND dropoff_location IS NOT NULL
          AND seconds > 0),
    chained AS (
        SELECT vehicle_id, date_diff('second', lag(ended) OVER tour, started) / 3600 AS gap,
               pickup_location <> lag(dropoff_location) OVER tour AS moved
        FROM trips
        WINDOW tour AS (PARTITION BY vehicle_id ORDER BY started, ended, pickup_location, dropoff_location))
    SELECT vehicle_id, count(*) AS trips, count(*) FILTER (gap < 0) AS overlapping_trips,
           avg(gap) FILTER (gap >= 0) AS avg_idle_hours, max(gap) FILTER (gap >= 0) AS max_idle_hours,
           count(*) FILTER (moved) AS relocations
    FROM chained GROUP BY vehicle_id"""

BRAND_YEAR_PERFORMANCE = f"""
    SELECT brand, vehicle_year, count(DISTINCT v.vehicle_id) AS fleet_size,
           count(DISTINCT r.vehicle_id) AS rented_vehicles, count(r.vehicle_id) AS rentals,
           coalesce(sum(total_amount), 0) AS revenue, revenue / fleet_size AS revenue_per_vehicle
    FROM {latest_vehicles_sql("brand", "vehicle_year")} v
    LEFT JOIN rental_transactions r ON r.vehicle_id = v.vehicle_id AND isfinite(total_amount)
    GROUP BY brand, vehicle_year"""

PRICE_OUTLIERS = f"""
    SELECT rental_id, vehicle_id, vehicle_type, total_amount, amount / ceil(seconds / 86400) AS daily_rate,
           quantile_disc(daily_rate, 0.5) OVER (PARTITION BY vehicle_type) AS median_rate,
           CASE WHEN daily_rate > median_rate THEN 'high' ELSE 'low' END AS direction
    FROM {PARSED_RENTALS} JOIN {latest_vehicles_sql("vehicle_type")} USING (vehicle_id)
    WHERE vehicle_type IS NOT NULL AND amount > 0 AND seconds > 0
    QUALIFY daily_rate > median_rate * 8 OR daily_rate < median_rate / 8"""

RFM_SCORES = f"""
    SELECT *,
           (1 + 5 * (rank() OVER (ORDER BY last_rental_day) - 1) // count(*) OVER ())::INT AS recency_score,
           (1 + 5 * (rank() OVER (ORDER BY rentals) - 1) // count(*) OVER ())::INT AS frequency_score,
           (1 + 5 * (rank() OVER (ORDER BY spending) - 1) // count(*) OVER ())::INT AS monetary_score
    FROM (SELECT user_id, max(started)::DATE AS last_rental_day, count(*) AS rentals,
                 sum({cents("amount")}) / 100 AS spending
          FROM {PARSED_RENTALS} WHERE user_id IS NOT NULL AND started IS NOT NULL AND amount IS NOT NULL
          GROUP BY user_id)"""

SPEND_CONCENTRATION = f"""
    SELECT user_id, cents / 100 AS spending, row_number() OVER ranks AS spend_rank,
           sum(cents) OVER ranks / sum(cents) OVER () AS cumulative_share,
           5 * (sum(cents) OVER ranks - cents) < 4 * sum(cents) OVER () AS is_key_customer
    FROM (SELECT user_id, sum({cents("total_amount")}) AS cents FROM rental_transactions
          WHERE user_id IS NOT NULL AND isfinite(total_amount) GROUP BY user_id HAVING cents > 0)
    WINDOW ranks AS (ORDER BY cents DESC, user_id)"""

COHORT_RETENTION = f"""
    WITH joined AS (
        SELECT user_id, started, amount,
               date_trunc('month', min(started) OVER (PARTITION BY user_id))::DATE AS cohort_month
        FROM {PARSED_RENTALS} WHERE user_id IS NOT NULL AND started IS NOT NULL),
    sizes AS (SELECT cohort_month, count(DISTINCT user_id) AS cohort_size FROM joined GROUP BY cohort_month)
    SELECT cohort_month, date_diff('month', cohort_month, started)::INT AS months_since, cohort_size,
           count(DISTINCT user_id) AS active_users, active_users / cohort_size AS retention,
           coalesce(sum(amount), 0) AS revenue
    FROM joined JOIN sizes USING (cohort_month) GROUP BY cohort_month, months_since, cohort_size"""

SIGNUP_CONVERSION = f"""
    WITH accounts AS (
        SELECT user_id, min({instant("creation_date")})::DATE AS signup FROM users
        WHERE user_id IS NOT NULL GROUP BY user_id HAVING signup IS NOT NULL),
    waits AS (
        SELECT signup, min(started::DATE - signup) FILTER (started >= signup) AS wait
        FROM accounts LEFT JOIN {PARSED_RENTALS} USING (user_id) GROUP BY user_id, signup)
    SELECT date_trunc('month', signup)::DATE AS signup_month, count(*) AS accounts, count(wait) AS converted,
           count(*) FILTER (wait <= 30) AS converted_30d, avg(wait) AS avg_wait_days
    FROM waits GROUP BY signup_month"""

ROLLING_ACTIVE_USERS = f"""
    WITH activity AS (
        SELECT user_id, started::DATE AS seen, min(started::DATE) OVER (PARTITION BY user_id) AS first_seen
        FROM {PARSED_RENTALS} WHERE user_id IS NOT NULL AND started IS NOT NULL),
    calendar AS (
        SELECT unnest(generate_series(min(seen), max(seen), INTERVAL 1 DAY))::DATE AS day FROM activity)
    SELECT day, count(DISTINCT user_id) FILTER (seen = day) AS active_1d,
           count(DISTINCT user_id) FILTER (seen > day - 7) AS active_7d,
           count(DISTINCT user_id) AS active_28d,
           count(DISTINCT user_id) FILTER (first_seen = day) AS new_users
    FROM calendar LEFT JOIN activity ON seen <= day AND seen > day - 28 GROUP BY day"""

DORMANT_USERS = f"""
    SELECT user_id, max(started)::DATE AS last_rental_day,
           (DATE '2024-01-01' - last_rental_day)::INT AS idle_days,
           count(started) AS rentals, coalesce(sum(amount), 0) AS spending
    FROM (SELECT DISTINCT user_id FROM users WHERE user_id IS NOT NULL AND is_active = 1)
    LEFT JOIN (SELECT * FROM {PARSED_RENTALS} WHERE started < DATE '2024-01-01') USING (user_id)
    GROUP BY user_id HAVING count(*) FILTER (started >= DATE '2023-10-03') = 0"""

EXPIRED_LICENSE_RENTALS = f"""
    SELECT rental_id, user_id, license_expiry, (max(ended)::DATE - license_expiry)::INT AS days_over,
           min(started)::DATE > license_expiry AS expired_at_pickup
    FROM {PARSED_RENTALS}
    JOIN (SELECT user_id, max({instant("driver_license_expiry")})::DATE AS license_expiry
          FROM users GROUP BY user_id) USING (user_id)
    WHERE rental_id IS NOT NULL AND seconds >= 0
    GROUP BY rental_id, user_id, license_expiry HAVING days_over > 0"""

REVENUE_BRIDGE = f"""
    WITH months AS (
        SELECT vehicle_type, date_trunc('month', started)::DATE AS month, count(*) AS rentals,
               sum(ceil(seconds / 86400))::BIGINT AS billed_days, sum({cents("amount")}) / 100 AS revenue
        FROM {PARSED_RENTALS} JOIN {latest_vehicles_sql("vehicle_type")} USING (vehicle_id)
        WHERE vehicle_type IS NOT NULL AND amount > 0 AND seconds > 0 GROUP BY ALL)
    SELECT m.*, m.revenue - b.revenue AS revenue_change,
           b.revenue * m.rentals / b.rentals - b.revenue AS volume_effect,
           b.revenue * m.billed_days / b.billed_days - b.revenue * m.rentals / b.rentals AS length_effect,
           m.revenue - b.revenue * m.billed_days / b.billed_days AS rate_effect
    FROM months m LEFT JOIN months b ON b.vehicle_type = m.vehicle_type AND b.month + INTERVAL 1 MONTH = m.month"""

CUSTOMER_MOVEMENT = f"""
    WITH active AS (
        SELECT user_id, date_trunc('month', started)::DATE AS month, sum({cents("amount")}) AS cents
        FROM {PARSED_RENTALS} WHERE user_id IS NOT NULL AND amount > 0 AND started < DATE '2024-01-01' GROUP BY ALL),
    earlier AS (SELECT user_id, (month + INTERVAL 1 MONTH)::DATE AS month, cents AS cents_before FROM active),
    debuts AS (SELECT user_id, min(month) AS first_month FROM active GROUP BY user_id)
    SELECT month,
           CASE WHEN month = first_month THEN 'new' WHEN cents IS NULL THEN 'lapsed'
                WHEN cents_before IS NULL THEN 'won_back' WHEN cents > cents_before THEN 'grew'
                WHEN cents < cents_before THEN 'shrank' ELSE 'steady' END AS movement,
           count(*) AS customers, coalesce(sum(cents), 0) / 100 AS revenue,
           (coalesce(sum(cents), 0) - coalesce(sum(cents_before), 0)) / 100 AS revenue_change
    FROM (SELECT * FROM active FULL JOIN earlier USING (user_id, month)) JOIN debuts USING (user_id)
    WHERE month < DATE '2024-01-01' GROUP BY ALL"""

REPEAT_CURVE = f"""
    WITH visits AS (
        SELECT user_id, started::DATE AS day, pickup_location AS location_id FROM {PARSED_RENTALS}
        WHERE user_id IS NOT NULL AND pickup_location IS NOT NULL AND started < DATE '2024-01-01'),
    debuts AS (
        SELECT * FROM visits QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY day, location_id) = 1),
    watched AS (
        SELECT state, unnest(generate_series(1, (DATE '2023-12-31' - day) // 7)) AS week,
               (SELECT min(v.day) FROM visits v WHERE v.user_id = d.user_id AND v.day > d.day) - day AS wait
        FROM debuts d LEFT JOIN {LOCATION_CITIES} USING (location_id)),
    weeks AS (
        SELECT state, week, count(*) AS waiting, count(*) FILTER (wait <= 7 * week) AS returned
        FROM watched WHERE wait IS NULL OR wait > 7 * (week - 1) GROUP BY state, week)
    SELECT *, 1 - product(1 - returned / waiting) OVER (PARTITION BY state ORDER BY week) AS share_returned
    FROM weeks WHERE returned > 0"""
