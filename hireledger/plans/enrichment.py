"""Row-level joins of rentals to their users, vehicles and locations.

These are the detail rows underlying the published metrics. The metric queries aggregate before joining,
so they never materialize these rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireledger.functions.values import empty_to_null
from hireledger.operators.skew import skewed_join
from hireledger.operators.validation import accepted
from hireledger.plans.rentals import with_timestamps_and_duration
from hireledger.sources.feeds import FLEET_RENTALS_RULE, USER_RENTALS_RULE, USERS_RULE

USER_DETAIL_COLUMNS = (
    "user_id",
    "first_name",
    "last_name",
    "email",
    "is_active",
    "creation_date",
)
LOCATION_DETAIL_COLUMNS = ("location_name", "city", "state")
LOCATION_ROLES = ("pickup", "dropoff")


def select_user_details(users: DataFrame) -> DataFrame:
    """Select the published columns from every valid user record."""
    return accepted(users, USERS_RULE).select(*USER_DETAIL_COLUMNS)


def select_vehicle_types(vehicles: DataFrame) -> DataFrame:
    """Select the id and type from every vehicle record; a missing type is null."""
    return vehicles.select(
        "vehicle_id", empty_to_null("vehicle_type").alias("vehicle_type")
    )


def prefix_location_columns(locations: DataFrame, role: str) -> DataFrame:
    """Select the location key and detail columns, prefixed with `role` (`pickup` or `dropoff`)."""
    details = (
        empty_to_null(column).alias(f"{role}_{column}")
        for column in LOCATION_DETAIL_COLUMNS
    )
    return locations.select(F.col("location_id").alias(f"{role}_location"), *details)


def join_users(rentals: DataFrame, users: DataFrame) -> DataFrame:
    """Inner join rentals that pass the user job's validation to every valid record of their user."""
    return skewed_join(
        accepted(rentals, USER_RENTALS_RULE), select_user_details(users), "user_id"
    )


def join_vehicles(rentals: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Inner join rentals that pass the fleet job's validation to every record of their vehicle."""
    return skewed_join(
        accepted(rentals, FLEET_RENTALS_RULE),
        select_vehicle_types(vehicles),
        "vehicle_id",
    )


def join_locations(rentals: DataFrame, locations: DataFrame) -> DataFrame:
    """Left join the name, city and state of the pickup and dropoff; they are null for unmatched locations."""
    joined = rentals
    for role in LOCATION_ROLES:
        joined = skewed_join(
            joined,
            prefix_location_columns(locations, role),
            f"{role}_location",
            "left",
            keys_from=rentals,
        )
    return joined


def enriched_rentals(
    rentals: DataFrame, vehicles: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return the fleet metrics' detail rows, with vehicle type, both locations, parsed timestamps and duration."""
    enriched = with_timestamps_and_duration(
        join_locations(join_vehicles(rentals, vehicles), locations)
    )
    return enriched.select(
        "rental_id",
        "user_id",
        "vehicle_id",
        "vehicle_type",
        "rental_start_time",
        "rental_end_time",
        "rental_duration_hours",
        *(
            f"{role}_{column}"
            for role in LOCATION_ROLES
            for column in ("location", *LOCATION_DETAIL_COLUMNS)
        ),
        "total_amount",
    )
