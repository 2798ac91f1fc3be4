"""Schemas for the four source feeds and each job's validation rules.

The source systems enforce no constraints: any value may be null, ids and rows may be duplicated, and
foreign keys may be orphaned.
"""

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
FLOAT = FloatType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


def build_schema(*fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from `fields`, followed by a nullable column for each keyword argument."""
    return StructType(
        [
            *fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


@dataclass(frozen=True)
class Feed:
    """A source dataset's name, key column and declared schema."""

    name: str
    key: str
    schema: StructType

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


RENTALS = Feed(
    "rental_transactions",
    "rental_id",
    build_schema(
        rental_id=TEXT,
        user_id=TEXT,
        vehicle_id=TEXT,
        rental_start_time=TEXT,
        rental_end_time=TEXT,
        pickup_location=BIGINT,
        dropoff_location=BIGINT,
        total_amount=FLOAT,
    ),
)
USERS = Feed(
    "users",
    "user_id",
    build_schema(
        user_id=TEXT,
        first_name=TEXT,
        last_name=TEXT,
        email=TEXT,
        phone_number=TEXT,
        driver_license_number=TEXT,
        driver_license_expiry=TEXT,
        creation_date=TEXT,
        is_active=INT,
    ),
)
VEHICLES = Feed(
    "vehicles",
    "vehicle_id",
    build_schema(
        active=INT,
        vehicle_license_number=TEXT,
        registration_name=TEXT,
        license_type=TEXT,
        expiration_date=TEXT,
        permit_license_number=TEXT,
        certification_date=TEXT,
        vehicle_year=INT,
        base_telephone_number=TEXT,
        base_address=TEXT,
        vehicle_id=TEXT,
        last_update_timestamp=TEXT,
        brand=TEXT,
        vehicle_type=TEXT,
    ),
)
LOCATIONS = Feed(
    "locations",
    "location_id",
    build_schema(
        location_id=BIGINT,
        location_name=TEXT,
        address=TEXT,
        city=TEXT,
        state=TEXT,
        zip_code=INT,
        latitude=FLOAT,
        longitude=FLOAT,
    ),
)
FEEDS = (RENTALS, USERS, VEHICLES, LOCATIONS)

# Incremental rental records received after the bulk export: new and late-arriving rentals, corrections and resends.
DELIVERIES = Feed(
    "rental_deliveries",
    "delivery_id",
    build_schema(
        *build_schema(delivery_id=BIGINT, received_at=TIMESTAMP), *RENTALS.schema
    ),
)
# CSV files uploaded to the landing folders, one row per file with its full content.
UPLOADS = Feed(
    "feed_files",
    "file_path",
    build_schema(file_path=TEXT, feed=TEXT, uploaded_at=TIMESTAMP, content=TEXT),
)

USER_JOB = "user"
FLEET_JOB = "vehicle"


@dataclass(frozen=True)
class ValidationRule:
    """A job's validation requirements for a feed.

    A row is valid if all `filled` columns are populated. The header must contain both the `filled` and
    `named` columns, but values in the `named` columns are optional.
    """

    job: str
    feed: Feed
    filled: tuple[str, ...]
    named: tuple[str, ...] = ()

    @property
    def required(self) -> tuple[str, ...]:
        return self.filled + self.named


USERS_RULE = ValidationRule(
    USER_JOB,
    USERS,
    ("user_id", "first_name", "last_name", "email", "creation_date"),
    named=("is_active",),
)
USER_RENTALS_RULE = ValidationRule(
    USER_JOB, RENTALS, ("rental_id", "user_id", "vehicle_id", "total_amount")
)
VEHICLES_RULE = ValidationRule(FLEET_JOB, VEHICLES, ("vehicle_id", "vehicle_type"))
LOCATIONS_RULE = ValidationRule(
    FLEET_JOB, LOCATIONS, ("location_id", "location_name", "city", "state")
)
FLEET_RENTALS_RULE = ValidationRule(
    FLEET_JOB, RENTALS, tuple(name for name in RENTALS.columns if name != "user_id")
)
RULES = (
    USERS_RULE,
    USER_RENTALS_RULE,
    VEHICLES_RULE,
    LOCATIONS_RULE,
    FLEET_RENTALS_RULE,
)
