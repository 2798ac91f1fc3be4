"""Schemas and partition columns of the published tables."""

from dataclasses import dataclass

from pyspark.sql.types import StructType

from hireledger.sources.feeds import (
    BIGINT,
    DATE,
    DOUBLE,
    FLOAT,
    INT,
    TEXT,
    build_schema,
)


@dataclass(frozen=True)
class PublishedTable:
    """A table's job output schema (`schema`) and partition columns (`partitions`, with the run date first).

    `revenue` is the column that sums to the total revenue covered by the table.
    """

    name: str
    schema: StructType
    partitions: StructType
    revenue: str

    @property
    def date_column(self) -> str:
        return self.partitions.names[0]

    @property
    def file_schema(self) -> StructType:
        """The data file schema, excluding partition columns, which are encoded in folder names."""
        return build_schema(
            *(field for field in self.schema if field.name not in self.partitions.names)
        )

    @property
    def stored_schema(self) -> StructType:
        return build_schema(*self.file_schema, *self.partitions)


_USER_SPENDING_SCHEMA = build_schema(
    user_id=TEXT,
    first_name=TEXT,
    last_name=TEXT,
    email=TEXT,
    is_active=INT,
    creation_date=TEXT,
    total_rental_transactions=BIGINT,
    total_spending=DOUBLE,
    average_transaction_value=DOUBLE,
    execution_date=TEXT,
)
_DATE_PARTITION_SCHEMA = build_schema(date=DATE)

USER_SUMMARY = PublishedTable(
    "user_transaction_summary",
    _USER_SPENDING_SCHEMA,
    _DATE_PARTITION_SCHEMA,
    "total_spending",
)
TOP_USERS = PublishedTable(
    "top_users_by_spending",
    _USER_SPENDING_SCHEMA,
    _DATE_PARTITION_SCHEMA,
    "total_spending",
)
OVERALL_STATISTICS = PublishedTable(
    "overall_transaction_statistics",
    build_schema(
        overall_total_revenue=DOUBLE,
        overall_avg_transaction_value=DOUBLE,
        overall_total_transactions=BIGINT,
        overall_total_unique_users=BIGINT,
        overall_total_unique_vehicles_rented=BIGINT,
        execution_date=TEXT,
    ),
    _DATE_PARTITION_SCHEMA,
    "overall_total_revenue",
)
LOCATION_PERFORMANCE = PublishedTable(
    "location_performance",
    build_schema(
        pickup_state=TEXT,
        pickup_city=TEXT,
        execution_date=TEXT,
        location_id=BIGINT,
        location_name=TEXT,
        total_revenue_at_location=DOUBLE,
        total_transactions_at_location=BIGINT,
        avg_transaction_amount_at_location=DOUBLE,
        max_transaction_amount_at_location=FLOAT,
        min_transaction_amount_at_location=FLOAT,
        unique_vehicles_rented_at_location=BIGINT,
        avg_rental_duration_hours_at_location=DOUBLE,
    ),
    build_schema(execution_date=TEXT, pickup_state=TEXT, pickup_city=TEXT),
    "total_revenue_at_location",
)
VEHICLE_TYPE_PERFORMANCE = PublishedTable(
    "vehicle_type_performance",
    build_schema(
        vehicle_type=TEXT,
        execution_date=TEXT,
        total_revenue_by_vehicle_type=DOUBLE,
        total_transactions_by_vehicle_type=BIGINT,
        avg_rental_duration_hours_by_vehicle_type=DOUBLE,
        avg_transaction_amount_by_vehicle_type=DOUBLE,
    ),
    build_schema(execution_date=TEXT, vehicle_type=TEXT),
    "total_revenue_by_vehicle_type",
)
MONTHLY_TOTALS = PublishedTable(
    "monthly_rental_totals",
    build_schema(
        month=DATE,
        total_revenue=DOUBLE,
        avg_transaction_value=DOUBLE,
        rentals=BIGINT,
        unique_users=BIGINT,
        unique_vehicles=BIGINT,
    ),
    _DATE_PARTITION_SCHEMA,
    "total_revenue",
)

USER_TABLES = (USER_SUMMARY, OVERALL_STATISTICS, TOP_USERS)
FLEET_TABLES = (LOCATION_PERFORMANCE, VEHICLE_TYPE_PERFORMANCE)
TABLES = USER_TABLES + FLEET_TABLES
