"""Run predefined KPI queries and ad hoc SQL against the registered tables."""

from functools import partial
from itertools import count
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    CalendarIntervalType,
    DataType,
    MapType,
    NullType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from hireledger.sources.csv_files import (
    MICROSECOND_TIMESTAMP_OPTIONS,
    read_written_csv,
    write_csv,
)
from hireledger.storage.catalog import identifier, read_registered_table
from hireledger.storage.files import write_or_replace
from hireledger.storage.published import PublishedTable
from hireledger.storage.warehouse import Warehouse

PREVIEW_ROWS = 10

TOP_LOCATION = """
    SELECT location_name, pickup_city AS city, pickup_state AS state, total_revenue_at_location
    FROM location_performance
    WHERE execution_date = :run_date
    ORDER BY total_revenue_at_location DESC, location_id,
             location_name NULLS LAST, pickup_city NULLS LAST, pickup_state NULLS LAST
    LIMIT 1"""

TOP_VEHICLE_TYPE = """
    SELECT vehicle_type, total_transactions_by_vehicle_type
    FROM vehicle_type_performance
    WHERE execution_date = :run_date
    ORDER BY total_transactions_by_vehicle_type DESC, vehicle_type NULLS LAST
    LIMIT 1"""

TOP_SPENDERS = """
    SELECT first_name, last_name, email, total_spending
    FROM top_users_by_spending
    WHERE date = :run_date
    ORDER BY total_spending DESC, user_id, first_name, last_name, email, is_active NULLS LAST, creation_date
    LIMIT 10"""

KPIS = {
    "top-location": TOP_LOCATION,
    "top-vehicle-type": TOP_VEHICLE_TYPE,
    "top-spenders": TOP_SPENDERS,
}

_NESTED_TYPES = ArrayType | MapType | StructType | VariantType

_current_database_lock = Lock()


def execute_sql(warehouse: Warehouse, statement: str, **parameters: str) -> DataFrame:
    """Run SQL with the warehouse as the current database, binding `:name` placeholders to `parameters`."""
    catalog = warehouse.spark.catalog
    with _current_database_lock:
        previous_database = catalog.currentDatabase()
        catalog.setCurrentDatabase(warehouse.database)
        try:
            return warehouse.spark.sql(statement, parameters or None)
        finally:
            catalog.setCurrentDatabase(previous_database)


def save_result(result: DataFrame, output_dir: str) -> DataFrame:
    """Write the full result to `<output_dir>/result` as CSV with a header, then read it back and return it.

    Nested values are encoded as JSON and binary values as Base64. Duplicate column names get a numeric suffix,
    as in `execution_date_2`. Any previous result is moved to `superseded` once the write completes. Other
    contents of `output_dir` are preserved.
    """
    result = result.toDF(*_deduplicate_column_names(result.columns))
    columns = {
        field.name: (F.col(identifier(field.name)), field.dataType)
        for field in result.schema
    }
    encoded_df = result.select(
        *(_encode_csv_field(*column).alias(name) for name, column in columns.items())
    )
    result_path = write_or_replace(
        result.sparkSession, output_dir, "result", partial(write_csv, encoded_df)
    )
    saved_df = read_written_csv(result.sparkSession, result_path, encoded_df.schema)
    return saved_df.select(
        *(_decode_csv_field(*column).alias(name) for name, column in columns.items())
    )


def _deduplicate_column_names(names: list[str]) -> list[str]:
    original_names = {name.lower() for name in names}
    unique_names = {}
    for name in names:
        if name.lower() in unique_names:
            candidates = (f"{name}_{suffix}" for suffix in count(2))
            name = next(
                candidate
                for candidate in candidates
                if candidate.lower() not in original_names | unique_names.keys()
            )
        unique_names[name.lower()] = name
    return list(unique_names.values())


def _encode_csv_field(column: Column, data_type: DataType) -> Column:
    if isinstance(data_type, _NESTED_TYPES):
        return F.to_json(
            column.cast(_to_json_compatible_type(data_type)),
            MICROSECOND_TIMESTAMP_OPTIONS,
        )
    if isinstance(data_type, BinaryType):
        return F.base64(column)
    return (
        column.cast("string")
        if isinstance(data_type, NullType | CalendarIntervalType)
        else column
    )


def _decode_csv_field(column: Column, data_type: DataType) -> Column:
    if isinstance(data_type, _NESTED_TYPES):
        return F.from_json(
            column, _to_json_compatible_type(data_type), MICROSECOND_TIMESTAMP_OPTIONS
        ).cast(data_type.toNullable())
    return F.unbase64(column) if isinstance(data_type, BinaryType) else column


def _to_json_compatible_type(data_type: DataType) -> DataType:
    """Return the closest JSON-compatible type, recursively converting map keys to strings."""
    match data_type:
        case MapType():
            return MapType(StringType(), _to_json_compatible_type(data_type.valueType))
        case ArrayType():
            return ArrayType(_to_json_compatible_type(data_type.elementType))
        case StructType():
            return StructType(
                [
                    StructField(field.name, _to_json_compatible_type(field.dataType))
                    for field in data_type
                ]
            )
    return data_type


def export_query(
    warehouse: Warehouse, statement: str, output_dir: str, **parameters: str
) -> DataFrame:
    """Run a SQL statement against the warehouse's tables and save its result."""
    return save_result(execute_sql(warehouse, statement, **parameters), output_dir)


def save_preview(
    warehouse: Warehouse, table: PublishedTable, run_date: str
) -> DataFrame:
    """Save a few rows for a run date under `previews/<table>` to confirm that the table is queryable."""
    preview_df = read_registered_table(warehouse, table, run_date).limit(PREVIEW_ROWS)
    return save_result(preview_df, warehouse.path(f"previews/{table.name}"))
