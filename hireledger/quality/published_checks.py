"""Validate published tables by reading them through the catalog, as downstream consumers do."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hireledger.errors import EmptyOutputError, SchemaMismatchError
from hireledger.operators.rows import create_literal_df, union_all
from hireledger.session import run_concurrently
from hireledger.sources.feeds import BOOLEAN, TEXT, build_schema
from hireledger.storage.catalog import describe_table, read_registered_table, table_name
from hireledger.storage.published import LOCATION_PERFORMANCE, TABLES, PublishedTable
from hireledger.storage.warehouse import Warehouse

_SCHEMA_REPORT_SCHEMA = build_schema(
    table_name=TEXT, column_name=TEXT, data_type=TEXT, is_partition=BOOLEAN, ok=BOOLEAN
)


def build_table_overview(
    warehouse: Warehouse, run_date: str, tables: Sequence[PublishedTable] = TABLES
) -> DataFrame:
    """Return each table's row count and total revenue for a run date."""
    return union_all(
        read_registered_table(warehouse, table, run_date).agg(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.sum(table.revenue).alias("revenue"),
        )
        for table in tables
    )


def build_content_report(
    warehouse: Warehouse, run_date: str, tables: Sequence[PublishedTable] = TABLES
) -> DataFrame:
    """Report whether each table has rows for a run date."""
    overview = build_table_overview(warehouse, run_date, tables)
    return overview.select(
        "table_name", "row_count", (F.col("row_count") > 0).alias("is_non_empty")
    )


def count_rows_per_run_date(
    warehouse: Warehouse, tables: Sequence[PublishedTable] = TABLES
) -> DataFrame:
    """Count rows per table and run date, omitting dates for which a table has no rows."""
    combined = union_all(
        read_registered_table(warehouse, table).select(
            "execution_date", F.lit(table.name).alias("table_name")
        )
        for table in tables
    )
    return combined.groupBy("execution_date", "table_name").agg(
        F.count("*").alias("row_count")
    )


def build_catalog_inventory(
    warehouse: Warehouse, tables: Sequence[PublishedTable] = TABLES
) -> DataFrame:
    """Return each table's row count and number of non-empty partitions across all run dates."""
    return union_all(
        warehouse.spark.sql(
            f"""SELECT '{table.name}' AS table_name, count(*) AS row_count,
                       count(DISTINCT struct({", ".join(table.partitions.names)})) AS partition_count
                FROM {table_name(warehouse, table)}"""
        )
        for table in tables
    )


def summarize_location_partitions(warehouse: Warehouse) -> DataFrame:
    """Return row and transaction counts for each location table partition registered in the catalog."""
    partitions = read_registered_table(warehouse, LOCATION_PERFORMANCE).groupBy(
        *LOCATION_PERFORMANCE.partitions.names
    )
    return partitions.agg(
        F.count("*").alias("row_count"),
        F.sum("total_transactions_at_location").alias("transactions"),
    )


class _ColumnCheckResult(NamedTuple):
    table_name: str
    column_name: str
    data_type: str | None
    is_partition: bool | None
    ok: bool


def _check_columns(
    warehouse: Warehouse, tables: Sequence[PublishedTable]
) -> Iterator[_ColumnCheckResult]:
    def get_column_specs(
        schema: StructType, partition_columns: Sequence[str]
    ) -> dict[str, tuple[str, bool]]:
        return {
            field.name: (field.dataType.simpleString(), field.name in partition_columns)
            for field in schema
        }

    for table in tables:
        expected = get_column_specs(table.stored_schema, table.partitions.names)
        actual = get_column_specs(
            read_registered_table(warehouse, table).schema,
            describe_table(warehouse, table).get("partition_columns", []),
        )
        for name in expected | actual:
            data_type, is_partition = actual.get(name, (None, None))
            yield _ColumnCheckResult(
                table.name,
                name,
                data_type,
                is_partition,
                actual.get(name) == expected.get(name),
            )


def build_schema_report(
    warehouse: Warehouse, tables: Sequence[PublishedTable] = TABLES
) -> DataFrame:
    """Report whether each expected or actual catalog column matches its declared data type and partitioning."""
    return create_literal_df(
        warehouse.spark, _check_columns(warehouse, tables), _SCHEMA_REPORT_SCHEMA
    )


def check_schemas(
    warehouse: Warehouse, tables: Sequence[PublishedTable] = TABLES
) -> DataFrame:
    """Return the schema report, or raise `SchemaMismatchError` if a column is missing, unexpected or mismatched."""
    results = list(_check_columns(warehouse, tables))
    mismatched_columns = [
        f"{result.table_name}.{result.column_name}"
        for result in results
        if not result.ok
    ]
    if mismatched_columns:
        raise SchemaMismatchError(
            f"missing, extra or mistyped columns: {', '.join(mismatched_columns)}"
        )
    return create_literal_df(warehouse.spark, results, _SCHEMA_REPORT_SCHEMA)


def check_published(
    warehouse: Warehouse, run_date: str, allow_empty: bool = False
) -> None:
    """Raise unless all five tables are queryable, match their schemas and have rows for the run date.

    Set `allow_empty` to accept tables with no rows for the run date.
    """
    check_schemas(warehouse)
    first_rows = run_concurrently(
        warehouse.spark,
        *(read_registered_table(warehouse, table, run_date).first for table in TABLES),
    )
    empty_tables = [
        table.name for table, row in zip(TABLES, first_rows, strict=True) if row is None
    ]
    if empty_tables and not allow_empty:
        raise EmptyOutputError(f"no rows for {run_date} in {', '.join(empty_tables)}")
