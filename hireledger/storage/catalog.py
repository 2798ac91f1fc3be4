"""Sync the SQL catalog with the published folders, so that analysts can query tables by name."""

import json
from collections.abc import Iterable
from functools import partial
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from hireledger.errors import SchemaMismatchError
from hireledger.session import run_concurrently
from hireledger.storage.files import StoragePath, to_sql_literal
from hireledger.storage.published import MONTHLY_TOTALS, TABLES, PublishedTable
from hireledger.storage.warehouse import Warehouse


def identifier(name: str) -> str:
    """Quote a name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def _location(warehouse: Warehouse, name: str) -> str:
    return (
        f"LOCATION {StoragePath(warehouse.spark, warehouse.path(name)).sql_literal()}"
    )


def _format_column_ddl(columns: dict[str, str]) -> str:
    return ", ".join(
        f"{identifier(name)} {data_type}" for name, data_type in columns.items()
    )


def _get_column_types(
    fields: Iterable[StructField], without: Iterable[str] = ()
) -> dict[str, str]:
    return {
        field.name: field.dataType.simpleString()
        for field in fields
        if field.name not in without
    }


def table_name(warehouse: Warehouse, table: PublishedTable) -> str:
    """Return the quoted, database-qualified table name."""
    return f"{identifier(warehouse.database)}.{identifier(table.name)}"


def is_registered(warehouse: Warehouse, table: PublishedTable) -> bool:
    return warehouse.spark.catalog.tableExists(table_name(warehouse, table))


def read_registered_table(
    warehouse: Warehouse, table: PublishedTable, run_date: str | None = None
) -> DataFrame:
    """Read a table through the catalog, optionally filtered to one run date."""
    df = warehouse.spark.table(table_name(warehouse, table))
    return df if run_date is None else df.filter(F.col(table.date_column) == run_date)


def describe_table(warehouse: Warehouse, table: PublishedTable) -> dict:
    """Return a table's catalog metadata, including `location` and `partition_columns`."""
    (row,) = warehouse.spark.sql(
        f"DESCRIBE EXTENDED {table_name(warehouse, table)} AS JSON"
    ).collect()
    return json.loads(row.json_metadata)


def register(
    warehouse: Warehouse,
    table: PublishedTable,
    run_date: str | None = None,
    every_date: bool = False,
) -> None:
    """Create or update a table's definition from its files, and sync its partitions.

    The schema is read from the Parquet footers of `run_date`'s files, or of all files, so an unreadable file
    fails here rather than at query time. A run may add columns, which read as null on earlier dates, but may not
    drop columns or change their types. For an already registered table, only the run date's folders are listed
    unless `every_date` is set.
    """
    _create_database(warehouse)
    spark = warehouse.spark
    name = table_name(warehouse, table)
    file_columns = _read_parquet_columns(warehouse, table, run_date)
    if is_registered(warehouse, table):
        _evolve_table_schema(warehouse, table, file_columns)
        if run_date is not None and not every_date:
            _sync_run_date_partitions(warehouse, table, run_date)
            return
    else:
        columns_ddl = _format_column_ddl(
            (file_columns or _get_column_types(table.file_schema))
            | _get_column_types(table.partitions)
        )
        spark.sql(
            f"CREATE TABLE {name} ({columns_ddl}) USING parquet "
            f"PARTITIONED BY ({', '.join(table.partitions.names)}) {_location(warehouse, table.name)}"
        )
    spark.sql(f"MSCK REPAIR TABLE {name} SYNC PARTITIONS")


def register_all(
    warehouse: Warehouse,
    tables: Iterable[PublishedTable] = TABLES,
    run_date: str | None = None,
) -> None:
    _create_database(warehouse)
    run_concurrently(
        warehouse.spark,
        *(partial(register, warehouse, table, run_date) for table in tables),
    )


def register_existing_tables(warehouse: Warehouse) -> list[PublishedTable]:
    """Register every table in the output folder with all its run dates, and return the registered tables.

    Discovery relies only on the folders, so a new session can query earlier output without a metastore.
    Schemas come from the Parquet footers of each table's latest run date. No published files are modified.
    """
    latest_dates = {
        table: dates[-1]
        for table in (*TABLES, MONTHLY_TOTALS)
        if (dates := warehouse.run_dates(table))
    }
    _create_database(warehouse)
    run_concurrently(
        warehouse.spark,
        *(
            partial(register, warehouse, *pair, every_date=True)
            for pair in latest_dates.items()
        ),
    )
    return list(latest_dates)


def _create_database(warehouse: Warehouse) -> None:
    database = identifier(warehouse.database)
    warehouse.spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} {_location(warehouse, 'catalog')}"
    )


def _read_parquet_columns(
    warehouse: Warehouse, table: PublishedTable, run_date: str | None
) -> dict[str, str]:
    """Return the column types from the Parquet footers, or an empty dict if an empty result wrote no files."""
    folder = (
        warehouse.path(table.name)
        if run_date is None
        else warehouse.date_path(table, run_date)
    )
    reader = warehouse.spark.read.options(
        mergeSchema=True, recursiveFileLookup=True, ignoreCorruptFiles=False
    )
    try:
        return _get_column_types(reader.parquet(folder).schema)
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return {}
        raise


def _sync_run_date_partitions(
    warehouse: Warehouse, table: PublishedTable, run_date: str
) -> None:
    """Add and drop a run date's catalog partitions to match the folders that contain data files."""
    spark = warehouse.spark
    name = table_name(warehouse, table)
    depth = len(table.partitions)
    files = warehouse.published(table, run_date).inputFiles()
    file_partitions = {
        "/".join(unquote(file).split("/")[-depth - 1 : -1]) for file in files
    }
    date_spec = _format_partition_spec(f"{table.date_column}={run_date}")
    catalog_partitions = {
        folder
        for (folder,) in spark.sql(f"SHOW PARTITIONS {name} {date_spec}").collect()
    }
    if stale_partitions := catalog_partitions - file_partitions:
        spark.sql(
            f"ALTER TABLE {name} DROP {', '.join(map(_format_partition_spec, stale_partitions))}"
        )
    if new_partitions := file_partitions - catalog_partitions:
        spark.sql(
            f"ALTER TABLE {name} ADD {' '.join(map(_format_partition_spec, new_partitions))}"
        )
    spark.catalog.refreshTable(name)


def _format_partition_spec(folder: str) -> str:
    """Convert a partition path like `date=2024-01-01/city=N%2FY` to a SQL PARTITION clause."""
    pairs = (segment.split("=", 1) for segment in folder.split("/"))
    return f"PARTITION ({', '.join(f'{column} = {to_sql_literal(unquote(value))}' for column, value in pairs)})"


def _evolve_table_schema(
    warehouse: Warehouse, table: PublishedTable, file_columns: dict[str, str]
) -> None:
    spark = warehouse.spark
    name = table_name(warehouse, table)
    location = describe_table(warehouse, table)["location"]
    if (
        StoragePath(spark, location).qualified()
        != StoragePath(spark, warehouse.path(table.name)).qualified()
    ):
        raise ValueError(
            f"{name} already stands for {location}; choose another database for {warehouse.root}"
        )

    catalog_columns = _get_column_types(
        spark.table(name).schema, without=table.partitions.names
    )
    incompatible = [
        column
        for column, data_type in catalog_columns.items()
        if file_columns and file_columns.get(column) != data_type
    ]
    if incompatible:
        raise SchemaMismatchError(
            f"the new files of {table.name} lack or retype {', '.join(incompatible)}"
        )
    new_columns = {
        column: data_type
        for column, data_type in file_columns.items()
        if column not in catalog_columns
    }
    if new_columns:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({_format_column_ddl(new_columns)})")
