"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hireledger.functions.times import to_epoch_seconds


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame of literal rows that is embedded in the query plan and needs no Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, based on file or cache statistics. Does not trigger a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_input_bytes(rows: DataFrame) -> int:
    """Return the total size of the DataFrame's source tables. Does not trigger a job."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Spark inlines a regular column's expression into every filter that references it, but cannot inline
    through a generator. Filter on other columns first so that those predicates are pushed down to the scan.
    """
    for name, expr in columns.items():
        rows = rows.withColumn(name, F.explode(F.array(expr)))
    return rows


def with_epoch_seconds(rows: DataFrame, **columns: str) -> DataFrame:
    """Add a column of epoch seconds for each `name=source_column`; unparseable timestamps become null."""
    return with_columns_evaluated_once(
        rows, **{name: to_epoch_seconds(source) for name, source in columns.items()}
    )


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first `n` rows per key, with a 1-based row number in `rank_column`.

    Spark applies the limit in every task before the shuffle, so even a hot key shuffles at most `n` rows
    per task.
    """
    ranked = rows.withColumn(
        rank_column, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.where(F.col(rank_column) <= n)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Return the first row per key according to `order`."""
    return top_n_per_key(rows, keys, order, 1, "_rank").drop("_rank")


def asc_nulls_last_order(*columns: str) -> list[Column]:
    return [F.asc_nulls_last(column) for column in columns]


def desc_nulls_last_order(*columns: str) -> list[Column]:
    return [F.desc_nulls_last(column) for column in columns]


def deduplicate_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Keep the greatest row per non-null key, comparing columns in order with nulls lowest and NaN highest.

    Unlike `dropDuplicates`, this is deterministic.
    """
    non_key_columns = [column for column in rows.columns if column != key]
    return first_per_key(
        rows.where(F.col(key).isNotNull()),
        [key],
        desc_nulls_last_order(*non_key_columns),
    )


def count_row_occurrences(rows: DataFrame, count_column: str = "copies") -> DataFrame:
    """Return each distinct row with its number of occurrences."""
    return rows.groupBy(*rows.columns).agg(F.count("*").alias(count_column))
