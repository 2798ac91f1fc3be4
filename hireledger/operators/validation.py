"""Schema and row validation: determine which rows a job accepts and which go to its dead-letter output."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from hireledger.errors import MissingColumnsError
from hireledger.functions.values import (
    all_of,
    empty_to_null,
    is_populated,
    is_text,
    concat_matching_names,
    sum_or_zero,
)
from hireledger.operators.rows import count_row_occurrences
from hireledger.sources.feeds import ValidationRule


def require_columns(
    actual: Iterable[str],
    required: Iterable[str],
    dataset: str,
    file: str | None = None,
) -> None:
    """Raise `MissingColumnsError` listing any required columns that are absent. Names must match exactly."""
    missing = sorted(set(required) - set(actual))
    if missing:
        raise MissingColumnsError(dataset, missing, file)


def is_valid_row(rule: ValidationRule) -> Column:
    """Return a predicate, never null, that is true when every column in `rule.filled` is populated."""
    return all_of(is_populated(rule.feed.schema[name]) for name in rule.filled)


def missing_columns(rule: ValidationRule) -> Column:
    """Return a comma-separated list of a row's unpopulated `rule.filled` columns, or null if there are none."""
    return concat_matching_names(
        {name: ~is_populated(rule.feed.schema[name]) for name in rule.filled}
    )


def replace_empty_with_null(df: DataFrame, skip: Iterable[str] = ()) -> DataFrame:
    """Replace empty strings with null, matching how CSV feeds are read."""
    string_columns = [
        field.name for field in df.schema if is_text(field) and field.name not in skip
    ]
    return df.withColumns({name: empty_to_null(name) for name in string_columns})


def accepted(df: DataFrame, rule: ValidationRule) -> DataFrame:
    """Return the rows that pass validation, including duplicates."""
    return replace_empty_with_null(df.filter(is_valid_row(rule)), skip=rule.filled)


def rejected(
    df: DataFrame,
    rule: ValidationRule,
    distinct: bool = True,
    observation: Observation | None = None,
) -> DataFrame:
    """Return the rows that fail validation, deduplicated unless `distinct` is False.

    Once the result is written, `observation` holds the `read` and `rejected` row counts, including duplicates.
    """
    if observation is None:
        invalid_df = replace_empty_with_null(df.filter(~is_valid_row(rule)))
        return invalid_df.distinct() if distinct else invalid_df

    # Null out valid rows so that each task shuffles them as a single row with a count.
    is_invalid = F.col("_fails")
    copies = F.col("_copies")
    flagged = df.withColumn("_fails", ~is_valid_row(rule))
    masked = replace_empty_with_null(
        flagged.withColumns(
            {name: F.when(is_invalid, F.col(name)) for name in df.columns}
        )
    )
    counted = (
        count_row_occurrences(masked, "_copies")
        if distinct
        else masked.withColumn("_copies", F.lit(1))
    )
    # Observe after the shuffle; observing before it would double-count rows from retried tasks.
    metrics = sum_or_zero(copies).alias("read"), sum_or_zero(
        F.when(is_invalid, copies)
    ).alias("rejected")
    return counted.observe(observation, *metrics).filter(is_invalid).select(df.columns)


def nullify_unused_columns(df: DataFrame, rule: ValidationRule) -> DataFrame:
    """Null out the columns that the rule does not require in valid rows, leaving invalid rows unchanged."""
    unused_columns = [name for name in df.columns if name not in rule.required]
    return df.withColumns(
        {name: F.when(~is_valid_row(rule), F.col(name)) for name in unused_columns}
    )
