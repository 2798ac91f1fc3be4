"""Column helpers for missing values and monetary amounts."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField


def as_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def has(*columns: str) -> Column:
    """Return true where all the columns are non-null."""
    return all_of(F.col(column).isNotNull() for column in columns)


def is_text(field: StructField) -> bool:
    return isinstance(field.dataType, StringType)


def is_floating_point(field: StructField) -> bool:
    return isinstance(field.dataType, FloatType | DoubleType)


def is_populated(field: StructField) -> Column:
    """Return true unless the value is null, NaN or an empty string. Whitespace-only strings count as populated."""
    value = F.col(field.name)
    if is_text(field):
        return value.isNotNull() & (value != "")
    if is_floating_point(field):
        return value.isNotNull() & ~F.isnan(value)
    return value.isNotNull()


def empty_to_null(column: Column | str) -> Column:
    return F.nullif(column, F.lit(""))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the sorted, comma-separated names whose condition is true, or null if none match."""
    return empty_to_null(
        F.concat_ws(
            ",", *(F.when(conditions[name], name) for name in sorted(conditions))
        )
    )


def ascii_lower(column: Column | str) -> Column:
    """Lowercase ASCII letters only, regardless of locale."""
    return F.translate(
        column, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )


def normalize_text(column: Column | str) -> Column:
    """Trim spaces and lowercase ASCII letters so that user-entered text can be compared."""
    return ascii_lower(F.trim(column))


def is_finite(column: Column | str) -> Column:
    """Return true for numbers that are neither NaN nor infinite. Relies on Spark ordering NaN above infinity."""
    return F.abs(column) < float("inf")


def finite_or_null(column: Column | str) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    return F.when(is_finite(column), as_column(column).cast("double"))


def cents(amount: Column | str) -> Column:
    """Convert a 32-bit amount to whole cents, rounding half away from zero.

    The result is a double. Sums up to 2^53 are exact and order-independent, so totals can be
    compared for ties, and an extreme amount cannot overflow and fail the job.
    """
    scaled = as_column(amount).cast("double") * 100
    return F.when(
        F.abs(scaled) < 2.0**52, F.signum(scaled) * F.floor(F.abs(scaled) + 0.5)
    ).otherwise(scaled)


def null_to_zero(column: Column | str) -> Column:
    return F.coalesce(column, F.lit(0))


def sum_or_zero(column: Column | str) -> Column:
    return null_to_zero(F.sum(column))
