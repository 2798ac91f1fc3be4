"""Profiling and anomaly reports for data quality issues that null checks do not catch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from hireledger.functions.values import (
    has,
    is_floating_point,
    is_text,
    null_to_zero,
    sum_or_zero,
)
from hireledger.operators.rows import (
    create_literal_df,
    union_all,
    count_row_occurrences,
)
from hireledger.plans.rentals import duration_seconds, with_epoch_times
from hireledger.sources.feeds import BOOLEAN, INT, TEXT, build_schema


def count_rental_anomalies(rentals: DataFrame) -> DataFrame:
    """Return a single row of anomaly counts.

    Covers duplicates, conflicting IDs, unparseable timestamps, non-positive durations and non-positive or NaN amounts.
    """
    amount = F.col("total_amount")
    anomaly_conditions = {
        "unreadable_times": (has("rental_start_time") & ~has("start"))
        | (has("rental_end_time") & ~has("end")),
        "negative_durations": duration_seconds() < 0,
        "zero_durations": duration_seconds() == 0,
        "negative_amounts": amount < 0,
        "zero_amounts": amount == 0,
        "nan_amounts": F.isnan(amount),
    }
    anomaly_counts = with_epoch_times(rentals).agg(
        F.count("*").alias("row_count"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in anomaly_conditions.items()
        ),
    )
    uniqueness_counts = count_row_occurrences(
        rentals.distinct().select("rental_id"), "versions"
    ).agg(
        sum_or_zero("versions").alias("distinct_rows"),
        F.count_if(has("rental_id") & (F.col("versions") > 1)).alias("conflicting_ids"),
    )
    return union_all([anomaly_counts, uniqueness_counts]).agg(
        F.sum("row_count").alias("row_count"),
        (F.sum("row_count") - F.sum("distinct_rows")).alias("repeated_rows"),
        *(F.sum(name).alias(name) for name in ("conflicting_ids", *anomaly_conditions)),
    )


def _typed_value_struct(position: int, field: StructField) -> Column:
    """Pack a column's position and value into a struct, losslessly as a string, double or long. NaN becomes null."""
    value = F.col(field.name)
    typed_values = {"text": F.lit(None), "fraction": F.lit(None), "whole": F.lit(None)}
    if is_text(field):
        typed_values["text"] = value
    elif is_floating_point(field):
        typed_values["fraction"] = F.when(~F.isnan(value), value)
    else:
        typed_values["whole"] = value
    return F.struct(
        F.lit(position).alias("position"),
        typed_values["text"].cast("string").alias("text"),
        typed_values["fraction"].cast("double").alias("fraction"),
        typed_values["whole"].cast("long").alias("whole"),
    )


def profile_columns(table_name: str, df: DataFrame) -> DataFrame:
    """Compute missing and exact distinct counts for each string or numeric column.

    String columns also get a count of space-padded values and a maximum length.
    All columns are profiled with one scan and one shuffle of their distinct values.
    """
    indexed_fields = list(enumerate(df.schema))
    text, occurrences = F.col("text"), F.col("copies")
    has_value = has("text") | has("fraction") | has("whole")
    column_stats = (
        count_row_occurrences(
            df.select(
                F.inline(
                    F.array(*(_typed_value_struct(*field) for field in indexed_fields))
                )
            )
        )
        .groupBy("position")
        .agg(
            F.sum(occurrences).alias("row_count"),
            F.sum(F.when(~has_value, occurrences)).alias("missing_count"),
            F.count_if(has_value).alias("distinct_count"),
            F.sum(F.when(text.startswith(" ") | text.endswith(" "), occurrences)).alias(
                "padded_count"
            ),
            F.max(F.length(text)).alias("max_length"),
        )
    )
    column_metadata = create_literal_df(
        df.sparkSession,
        [(position, field.name, is_text(field)) for position, field in indexed_fields],
        build_schema(position=INT, column_name=TEXT, is_text=BOOLEAN),
    )
    return column_metadata.join(column_stats, "position", "left").select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        *(
            null_to_zero(name).alias(name)
            for name in ("row_count", "missing_count", "distinct_count")
        ),
        F.when(F.col("is_text"), null_to_zero("padded_count")).alias("padded_count"),
        "max_length",
    )
