"""Parse uploaded CSV files into lines and typed records."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireledger.functions import csv_text
from hireledger.functions.values import concat_matching_names
from hireledger.operators.rows import with_columns_evaluated_once
from hireledger.session import LARGE_UPLOAD_BYTES, get_shuffle_partitions
from hireledger.sources.feeds import Feed


def with_header(files_df: DataFrame) -> DataFrame:
    """Add a `header` array column containing each file's column names."""
    return with_columns_evaluated_once(
        files_df, header=csv_text.parse_header("content")
    )


def missing_header_columns(required_columns: Iterable[str]) -> Column:
    """Return a comma-separated list of required columns missing from `header`, or null if none are missing."""
    return concat_matching_names(
        {name: ~F.array_contains("header", name) for name in required_columns}
    )


def check_headers(
    files_df: DataFrame, feed: Feed, required_columns: Iterable[str]
) -> DataFrame:
    """Validate the headers of one feed's files, adding `header`, `accepted` and `missing_columns`."""
    headers_df = with_header(files_df.filter(F.col("feed") == feed.name))
    missing_columns = missing_header_columns(required_columns)
    return headers_df.withColumns(
        {"accepted": missing_columns.isNull(), "missing_columns": missing_columns}
    )


def get_rejected_files(checked_df: DataFrame) -> DataFrame:
    """Return the files rejected by `check_headers`, along with their missing columns."""
    return checked_df.filter(~F.col("accepted")).select(
        "file_path", "uploaded_at", "missing_columns"
    )


def split_lines(files_df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return one row per non-empty line with `record_number` (0 for the header), `record_text` and raw `fields`.

    File contents are scanned once and repartitioned, since parsing costs far more than the shuffle.
    Large files are split into chunks to avoid partition skew.
    """
    spark = files_df.sparkSession
    num_chunks = F.ceil(F.octet_length("content") / LARGE_UPLOAD_BYTES.get(spark))
    df = with_columns_evaluated_once(
        files_df.select("file_path", *extra_cols, "content"),
        lines=csv_text.lines("content"),
    )
    df = df.filter(F.size("lines") > 0).withColumn(
        "step", F.ceil(F.size("lines") / num_chunks).cast("int")
    )
    chunks_df = (
        df.withColumn(
            "skipped", F.explode(F.sequence(F.lit(0), F.size("lines") - 1, "step"))
        )
        .withColumn("lines", F.slice("lines", F.col("skipped") + 1, "step"))
        .drop("content", "step")
        .repartition(get_shuffle_partitions(spark), "file_path", "skipped")
    )
    lines_df = chunks_df.select(
        "*", F.posexplode("lines").alias("record_number", "record_text")
    )
    lines_df = lines_df.withColumn(
        "record_number", F.col("skipped") + F.col("record_number")
    ).drop("lines", "skipped")
    return with_columns_evaluated_once(
        lines_df, fields=csv_text.split_raw_fields("record_text")
    )


def parse_records(checked_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse accepted files using the feed's schema, including file metadata and `record_number`.

    Fields are mapped by header name, using the first occurrence of a duplicate name. Unknown columns and
    extra fields are ignored. Missing columns, missing or empty fields and malformed numbers become null.
    """
    # `array_position` returns 0 for a missing column, giving index -1, for which `get` returns null.
    field_indexes = F.array(
        *(F.array_position("header", name).cast("int") - 1 for name in feed.columns)
    )
    lines_df = split_lines(
        checked_df.filter("accepted"), "uploaded_at", field_indexes.alias("indexes")
    )
    typed_columns = (
        csv_text.cast_field(F.get("fields", F.col("indexes")[i]), field).alias(
            field.name
        )
        for i, field in enumerate(feed.schema)
    )
    records_df = lines_df.filter(F.col("record_number") > 0)
    return records_df.select(
        "file_path", "uploaded_at", "record_number", *typed_columns
    )
