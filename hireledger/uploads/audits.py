"""Data quality checks on uploaded files before they are loaded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireledger.functions.csv_text import DECIMAL, INTEGER, lines
from hireledger.operators.skew import skewed_join
from hireledger.sources.feeds import FEEDS, RULES
from hireledger.storage.scratch import stage
from hireledger.uploads.records import missing_header_columns, split_lines, with_header


def validate_headers(files: DataFrame) -> DataFrame:
    """For every file and each job that reads its feed: the required columns that its header lacks."""
    header_checks = (
        F.struct(
            F.lit(rule.job).alias("job"),
            F.lit(rule.feed.name).alias("job_feed"),
            missing_header_columns(rule.required).alias("missing_columns"),
        )
        for rule in RULES
    )
    results = with_header(files).select(
        "file_path", "feed", F.inline(F.array(*header_checks))
    )
    return results.filter(F.col("feed") == F.col("job_feed")).select(
        "file_path",
        "job",
        "feed",
        F.col("missing_columns").isNull().alias("accepted"),
        "missing_columns",
    )


def find_malformed_records(files: DataFrame) -> DataFrame:
    """Find records whose field count differs from the header's, which a permissive load would pad or truncate."""
    records = split_lines(
        with_header(files), "feed", F.size("header").alias("expected_fields")
    )
    return records.filter(F.size("fields") != F.col("expected_fields")).select(
        "file_path",
        F.col("record_number").cast("long"),
        "feed",
        "expected_fields",
        F.size("fields").alias("found_fields"),
        "record_text",
    )


def detect_schema_drift(files: DataFrame) -> DataFrame:
    """Profile each feed's columns: file count, first and last seen times, and non-empty and numeric value counts.

    Files whose header lacks the feed's key column are excluded, since their first line may not be a header.
    """
    key_column_by_feed = F.create_map(
        *(F.lit(text) for feed in FEEDS for text in (feed.name, feed.key))
    )
    files_with_key = with_header(files).filter(
        F.array_contains("header", F.try_element_at(key_column_by_feed, "feed"))
    )
    layout = F.transform(
        F.array_distinct(F.array_remove("header", "")),
        lambda name: F.struct(
            name.alias("column_name"),
            F.array_position("header", name).alias("position"),
        ),
    )
    cells = split_lines(
        files_with_key, "feed", "uploaded_at", layout.alias("layout")
    ).select("*", F.inline("layout"))
    is_header = F.col("record_number") == 0
    value = F.when(~is_header, F.get("fields", F.col("position").cast("int") - 1))
    return cells.groupBy("feed", "column_name").agg(
        F.count_if(is_header).alias("file_count"),
        F.min("uploaded_at").alias("first_seen"),
        F.max("uploaded_at").alias("last_seen"),
        F.count_if(value != "").alias("filled_values"),
        F.count_if(value.rlike(INTEGER)).alias("integer_values"),
        F.count_if(value.rlike(DECIMAL)).alias("decimal_values"),
    )


def find_duplicate_uploads(files: DataFrame) -> DataFrame:
    """Find files identical to an earlier upload to the same feed, whose records a load would double-count.

    The original is the earliest upload, with ties broken by lowest path. Files without records are excluded.
    File contents are never shuffled, only their SHA-256 digests.
    """
    file_digests = stage(
        files.select(
            "file_path",
            "feed",
            "uploaded_at",
            (F.size(lines("content")) - 1).cast("long").alias("records"),
            F.concat("feed", F.sha2("content", 256)).alias("digest"),
        )
    ).filter(F.col("records") > 0)
    originals = (
        file_digests.groupBy("digest")
        .agg(
            F.min(F.struct("uploaded_at", "file_path")).file_path.alias(
                "original_path"
            ),
            F.count("*").alias("n"),
        )
        .filter(F.col("n") > 1)
    )
    duplicates = skewed_join(file_digests, originals, "digest").filter(
        F.col("file_path") != F.col("original_path")
    )
    return duplicates.select(
        "file_path", "feed", "uploaded_at", "records", "original_path"
    )
