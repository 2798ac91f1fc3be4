"""Read CSV feeds by header name, and write CSV files that round-trip without changes."""

import csv
import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from hireledger.operators.rows import create_literal_df, union_all
from hireledger.operators.validation import require_columns
from hireledger.session import clone_session
from hireledger.sources.feeds import TEXT, Feed

_ONE_TASK_PER_FILE = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
}
_FAST_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
_GLOB_METACHARACTER = re.compile(r"[\\*?\[\]{}]")

MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class Dialect:
    """CSV format options. Quotes inside a quoted field are escaped with `escape`, which doubles them by default.

    `multiline` allows line breaks inside quoted fields, but makes files non-splittable.
    """

    separator: str = ","
    escape: str = '"'
    multiline: bool = False

    @property
    def options(self) -> dict[str, str | bool]:
        return {
            "header": True,
            "sep": self.separator,
            "escape": self.escape,
            "multiLine": self.multiline,
        }

    def names(self, header_line: str) -> tuple[str, ...]:
        escape = None if self.escape == '"' else self.escape
        return tuple(
            next(csv.reader([header_line], delimiter=self.separator, escapechar=escape))
        )


DEFAULT_DIALECT = Dialect()
MULTILINE_DIALECT = Dialect(multiline=True)


@dataclass(frozen=True)
class CsvFeed:
    """A snapshot of a feed's CSV file listing and headers, taken before any records are read.

    `headers` maps each header to its files. Only these files are read, so late-arriving files are left for
    the next run. The read fails if a file was modified after `newest`, the latest modification time seen.
    """

    spark: SparkSession
    feed: Feed
    path: str
    dialect: Dialect
    headers: dict[tuple[str, ...], list[str]]
    newest: int | None

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        feed: Feed,
        path: str,
        dialect: Dialect = DEFAULT_DIALECT,
    ) -> "CsvFeed":
        """Recursively list the files at `path` and read their headers.

        Tasks report each distinct header once. If there are several, they also collect the paths of the files
        whose header differs from the most common one.
        """
        text_df = clone_session(spark, _ONE_TASK_PER_FILE).read.text(
            path, recursiveFileLookup=True
        )
        mtime = F.unix_micros("_metadata.file_modification_time").alias("modified")
        lines_df = text_df.select("_metadata.file_path", mtime, "value").filter(
            F.trim("value") != ""
        )
        common_header, distinct_headers, max_mtime = _aggregate_first_lines(
            lines_df, F.mode("value"), F.collect_set("value"), F.max("modified")
        )

        files_by_header = defaultdict(list)
        remaining_files = set(map(_normalize_uri, text_df.inputFiles()))
        if other_headers := sorted(set(distinct_headers) - {common_header}):
            path_aggs = (
                F.collect_set(F.when(F.col("value") == line, F.col("file_path")))
                for line in other_headers
            )
            for line, files in zip(
                other_headers, _aggregate_first_lines(lines_df, *path_aggs), strict=True
            ):
                files_by_header[dialect.names(line)] += sorted(
                    map(_normalize_uri, files)
                )
                remaining_files.difference_update(map(_normalize_uri, files))
        if common_header:
            files_by_header[dialect.names(common_header)] += sorted(remaining_files)
        return cls(spark, feed, path, dialect, dict(files_by_header), max_mtime)

    def require(self, columns: Iterable[str]) -> None:
        """Validate that a header exists and that every file's header contains all of `columns`."""
        for header, files in (self.headers or {(): [self.path]}).items():
            require_columns(header, columns, self.feed.name, files[0])

    def read(self) -> DataFrame:
        """Read the records with the declared schema, matching columns by header name.

        Column order may vary between files. Unknown columns and extra fields are ignored;
        missing columns, empty fields and malformed numbers are read as null.
        """
        if not self.headers:
            return create_literal_df(self.spark, [], self.feed.schema)
        return union_all(self._read_layout(header) for header in self.headers)

    def _read_layout(self, header: tuple[str, ...]) -> DataFrame:
        fields_by_index = {
            header.index(field.name): field
            for field in self.feed.schema
            if field.name in header
        }
        fields = [
            fields_by_index.get(i, StructField(f"_ignored_{i}", TEXT))
            for i in range(len(header))
        ]
        files = [
            _GLOB_METACHARACTER.sub(r"\\\g<0>", file) for file in self.headers[header]
        ]
        reader = self.spark.read.options(
            **self.dialect.options, recursiveFileLookup=True
        )
        error_message = F.concat(
            "_metadata.file_path", F.lit(" has changed since its header was checked")
        )
        is_unmodified = F.assert_true(
            F.unix_micros("_metadata.file_modification_time") <= self.newest,
            error_message,
        ).isNull()
        missing_columns = {
            f.name: F.lit(None).cast(f.dataType)
            for f in self.feed.schema
            if f.name not in header
        }
        return (
            reader.csv(files, StructType(fields))
            .filter(is_unmodified)
            .withColumns(missing_columns)
            .select(self.feed.columns)
        )


def _aggregate_first_lines(lines_df: DataFrame, *aggregates: Column) -> list:
    """Aggregate the first line of each file, using one task per file and skipping the remaining lines."""
    observation = Observation()
    metrics = (aggregate.alias(str(i)) for i, aggregate in enumerate(aggregates))
    # The local limit stops each task after one row. All of those rows are observed before the global limit applies.
    lines_df.observe(observation, *metrics).limit(1).count()
    return [observation.get[str(i)] for i in range(len(aggregates))]


def _normalize_uri(uri: str) -> str:
    return unquote(uri.replace(":///", ":/", 1))


def write_csv(rows: DataFrame, folder: str, gzipped: bool = False) -> None:
    """Write CSV to a new `folder`, preserving quotes, commas, line breaks, surrounding whitespace and microseconds.

    `gzipped` files are smaller but, like files read in multiline mode, are not splittable.
    """
    rows.write.options(
        **DEFAULT_DIALECT.options,
        **MICROSECOND_TIMESTAMP_OPTIONS,
        **(_FAST_GZIP_OPTIONS if gzipped else {}),
    ).csv(
        folder,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        # An unquoted null in a one-column table would be an empty line, which readers skip.
        quoteAll=len(rows.columns) == 1,
    )


def read_written_csv(
    spark: SparkSession, folder: str | list[str], schema: StructType
) -> DataFrame:
    """Recursively read `write_csv` output from `folder`. Empty strings are read as null."""
    reader = spark.read.options(
        **MULTILINE_DIALECT.options, **MICROSECOND_TIMESTAMP_OPTIONS
    )
    return reader.csv(folder, schema, lineSep="\n", recursiveFileLookup=True)
