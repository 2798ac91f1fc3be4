"""Load the CSV feeds for a single pipeline run."""

from collections.abc import Mapping
from functools import partial
from threading import RLock

from pyspark.sql import DataFrame, SparkSession

from hireledger.operators.validation import nullify_unused_columns
from hireledger.session import run_concurrently
from hireledger.sources.csv_files import DEFAULT_DIALECT, CsvFeed, Dialect
from hireledger.sources.feeds import FEEDS, ValidationRule
from hireledger.storage.scratch import stage


class Landing:
    """Loader for CSV paths keyed by feed name. Each feed is parsed once and reused across jobs and tables.

    Header validation and parsing always use the same file listing. If parsing fails, the next attempt lists
    and validates the feed's files again.

    Pass a rule as `trim_for` to stage a smaller copy of its feed using `nullify_unused_columns`. That rule
    must be the feed's only consumer.
    """

    def __init__(
        self,
        spark: SparkSession,
        paths: Mapping[str, str],
        dialect: Dialect = DEFAULT_DIALECT,
        trim_for: ValidationRule | None = None,
    ):
        self._spark = spark
        self._paths = dict(paths)
        self._dialect = dialect
        self._trim_for = trim_for
        self._locks = {feed_name: RLock() for feed_name in paths}
        self._files: dict[str, CsvFeed] = {}
        self._rows: dict[tuple[str, bool], DataFrame] = {}

    @classmethod
    def under(
        cls, spark: SparkSession, raw_root: str, dialect: Dialect = DEFAULT_DIALECT
    ) -> "Landing":
        """Create a loader that reads each of the four feeds from `<raw_root>/<feed name>`."""
        return cls(
            spark,
            {feed.name: f"{raw_root.rstrip('/')}/{feed.name}" for feed in FEEDS},
            dialect,
        )

    def afresh(self, trim_for: ValidationRule | None = None) -> "Landing":
        """Return a new loader for the same paths, with no cached file listings or parsed data."""
        return Landing(self._spark, self._paths, self._dialect, trim_for)

    def load(self, *rules: ValidationRule) -> list[DataFrame]:
        """Return an unfiltered DataFrame for each rule's feed, validating all headers before reading any records."""
        run_concurrently(self._spark, *(partial(self._checked, rule) for rule in rules))
        return run_concurrently(
            self._spark, *(partial(self._parsed, rule) for rule in rules)
        )

    def _checked(self, rule: ValidationRule) -> CsvFeed:
        feed_name = rule.feed.name
        with self._locks[feed_name]:
            if feed_name not in self._files:
                self._files[feed_name] = CsvFeed.open(
                    self._spark, rule.feed, self._paths[feed_name], self._dialect
                )
            self._files[feed_name].require(rule.required)
            return self._files[feed_name]

    def _parsed(self, rule: ValidationRule) -> DataFrame:
        feed_name = rule.feed.name
        nullify_unused = rule == self._trim_for
        with self._locks[feed_name]:
            csv_feed = self._checked(rule)
            if (feed_name, nullify_unused) not in self._rows:
                try:
                    self._rows[feed_name, nullify_unused] = stage(
                        (
                            nullify_unused_columns(csv_feed.read(), rule)
                            if nullify_unused
                            else csv_feed.read()
                        ),
                        "zstd",
                    )
                except Exception:
                    del self._files[feed_name]
                    raise
            return self._rows[feed_name, nullify_unused]
