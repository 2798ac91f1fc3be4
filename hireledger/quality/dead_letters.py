"""Quarantine rejected rows and summarize rejection reasons."""

from collections.abc import Collection, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from hireledger.errors import TooManyRejectsError
from hireledger.operators.rows import count_row_occurrences
from hireledger.operators.validation import (
    replace_empty_with_null,
    is_valid_row,
    missing_columns,
    rejected,
)
from hireledger.session import run_concurrently
from hireledger.sources.feeds import RULES, Feed, ValidationRule
from hireledger.storage.scratch import scratch_scope, stage
from hireledger.storage.warehouse import Warehouse, dead_letter_folder_name


def quarantine_rejects(
    warehouse: Warehouse,
    run_date: str,
    inputs: Sequence[tuple[ValidationRule, DataFrame]],
    distinct: bool = True,
    counted: Sequence[ValidationRule] = (),
    also_on: Collection[str] = (),
) -> list["Intake"]:
    """Write each rule's rejected rows to the dead-letter folder for its job, feed and run date.

    The same scan covers the extra run dates in `also_on` and collects the `Intake` returned for each `counted` rule.
    """
    observations = {rule: Observation() for rule in counted}

    def write_rejects(rule: ValidationRule, df: DataFrame) -> None:
        rejects = rejected(df, rule, distinct, observations.get(rule))
        with scratch_scope():
            if also_on:
                rejects = stage(rejects)
            for target_date in (run_date, *also_on):
                warehouse.quarantine(
                    rule.job, rule.feed, dead_letter_folder_name(target_date), rejects
                )

    run_concurrently(
        warehouse.spark, *(partial(write_rejects, rule, df) for rule, df in inputs)
    )
    return [Intake.of(rule, observation) for rule, observation in observations.items()]


class Intake(NamedTuple):
    """Counts of feed rows `read` and `rejected` by a validation rule, including duplicates."""

    rule: ValidationRule
    read: int
    rejected: int

    @classmethod
    def of(cls, rule: ValidationRule, observation: Observation) -> "Intake":
        return cls(rule, **observation.get)

    def require_few_rejects(self, max_reject_rate: float) -> None:
        if (reject_rate := self.rejected / max(self.read, 1)) > max_reject_rate:
            job, feed = self.rule.job, self.rule.feed.name
            raise TooManyRejectsError(
                f"job '{job}' rejects {reject_rate:.1%} of {feed}, over {max_reject_rate:.1%}"
            )


def summarize_rejections(feed: Feed, df: DataFrame) -> DataFrame:
    """Count total and distinct rows by missing required columns, for each job that reads the feed.

    Valid rows are reported under 'none', so each job's counts sum to the table totals. Rows are
    deduplicated once and then evaluated against every rule.
    """
    rule_results = (
        F.struct(
            F.lit(rule.job).alias("job"),
            F.lit(feed.name).alias("dataset"),
            F.coalesce(missing_columns(rule), F.lit("none")).alias("missing_columns"),
        )
        for rule in RULES
        if rule.feed is feed
    )
    return (
        count_row_occurrences(replace_empty_with_null(df))
        .select(F.inline(F.array(*rule_results)), "copies")
        .groupBy("job", "dataset", "missing_columns")
        .agg(F.sum("copies").alias("row_count"), F.count("*").alias("distinct_rows"))
    )
