"""Draw size-limited training samples for classifiers."""

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireledger.llm.columns import utf8
from hireledger.operators.rows import create_literal_df
from hireledger.storage.scratch import stage


@dataclass(frozen=True)
class SampleLimits:
    """Training sample limits: texts per label, total texts, total bytes and number of labels (most frequent first)."""

    per_label: int
    texts: int = 20_000
    total_bytes: int = 8 * 2**20
    labels: int = 200


def to_text_metadata(texts: DataFrame) -> DataFrame:
    """Replace the `text` column with its `digest` and `size`, which are all that sampling needs."""
    text_bytes = utf8("text")
    return texts.withColumns(
        {"digest": F.xxhash64(text_bytes), "size": F.length(text_bytes)}
    ).drop("text")


def draw_balanced_sample(
    candidates: DataFrame, texts: DataFrame, limits: SampleLimits
) -> tuple[list[bytes], list]:
    """Return a class-balanced sample of full texts and their labels.

    `candidates` is the output of `to_text_metadata` with a `label` column, and `texts` holds the matching texts.
    Labels are interleaved so that rare ones are represented as well as possible. Duplicate texts count once,
    and texts that exceed the remaining byte budget are skipped. The sample depends only on the texts and labels,
    not on ids or partitioning.
    """
    valid_candidates = candidates.filter(
        F.col("label").isNotNull() & (F.col("size") > 0)
    )
    deduplicated = stage(valid_candidates.select("label", "digest", "size").distinct())
    label_counts = (
        deduplicated.groupBy("label")
        .count()
        .orderBy(F.desc("count"), "label")
        .limit(limits.labels)
    )
    # Digests are uniformly distributed, so a text's rank within its label can be estimated without sorting.
    with_counts = deduplicated.join(F.broadcast(label_counts), "label")
    ranked = with_counts.withColumn(
        "turn", (F.col("digest") / 2.0**64 + 0.5) * F.col("count")
    )

    sampled_rows = []
    sampled_counts = Counter()
    remaining_bytes = limits.total_bytes
    for row in (
        ranked.filter(F.col("turn") < 2 * limits.per_label)
        .orderBy("turn", "digest", "label")
        .take(limits.texts)
    ):
        if row.size <= remaining_bytes and sampled_counts[row.label] < limits.per_label:
            sampled_rows.append(row)
            sampled_counts[row.label] += 1
            remaining_bytes -= row.size

    digests = create_literal_df(
        texts.sparkSession,
        [(row.digest,) for row in sampled_rows],
        deduplicated.select("digest").schema,
    )
    matched_texts = texts.select(utf8("text").alias("text")).withColumn(
        "digest", F.xxhash64("text")
    )
    matched_texts = matched_texts.join(
        F.broadcast(digests), "digest", "left_semi"
    ).distinct()
    text_by_digest = {row.digest: bytes(row.text) for row in matched_texts.collect()}
    return [text_by_digest[row.digest] for row in sampled_rows], [
        row.label for row in sampled_rows
    ]
