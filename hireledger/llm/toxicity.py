"""Toxicity scores from a convolutional text classifier, with a decision threshold for each language."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hireledger.llm.columns import content_hash, map_text_batches
from hireledger.llm.sampling import SampleLimits, draw_balanced_sample, to_text_metadata
from hireledger.llm.text_cnn import CnnSettings, TextCnn
from hireledger.operators.skew import fits_broadcast_threshold, skewed_join
from hireledger.storage.scratch import stage, stage_compactly

SAMPLE_SIZE = SampleLimits(per_label=3_000, total_bytes=8 * 2**20)
DEFAULT_THRESHOLD = 0.5

_SCORE_STEPS = 100
# A threshold moves all the way to 0 or 1 only if that avoids misclassifying this many labelled documents.
_THRESHOLD_SHRINKAGE_ERRORS = 4
# Rescoring this fraction of the texts costs about as much as staging all of them.
_MAX_RESCORED_SHARE = 0.25


def score_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    sample_limits: SampleLimits = SAMPLE_SIZE,
    settings: CnnSettings = CnnSettings(),
    doc_id: str = "doc_id",
    text: str = "text",
    language: str = "lang",
) -> DataFrame:
    """Return each document's `doc_id`, `score` from 0 to 1, per-language `threshold` and `toxic` flag.

    `labels` holds the id and `toxic` label (0 or 1) of a subset of the documents. The classifier is trained on
    a sample of those, bounded by `sample_limits`, and uses the full text as its only input. Thresholds are then
    calibrated on all labelled documents.

    Null texts are scored as empty. A null language is its own group, and languages without labels use the
    default threshold of 0.5. Labels with a null id or value are ignored, and conflicting labels resolve to toxic.
    With only one class, all texts get the same score; with no labels, that score is below 0.5. Duplicate
    rows are preserved, and empty input returns no rows. Other columns are ignored.
    """
    doc_labels = _prepare_labels(labels, doc_id)
    model = _fit(documents, doc_labels, sample_limits, settings, doc_id, text)
    scored = stage(
        documents.select(
            F.col(doc_id).alias("doc_id"), _language_key(language), _score(model, text)
        )
    )
    classified = _apply_thresholds(
        scored, calibrate_thresholds(skewed_join(scored, doc_labels, "doc_id"))
    )
    return classified.select("doc_id", "score", "threshold", "toxic")


def drop_toxic(
    documents: DataFrame,
    labels: DataFrame,
    sample_limits: SampleLimits = SAMPLE_SIZE,
    settings: CnnSettings = CnnSettings(),
    doc_id: str = "doc_id",
    text: str = "text",
    language: str = "lang",
) -> DataFrame:
    """Drop the documents that `score_toxicity` classifies as toxic and return the rest unchanged.

    If few documents are labelled, thresholds are calibrated in a separate pass over them, and the corpus is
    filtered without staging. Otherwise the rows are staged with their scores to avoid scoring any text twice.
    Both strategies return the same rows.
    """
    doc_labels = _prepare_labels(labels, doc_id)
    model = _fit(documents, doc_labels, sample_limits, settings, doc_id, text)
    keys = F.col(doc_id).alias("doc_id"), _language_key(language)
    rows = documents.select(F.struct("*").alias("row"), *keys, _score(model, text))
    if (
        fits_broadcast_threshold(doc_labels)
        and doc_labels.count() <= _MAX_RESCORED_SHARE * documents.count()
    ):
        labelled = documents.select(*keys, F.col(text).alias("text")).join(
            F.broadcast(doc_labels), "doc_id", "left_semi"
        )
        scored = stage(labelled.select("doc_id", "language", _score(model, "text")))
    else:
        rows = stage_compactly(rows)
        scored = rows.drop("row")
    return (
        _apply_thresholds(
            rows, calibrate_thresholds(skewed_join(scored, doc_labels, "doc_id"))
        )
        .filter("NOT toxic")
        .select("row.*")
    )


def calibrate_thresholds(scored: DataFrame) -> DataFrame:
    """Find the `threshold` per `language` that minimizes misclassifications of rows with a `score` and a `label`.

    Thresholds are multiples of 0.01 and shrink towards 0.5 when there is little data. Rows are aggregated
    into a histogram first, so the window only processes about a hundred bins per language.
    """
    score_bin = F.least(F.floor(F.col("score") * _SCORE_STEPS), F.lit(_SCORE_STEPS - 1))
    histogram = scored.groupBy("language", (score_bin + 1).alias("above")).agg(
        F.sum(2 * F.col("label") - 1).alias("cost")
    )
    all_bins = F.explode(F.sequence(F.lit(1), F.lit(_SCORE_STEPS - 1)))
    grid = (
        histogram.select("language").distinct().select("language", all_bins, F.lit(0))
    )

    # Raising the threshold past a toxic document adds a false negative; past a clean one, it removes a false positive.
    net_errors = F.sum("cost").over(Window.partitionBy("language").orderBy("above"))
    threshold = F.col("above") / _SCORE_STEPS
    loss = net_errors + 2 * _THRESHOLD_SHRINKAGE_ERRORS * F.abs(
        threshold - DEFAULT_THRESHOLD
    )
    candidates = histogram.union(grid).filter(F.col("above") < _SCORE_STEPS)
    candidates = candidates.select(
        "language",
        F.struct(loss.alias("loss"), threshold.alias("threshold")).alias("option"),
    )
    return candidates.groupBy("language").agg(
        F.min("option").threshold.alias("threshold")
    )


def _prepare_labels(labels: DataFrame, doc_id: str) -> DataFrame:
    doc_labels = labels.select(
        F.col(doc_id).alias("doc_id"),
        (F.col("toxic").cast("int") > 0).cast("int").alias("label"),
    )
    return stage(
        doc_labels.dropna().groupBy("doc_id").agg(F.max("label").alias("label"))
    )


def _fit(
    documents: DataFrame,
    doc_labels: DataFrame,
    sample_limits: SampleLimits,
    settings: CnnSettings,
    doc_id: str,
    text: str,
) -> TextCnn:
    texts = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return TextCnn(
        *draw_balanced_sample(
            skewed_join(to_text_metadata(texts), doc_labels, "doc_id"),
            texts,
            sample_limits,
        ),
        settings,
    )


def _apply_thresholds(scored: DataFrame, thresholds: DataFrame) -> DataFrame:
    joined = skewed_join(scored, stage(thresholds), "language", "left").fillna(
        {"threshold": DEFAULT_THRESHOLD}
    )
    return joined.withColumn("toxic", F.col("score") >= F.col("threshold"))


def _language_key(language: str) -> Column:
    return content_hash(language).alias("language")


def _score(model: TextCnn, text: str) -> Column:
    return map_text_batches(
        lambda texts: pa.array(model.probabilities(texts)), "double", text
    ).alias("score")
