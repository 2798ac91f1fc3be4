from zlib import crc32

import pandas as pd
import pytest
from pyspark.sql import functions as F

from hireledger.llm.queries import document_toxicity
from hireledger.llm.text_cnn import CnnSettings, TextCnn
from hireledger.llm.toxicity import calibrate_thresholds, drop_toxic, score_toxicity
from tests.comparison import assert_same_rows, to_sorted_rows
from tests.llm.corpus import CorpusGenerator, table, with_conflicting_columns

LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def rude(spark):
    generator = CorpusGenerator(11)
    rows = [(1_000 + i, generator.rude_prose(30), "north", "a") for i in range(30)]
    return with_conflicting_columns(
        table(spark, [*rows, rows[0], (None, generator.rude_prose(30), None, None)])
    )


@pytest.fixture(scope="module")
def labels(spark):
    rows = [(doc_id, 0) for doc_id in [*range(40), 100, 103]] + [
        (doc_id, 1) for doc_id in range(1_000, 1_020)
    ]
    return with_conflicting_columns(
        table(
            spark, [*rows, (1_000, 0), (None, 1), (5, None), (77_777, 1)], LABEL_SCHEMA
        )
    )


def test_wide_filters_learn_word_order_that_unigram_filters_miss():
    generator = CorpusGenerator(12)

    def make_dataset(count):
        phrases = ["go away", "away go"] * (count // 2)
        return [
            f"{generator.prose(5)} {phrase} {generator.prose(5)}".encode()
            for phrase in phrases
        ], [1, 0] * (count // 2)

    train_data, (test_texts, test_labels) = make_dataset(400), make_dataset(200)
    models = (
        TextCnn(*train_data, CnnSettings(widths=widths, embedding_rate=1))
        for widths in [(1,), (1, 2, 3)]
    )
    narrow_accuracy, wide_accuracy = (
        ((model.probabilities(test_texts) >= 0.5) == test_labels).mean()
        for model in models
    )
    assert narrow_accuracy < 0.7 and wide_accuracy > 0.95


def test_detects_toxic_word_at_any_position_without_affecting_other_texts_in_batch():
    generator = CorpusGenerator(13)
    texts = [
        (generator.prose if i % 4 else generator.rude_prose)(30).encode()
        for i in range(200)
    ]
    model = TextCnn(texts, [int(i % 4 == 0) for i in range(200)])
    filler = b"el " * 8_190
    inputs = [filler + b"el " * shift + b"zlurp " + filler for shift in range(4)] + [
        filler * 20 + b"zlurp",
        b"el",
        b"",
    ]
    batch_scores = model.probabilities(inputs)
    assert (batch_scores >= 0.5).tolist() == [True] * 5 + [False] * 2
    assert batch_scores.tolist() == [model.probabilities([text])[0] for text in inputs]


def test_handles_edge_case_documents_and_labels(
    odd, odd_rows, rude, labels, as_if_huge
):
    scored_rows = to_sorted_rows(score_toxicity(odd.union(rude), labels))
    assert all(0 <= score <= 1 for _, score, _, _ in scored_rows)
    expected = [(doc_id, False) for doc_id, *_ in odd_rows] + [
        (row.doc_id, True) for row in rude.collect()
    ]
    assert_same_rows([(doc_id, toxic) for doc_id, _, _, toxic in scored_rows], expected)
    assert (
        len({score for doc_id, score, _, _ in scored_rows if doc_id in (100, 101, 102)})
        == 1
    )


@pytest.mark.parametrize("few_labelled", [False, True])
def test_filtering_preserves_clean_rows_without_a_shuffle(
    spark, odd, odd_rows, rude, labels, few_labelled, capsys
):
    unlabelled = [
        (2_000 + i, *odd_rows[i % 40][1:]) for i in range(300 if few_labelled else 0)
    ]
    clean_df = odd.union(with_conflicting_columns(table(spark, unlabelled)))
    filtered_df = drop_toxic(clean_df.union(rude), labels)
    filtered_df.explain()
    plan = capsys.readouterr().out
    assert (
        "hashpartitioning" not in plan and ("ArrowEvalPython" in plan) == few_labelled
    )
    assert_same_rows(filtered_df, to_sorted_rows(clean_df))


def test_calibrates_thresholds_per_language(spark):
    cases = {"timid": (0.105, 0.305), "jumpy": (0.705, 1.0), None: (0.0, 0.905)}
    rows = [
        (language, score, label)
        for language, scores in cases.items()
        for label, score in enumerate(scores)
    ] * 20
    scored_df = table(
        spark,
        [*rows, ("one stray label", 0.015, 1)],
        "language string, score double, label int",
    )
    thresholds = dict(calibrate_thresholds(scored_df).collect())
    assert thresholds == {
        "timid": 0.3,
        "jumpy": 0.71,
        None: 0.5,
        "one stray label": 0.5,
    }


def test_flags_nothing_without_toxic_labels_or_documents(odd, labels, no_documents):
    for label_subset in (labels.limit(0), labels.where("toxic = 0")):
        assert to_sorted_rows(
            score_toxicity(odd, label_subset).select("threshold", "toxic").distinct()
        ) == [(0.5, False)]
    assert (
        score_toxicity(no_documents, labels).collect()
        == drop_toxic(no_documents, labels).collect()
        == []
    )


def test_sample_held_out_labels_are_predicted_without_leakage(
    spark, sample_dir, tmp_path
):
    labels = pd.read_parquet(f"{sample_dir}/labels.parquet")
    held_out = labels.doc_id.map(lambda doc_id: crc32(str(doc_id).encode()) % 5 == 0)
    scored_df = document_toxicity(spark, sample_dir)
    predictions = (
        scored_df.where(F.col("held_out")).toPandas().merge(labels, on="doc_id")
    )
    assert (
        len(predictions) == held_out.sum()
        and (predictions.predicted == predictions.toxic).mean() >= 0.95
    )
    assert predictions.predicted[predictions.toxic == 1].mean() >= 0.6

    labels.assign(toxic=labels.toxic ^ held_out).to_parquet(tmp_path / "labels.parquet")
    pd.read_parquet(f"{sample_dir}/documents.parquet").assign(lang="x").to_parquet(
        tmp_path / "documents.parquet"
    )
    rescored_df = document_toxicity(spark, str(tmp_path)).select("doc_id", "score")
    assert_same_rows(rescored_df, to_sorted_rows(scored_df.select("doc_id", "score")))
