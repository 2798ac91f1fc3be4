from itertools import pairwise, product
from zlib import crc32

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hireledger.llm.crf import Posterior
from hireledger.llm.language_id import fit_language_model, filter_by_language
from hireledger.llm.queries import document_languages
from tests.comparison import assert_same_rows, to_sorted_rows
from tests.llm.corpus import CorpusGenerator, table


def has_letter(text):
    return any(map(str.isalpha, text or ""))


@pytest.fixture(scope="module")
def model(odd):
    return fit_language_model(odd)


@pytest.mark.parametrize("stretch", [1, 2, 3, 256])
def test_forward_backward_matches_brute_force_enumeration(stretch):
    rng = np.random.default_rng(0)
    lengths = np.array([2, 4, 1, 3])
    emissions = rng.normal(0, 2, (10, 3))
    transitions = rng.normal(0, 1, (3, 3))
    marginals = np.zeros_like(emissions)
    transition_counts = np.zeros_like(transitions)
    for indexes in np.split(np.arange(10), np.cumsum(lengths)[:-1]):
        paths = np.array(list(product(range(3), repeat=len(indexes))))
        weights = np.exp(
            emissions[indexes, paths].sum(axis=1)
            + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        for path, probability in zip(paths, weights / weights.sum(), strict=True):
            marginals[indexes, path] += probability
            for transition in pairwise(path):
                transition_counts[transition] += probability
    posterior = Posterior(emissions, lengths, transitions, stretch)
    assert posterior.marginals() == pytest.approx(marginals)
    assert posterior.expected_transitions() == pytest.approx(transition_counts)


def test_code_switched_text_is_split_at_language_boundaries(spark, model):
    # "el" occurs in both synthetic Latin-script languages, so it can only be disambiguated by context.
    segments = {
        "north": "Skvärd el töng hjrd",
        "east": "жило ващену",
        "south": "Camiño el peza luca",
    }
    text = "𝟙 " + ", ".join(segments.values()) + "."
    text_row, null_row = (
        table(spark, [(text,), (None,)], "text string")
        .select(model.spans("text"))
        .collect()
    )
    assert {
        span.lang: text[span.start : span.end] for span in text_row[0]
    } == segments and len(text_row[0]) == 3
    assert null_row[0] == []


def test_context_propagates_across_chunks_with_strong_self_transitions():
    lengths = np.array([0, 700, 0, 33, 16, 0])
    transitions = 9 * np.eye(3)
    emissions = np.random.default_rng(1).normal(0, 0.05, (lengths.sum(), 3))
    emissions[[0, 732], [1, 2]] = 20
    unchunked, chunked = (
        Posterior(emissions, lengths, transitions, size).marginals()
        for size in (1_000, 16)
    )
    assert chunked == pytest.approx(unchunked, rel=1e-9) and chunked[[100, 700]].argmax(
        axis=1
    ).tolist() == [1, 2]


def test_ambiguous_word_is_resolved_by_context_at_any_position(spark, model):
    context_words = {"north": "skvärd ", "south": "camiño "}
    rows = [
        (lang, word * repeats + "el")
        for lang, word in context_words.items()
        for repeats in (255, 256, 512, 1_024)
    ]
    actual_df = table(spark, rows, "lang string, text string").select(
        "lang", model.spans("text").lang
    )
    assert all(languages == [lang] for lang, languages in actual_df.collect())


def test_prediction_uses_full_text_of_long_document(spark, model):
    generator = CorpusGenerator(10)
    text = generator.prose(40_000, "north") + " " + generator.prose(60_000, "south")
    (prediction,) = (
        table(spark, [(text,)], "text string").select(model.predict("text")).first()
    )
    assert prediction.lang == "south" and prediction.score == pytest.approx(
        0.6, abs=0.01
    )


def test_language_is_undetermined_only_for_texts_without_letters(spark, odd, model):
    df = odd.select("text").union(table(spark, [("\u0301",)], "text string"))
    predictions = set(
        to_sorted_rows(
            df.select("text", model.predict("text").alias("both")).select(
                "text", "both.*"
            )
        )
    )
    assert len(predictions) == len({text for text, _, _ in predictions})
    for text, lang, score in predictions:
        assert (
            (lang in model.languages and 0 < score <= 1)
            if has_letter(text)
            else (lang, score) == ("und", 0)
        )


def test_language_filter_preserves_matching_rows_and_all_columns(odd, model):
    assert_same_rows(
        filter_by_language(odd, model),
        [row for row in to_sorted_rows(odd) if has_letter(row[1])],
    )
    regular_df = odd.where(F.col("doc_id").between(2, 39))
    assert_same_rows(
        filter_by_language(regular_df, model, ["east"]),
        to_sorted_rows(regular_df.where("lang = 'east'")),
    )


def test_unsupported_script_is_filtered_out_even_if_quoted_in_training_data(spark):
    generator = CorpusGenerator(15)
    unsupported_texts = ["καλημέρα σας", "مرحبا بكم", "안녕하세요", "𠮷田"]
    doc_with_quote = (900, generator.prose(5_000) + " σας", "north", "a")
    model = fit_language_model(table(spark, [*generator.documents(40), doc_with_quote]))
    texts_df = table(
        spark,
        [(text,) for text in [*unsupported_texts, "Skvärd töng hjrd καλημέρα"]],
        "text string",
    )
    predictions = [
        tuple(row[0]) for row in texts_df.select(model.predict("text")).collect()
    ]
    assert predictions == [("east", 0)] * len(unsupported_texts) + [
        ("north", pytest.approx(0.75, abs=0.01))
    ]
    spans_df = filter_by_language(texts_df, model).select(F.inline(model.spans("text")))
    assert to_sorted_rows(spans_df) == [(0, 16, "north"), (17, 25, "und")]


def test_handles_unlabelled_or_empty_training_data(odd, no_documents):
    model = fit_language_model(odd.withColumn("lang", F.lit(None)))
    assert odd.select(
        model.predict("text"), model.spans("text")
    ).distinct().collect() == [(("und", 0), [])]
    assert filter_by_language(odd, model).count() == sum(
        has_letter(row.text) for row in odd.collect()
    )
    assert (
        filter_by_language(no_documents, fit_language_model(no_documents)).collect()
        == []
    )


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    ground_truth = pd.read_parquet(f"{sample_dir}/documents.parquet")
    predictions = (
        document_languages(spark, sample_dir)
        .toPandas()
        .merge(ground_truth, on="doc_id")
    )
    assert (
        len(predictions) == len(ground_truth) and predictions.score.between(0, 1).all()
    )
    assert (
        predictions.held_out
        == predictions.doc_id.map(lambda doc_id: crc32(str(doc_id).encode()) % 3 == 1)
    ).all()
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() >= 0.98
