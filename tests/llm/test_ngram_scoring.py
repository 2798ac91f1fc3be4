from collections import Counter
from math import log10

import duckdb
import pytest
import regex
from pyspark.sql import functions as F

from hireledger.llm.ngram_scoring import BatchConfig, compute_backoff_scores
from hireledger.llm.queries import document_perplexity
from hireledger.llm.sql import TRIGRAM_BACKOFF_SCORES
from tests.comparison import assert_same_rows
from tests.llm.corpus import table


def compute_reference_scores(rows, order, is_counted=lambda row: True):
    tokenized = [
        tuple(regex.findall(r"[\pL\pM\pN]+", (text or "").lower()))
        for _, text, *_ in rows
    ]

    def count_ngrams(words):
        counts = Counter(
            words[i : i + n]
            for n in range(1, order + 1)
            for i in range(len(words) - n + 1)
        )
        return counts + Counter({(): len(words)})

    def score(ngram, doc_counts):
        if not ngram:
            return 1 / (corpus_counts[()] - doc_counts[()] + 1)
        count = corpus_counts[ngram] - doc_counts[ngram]
        return (
            count / (corpus_counts[ngram[:-1]] - doc_counts[ngram[:-1]])
            if count
            else 0.4 * score(ngram[1:], doc_counts)
        )

    counts_per_doc = [
        count_ngrams(words * is_counted(row))
        for row, words in zip(rows, tokenized, strict=True)
    ]
    corpus_counts = Counter()
    for doc_counts in counts_per_doc:
        corpus_counts.update(doc_counts)
    for row, words, doc_counts in zip(rows, tokenized, counts_per_doc, strict=True):
        log_score = sum(
            (
                log10(score(words[max(i - order, 0) : i], doc_counts))
                for i in range(1, len(words) + 1)
            ),
            0.0,
        )
        oov_count = sum(corpus_counts[word,] == doc_counts[word,] for word in words)
        yield row[0], len(words), oov_count, log_score, (
            10 ** (-log_score / len(words)) if words else None
        )


@pytest.mark.parametrize(
    ("order", "batching"),
    [(3, BatchConfig(200, 150, passes=3)), (1, BatchConfig(passes=1))],
    ids=str,
)
def test_edge_case_documents_match_recursive_reference(odd, odd_rows, order, batching):
    assert_same_rows(
        compute_backoff_scores(odd, order, batching=batching),
        list(compute_reference_scores(odd_rows, order)),
    )


@pytest.mark.parametrize("fan_in", [2, 5])
def test_scores_are_independent_of_aggregation_fan_in(odd, odd_rows, fan_in):
    scores = compute_backoff_scores(
        odd,
        counted=F.col("source") != "b",
        batching=BatchConfig(200, passes=1, fan_in=fan_in),
    )
    assert_same_rows(
        scores,
        list(
            compute_reference_scores(odd_rows, 3, lambda row: row[3] not in ("b", None))
        ),
    )


@pytest.mark.parametrize(
    "sizes", [{"passes": 0}, {"block_words": 0}, {"fan_in": 1}], ids=str
)
def test_rejects_invalid_batch_config(sizes):
    with pytest.raises(ValueError):
        BatchConfig(**sizes)


def test_scores_documents_against_corpus_subset(odd, odd_rows):
    scores = compute_backoff_scores(
        odd, 4, counted=F.col("source") == "a", batching=BatchConfig(500, passes=2)
    )
    assert_same_rows(
        scores, list(compute_reference_scores(odd_rows, 4, lambda row: row[3] == "a"))
    )


@pytest.mark.parametrize("texts", [[], [None, "?"], ["alone"], ["a b", "a b"]], ids=str)
def test_handles_corpora_too_small_for_ngram_order(spark, texts):
    rows = [(doc_id, text, None, None) for doc_id, text in enumerate(texts)]
    scores = compute_backoff_scores(table(spark, rows), batching=BatchConfig(passes=1))
    assert_same_rows(scores, list(compute_reference_scores(rows, 3)))


def test_sample_matches_sql_reference(spark, sample_dir):
    expected = duckdb.read_parquet(f"{sample_dir}/documents.parquet").query(
        "documents", TRIGRAM_BACKOFF_SCORES
    )
    assert_same_rows(document_perplexity(spark, sample_dir), expected.fetchall())
