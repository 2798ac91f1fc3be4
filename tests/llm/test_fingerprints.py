import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from hireledger.llm.fingerprints import (
    HammingIndex,
    as_hex,
    hamming_similarity,
    term_simhash,
)
from hireledger.llm.words import Words
from tests.comparison import assert_same_rows, to_sorted_rows
from tests.llm.corpus import CorpusGenerator, table, with_conflicting_columns


def distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def test_simhash_weights_terms_by_length_and_frequency(spark):
    weights = {b"a": 1 * 3, b"cat": 3 * 2, b"dogs": 4 * 1, b"elephantine": 8 * 1}
    weight_by_hash = dict(
        zip(Words(list(weights)).hashes().tolist(), weights.values(), strict=True)
    )
    bit_scores = [
        sum(weight if h >> bit & 1 else -weight for h, weight in weight_by_hash.items())
        for bit in range(64)
    ]
    text = F.lit("A cat, a CAT; a cat. A dogs elephantine!")
    (actual,) = spark.range(1).select(as_hex(term_simhash(text))).first()
    assert (
        actual
        == f"{sum(2**bit for bit, score in enumerate(bit_scores) if score > 0):016x}"
    )


def test_similarity_decreases_with_fraction_of_words_replaced(spark):
    generator, rows = CorpusGenerator(9), []
    for _ in range(40):
        words, replacements = (
            [f"w{generator.getrandbits(20)}" for _ in range(200)] for _ in range(2)
        )
        rows += [
            (" ".join(words), " ".join(words[count:] + replacements[:count]), count)
            for count in (0, 2, 100, 200)
        ]
    similarity = hamming_similarity(term_simhash("text"), term_simhash("edited"))
    pairs_df = table(spark, rows, "text string, edited string, count int").select(
        "count", similarity.alias("alike")
    )
    means = dict(pairs_df.groupBy("count").avg("alike").collect())
    assert means == pytest.approx({0: 1, 2: 0.955, 100: 0.667, 200: 0.5}, abs=0.03)


def test_fingerprints_are_deterministic_for_edge_case_texts(odd):
    fingerprints = set(to_sorted_rows(odd.select("text", term_simhash("text"))))
    assert len(fingerprints) == len(dict(fingerprints))
    assert {text for text, fp in fingerprints if fp == 0} == {
        None,
        "",
        " \t\r\n\x0b\x0c",
    }


@pytest.mark.parametrize(
    "tables",
    [HammingIndex(), HammingIndex(0, 1), HammingIndex(4, 3, chunk_rows=20)],
    ids=str,
)
def test_hamming_index_finds_each_pair_within_radius_once(spark, tables):
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(30)]
    centres += centres[:1] * 30
    bit_flips = [
        (rng.choice(centres), rng.sample(range(64), rng.randint(0, 3)))
        for _ in range(400)
    ]
    fingerprints = [
        (centre ^ sum(2**bit for bit in bits)) - 2**63 for centre, bits in bit_flips
    ]
    fingerprints_df = with_conflicting_columns(
        table(spark, zip([*fingerprints, None]), "fingerprint long")
    )

    pairs = [
        (a, b, distance(a, b)) for a, b in combinations(sorted(set(fingerprints)), 2)
    ]
    assert_same_rows(
        tables.pairs(fingerprints_df),
        [pair for pair in pairs if pair[2] <= tables.radius],
    )
    counts = [
        (fp, sum(distance(fp, other) <= tables.radius for other in fingerprints) - 1)
        for fp in set(fingerprints)
    ]
    assert_same_rows(tables.neighbour_counts(fingerprints_df), counts)


def test_hamming_index_handles_empty_input_and_rejects_invalid_radius(no_documents):
    empty_df = no_documents.select(term_simhash("text").alias("fingerprint"))
    assert (
        HammingIndex().pairs(empty_df).collect()
        == HammingIndex().neighbour_counts(empty_df).collect()
        == []
    )
    with pytest.raises(ValueError):
        HammingIndex(radius=64)
