import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from hireledger.llm.queries import simhash_duplicates
from hireledger.llm.simhash_dedup import (
    drop_simhash_duplicates,
    find_near_duplicate_links,
    shingle_simhash,
    cluster_by_simhash,
)
from tests import brute_force
from tests.comparison import assert_same_rows, to_sorted_rows
from tests.llm.corpus import CorpusGenerator, table


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, 1)) if words]
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        2**bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(2**bit)) > len(hashes)
    )


def cluster_fingerprints(fingerprints, max_distance):
    distinct = np.array(sorted(set(fingerprints)), np.uint64)
    pair_indices = np.argwhere(
        np.bitwise_count(distinct[:, None] ^ distinct) <= max_distance
    )
    return brute_force.components(set(fingerprints), distinct[pair_indices].tolist())


def expected_groups(rows):
    simhashes = [fingerprint(text) for _, text, *_ in rows]
    clusters = cluster_fingerprints(simhashes, 2)
    min_doc_ids = {}
    for (doc_id, *_), simhash in sorted(
        zip(rows, simhashes, strict=True),
        key=lambda pair: (pair[0][0] is None, pair[0][0]),
    ):
        min_doc_ids.setdefault(clusters[simhash], doc_id)
    return [
        (doc_id, simhash, min_doc_ids[clusters[simhash]])
        for (doc_id, *_), simhash in zip(rows, simhashes, strict=True)
    ]


@pytest.mark.parametrize(
    ("max_distance", "cell_rows"),
    [(0, 2**18), (2, 2**18), (2, 300), (3, 2**18), (12, 900)],
)
def test_pivots_preserve_connected_components_for_chains_and_dense_cluster(
    spark, max_distance, cell_rows
):
    rng = random.Random(max_distance)
    simhashes = {0, 3, 2**64 - 1}
    for _ in range(400):
        simhash = rng.getrandbits(64)
        for _ in range(4):
            simhashes.add(
                simhash := simhash
                ^ sum(2**bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            )
    simhashes |= {
        simhash ^ sum(2**bit for bit in rng.sample(range(0, 64, 2), 4))
        for _ in range(900)
    }
    signed = np.array(list(simhashes), np.uint64).view(np.int64).tolist()
    links = find_near_duplicate_links(
        table(spark, zip(signed), "node long"), len(simhashes), max_distance, cell_rows
    ).collect()
    assert brute_force.components(
        simhashes, [(a % 2**64, b % 2**64) for a, b in links]
    ) == cluster_fingerprints(simhashes, max_distance)


def test_edge_case_documents_match_brute_force(odd, odd_rows, as_if_huge):
    actual = [
        (doc_id, simhash % 2**64, cluster_id)
        for doc_id, simhash, cluster_id in to_sorted_rows(cluster_by_simhash(odd))
    ]
    assert_same_rows(actual, expected_groups(odd_rows))


def test_deduplication_keeps_one_row_per_cluster(odd, odd_rows):
    deduplicated_df = drop_simhash_duplicates(odd)
    assert deduplicated_df.columns == odd.columns
    expected = {
        (doc_id, simhash)
        for doc_id, simhash, cluster_id in expected_groups(odd_rows)
        if doc_id == cluster_id
    }
    assert_same_rows(
        [(row.doc_id, fingerprint(row.text)) for row in deduplicated_df.collect()],
        list(expected),
    )


def test_simhash_uses_spark_xxhash64_and_does_not_truncate_long_text(spark):
    long_text = CorpusGenerator(8).prose(150_000)
    texts = table(spark, [("One\tTWO  três",), (long_text,)], "text string")
    short_row, long_row = texts.select(
        shingle_simhash("text"), F.xxhash64(F.lit("one two três"))
    ).collect()
    assert short_row[0] == short_row[1] and long_row[0] % 2**64 == fingerprint(
        long_text
    )


def test_empty_input_returns_no_rows(no_documents):
    assert (
        cluster_by_simhash(no_documents).collect()
        == drop_simhash_duplicates(no_documents).collect()
        == []
    )


def test_sample_matches_brute_force(spark, sample_dir):
    rows = list(
        pd.read_parquet(f"{sample_dir}/documents.parquet").itertuples(index=False)
    )
    expected = [
        (doc_id, f"{simhash:016x}", cluster_id)
        for doc_id, simhash, cluster_id in expected_groups(rows)
    ]
    assert_same_rows(simhash_duplicates(spark, sample_dir), expected)
