from math import inf, nan

import numpy as np
import pandas as pd
import pytest

from hireledger.llm import embedding_dedup
from hireledger.llm.embedding_dedup import ForestConfig, cluster_embeddings
from hireledger.llm.queries import embedding_duplicates
from hireledger.llm.tiles import tiled
from tests import brute_force
from tests.comparison import assert_same_rows
from tests.llm.corpus import table, with_conflicting_columns

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"


def units(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def make_similar_vectors(vectors, cosine, rng):
    noise = rng.standard_normal(vectors.shape)
    noise = units(noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors)
    return cosine * vectors + np.sqrt(1 - cosine**2) * noise


def brute_force_dedup(vectors, labels):
    adjacency = (units(vectors) @ units(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    components = brute_force.components(
        set(range(len(vectors))), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, int(adjacency[vec_id].sum()) - 1, root, vec_id == root)
        for vec_id, root in components.items()
    ]


def make_embeddings_df(spark, vectors, labels):
    return table(
        spark,
        zip(range(len(vectors)), vectors.tolist(), labels.tolist(), strict=True),
        EMBEDDING_SCHEMA,
    )


@pytest.mark.parametrize(
    "forest",
    [ForestConfig(), ForestConfig(leaf_rows=24, chunk_rows=200)],
    ids=["default", "small tasks"],
)
def test_matches_brute_force_on_chains_duplicates_and_skewed_cluster(spark, forest):
    rng = np.random.default_rng(1)
    chains = [units(rng.standard_normal((60, 32)))]
    for _ in range(5):
        chains.append(
            make_similar_vectors(chains[-1], rng.uniform(0.975, 0.99, (60, 1)), rng)
        )
    cluster = make_similar_vectors(np.repeat(chains[0][:1], 1_200, axis=0), 0.99, rng)
    vectors = np.vstack(
        [*chains, cluster, np.repeat(cluster[:2], 40, axis=0), 7 * cluster[:5]]
    )
    labels = (rng.random(len(vectors)) < 0.2).astype(int)
    clusters_df = cluster_embeddings(
        make_embeddings_df(spark, vectors, labels), 0.98, forest, within="label"
    )
    assert_same_rows(clusters_df, brute_force_dedup(vectors, labels))


@pytest.mark.parametrize(
    ("trees", "spill", "low", "high"),
    [(8, 0.5, 0.999, 1), (1, 0.5, 0.8, 0.97), (1, 0, 0.4, 0.7)],
)
def test_recall_at_threshold_improves_with_spill_and_more_trees(
    spark, trees, spill, low, high
):
    rng = np.random.default_rng(2)
    originals = units(rng.standard_normal((1_000, 48)))
    vectors = np.vstack(
        [
            originals,
            make_similar_vectors(originals, 0.9801, rng),
            -originals,
            make_similar_vectors(-originals, 0.9799, rng),
        ]
    )
    labels = np.zeros(len(vectors), int)
    actual = cluster_embeddings(
        make_embeddings_df(spark, vectors, labels),
        forest=ForestConfig(trees, spill, leaf_rows=24),
    ).toPandas()
    assert (
        sum(n_links for _, n_links, _, _ in brute_force_dedup(vectors, labels)) == 2_000
    )
    assert (
        low <= actual.n_links.sum() / 2_000 <= high
        and not actual[actual.vec_id >= 2_000].n_links.any()
    )


def test_each_pass_shuffles_vectors_about_once_regardless_of_leaf_replication(
    spark, monkeypatch
):
    def tiled_spy(entries_df, *args):
        shuffle_counts.append(entries_df.count())
        return tiled(entries_df, *args)

    shuffle_counts, rng = [], np.random.default_rng(3)
    monkeypatch.setattr(embedding_dedup, "tiled", tiled_spy)
    originals = units(rng.standard_normal((150, 32)))
    vectors = np.vstack([originals, make_similar_vectors(originals, 0.99, rng)])
    labels = np.zeros(300, int)
    clusters_df = cluster_embeddings(
        make_embeddings_df(spark, vectors, labels),
        forest=ForestConfig(12, leaf_rows=32, chunk_rows=32),
    )
    assert_same_rows(clusters_df, brute_force_dedup(vectors, labels))
    assert sum(shuffle_counts) > 16 * len(vectors) and max(shuffle_counts) < 2 * len(
        vectors
    )


def test_handles_edge_case_vectors(spark, as_if_huge):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [nan, 1.0],
        [1.0, inf],
        [-inf, 1.0],
    ] * 2
    rows = [(20 + i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    rows += [
        (10, [1.0, 2.0], None),
        (11, [1.0, 2.0], None),
        (12, [1.0, 2.0], 2),
        (13, [1.0, 2.0, 0.0], 1),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows] + [
        (None, 0, None, False)
    ]
    duplicates = [
        (3, [1.0, 2.0]),
        (3, [1.0, 2.0]),
        (None, [2.0, 4.0]),
        (5, [1e300, 2e300]),
        (4, [1e-300, 2e-300]),
    ]
    rows += [
        (None, None, None),
        *((vec_id, vector, 1) for vec_id, vector in duplicates),
    ]
    expected += [(vec_id, 4, 3, vec_id == 3) for vec_id, _ in duplicates]
    assert_same_rows(
        cluster_embeddings(
            with_conflicting_columns(table(spark, rows, EMBEDDING_SCHEMA)),
            within="label",
        ),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert cluster_embeddings(table(spark, [], EMBEDDING_SCHEMA)).collect() == []


def test_matches_brute_force_on_sample_data(spark, sample_dir):
    sample = pd.read_parquet(f"{sample_dir}/embeddings.parquet").sort_values("vec_id")
    expected = brute_force_dedup(
        np.stack(sample.embedding).astype(float), sample.label.to_numpy()
    )
    assert_same_rows(embedding_duplicates(spark, sample_dir), expected)
