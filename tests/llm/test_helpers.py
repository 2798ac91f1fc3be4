"""Tests for shared operator utilities: word tokenization, tiling, disjoint sets and sampling."""

import pickle
import pickletools
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from pyspark.sql import functions as F

from hireledger.llm.arrays import (
    pack_binary_cells,
    unpack_binary_cells,
    lengths_to_offsets,
)
from hireledger.llm.columns import content_hash
from hireledger.llm.language_id import LanguageModel
from hireledger.llm.linking import DisjointSets
from hireledger.llm.sampling import SampleLimits, draw_balanced_sample, to_text_metadata
from hireledger.llm.text_cnn import TextCnn
from hireledger.llm.tiles import find_oversized_buckets, tiled, rebatch_by_tile
from hireledger.llm.words import Words
from tests import brute_force
from tests.llm.corpus import table


@settings(deadline=None)
@given(st.lists(st.text("abAB1é𠮷Ж\u0301 _.\n\x00", max_size=12), max_size=5))
def test_word_hashes_match_iff_words_match(texts):
    words = Words([text.encode() for text in texts])
    expected = [regex.findall(r"[\pL\pM\pN]+", text.lower()) for text in texts]
    assert words.counts.tolist() == [len(tokens) for tokens in expected]
    all_tokens = sum(expected, [])
    hashes = words.hashes().tolist()
    assert (
        len(set(all_tokens))
        == len(set(hashes))
        == len(set(zip(all_tokens, hashes, strict=True)))
    )


def test_invalid_utf8_bytes_act_as_word_delimiters():
    # Synthetic input containing two invalid UTF-8 bytes.
    assert (
        Words([b"ab\xff\xfecd"]).hashes().tolist()
        == Words([b"ab", b"CD"]).hashes().tolist()
    )


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 2**32 - 1), max_size=4), min_size=2, max_size=5)
)
def test_binary_cells_round_trip_after_slicing(arrays):
    cells = pack_binary_cells(
        np.array(sum(arrays, []), np.uint32),
        lengths_to_offsets([len(arr) for arr in arrays]),
    )
    values, offsets = unpack_binary_cells(cells[1:], "u4")
    assert [values[start:end].tolist() for start, end in pairwise(offsets)] == arrays[
        1:
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), min_size=1),
        max_size=3,
    )
)
def test_disjoint_set_root_is_smallest_index_in_component(batches):
    sets = DisjointSets(20)
    for edges in batches:
        sets.unite(*np.array(edges).T)
    assert dict(enumerate(sets.roots())) == brute_force.components(
        set(range(20)), sum(batches, [])
    )


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 3), st.integers(0, 1)), max_size=20),
    st.integers(1, 6),
)
def test_rebatching_never_splits_a_tile_across_batches(rows, batch_size):
    buckets, tiles = np.array(sorted(rows), np.int64).reshape(-1, 2).T
    batches = pa.table({"bucket": buckets, "tile": tiles}).to_batches(batch_size)
    tile_sizes = [
        int(size)
        for _, offsets in rebatch_by_tile(batches)
        for size in np.diff(offsets)
    ]
    assert tile_sizes == list(Counter(sorted(rows)).values())


def test_oversized_bucket_splits_into_bounded_tiles_covering_each_pair_once(
    spark, as_if_huge
):
    df = spark.range(120).select(
        "id",
        F.when(F.col("id") < 100, 0).otherwise(F.col("id") % 5 + 1).alias("bucket"),
    )
    oversized_buckets = find_oversized_buckets(df.groupBy("bucket").count(), 10)
    tiles = [
        tile
        for _, tile in tiled(df, "id", oversized_buckets)
        .toPandas()
        .groupby(["bucket", "tile"])
    ]
    pairs_by_tile = (
        combinations(sorted(zip(tile.id, tile.side, strict=True)), 2) for tile in tiles
    )
    actual = sorted(
        (a, b)
        for tile in pairs_by_tile
        for (a, a_side), (b, b_side) in tile
        if a_side + b_side == 0
    )
    assert actual == [
        (a, b)
        for a, b in combinations(range(120), 2)
        if b < 100 or a >= 100 and a % 5 == b % 5
    ]
    assert max(map(len, tiles)) < 40


def test_content_hash_distinguishes_null_positions(spark):
    df = table(
        spark,
        [(None, "a"), ("a", None), ("a", ""), ("", "a"), (None, None)],
        "x string, y string",
    )
    assert df.select(content_hash("x", "y")).dropna().distinct().count() == 5


def test_sample_is_balanced_bounded_and_independent_of_row_order(spark):
    rows = [(f"common {n}", "common") for n in range(200)] + [("rare", "rare")] * 50
    rows += [
        ("huge" * 1_000, "rare"),
        ("unlabelled", None),
        (None, "rare"),
        ("", "rare"),
        ("stray", "typo"),
    ]
    input_dfs = (
        table(spark, ordered_rows, "text string, label string")
        for ordered_rows in (rows, rows[::-1])
    )
    limits = SampleLimits(20, total_bytes=1_000, labels=2)
    first, second = (
        draw_balanced_sample(to_text_metadata(df), df, limits) for df in input_dfs
    )
    assert first == second and Counter(first[1]) == {"common": 20, "rare": 1}


def test_pickled_models_do_not_require_hireledger_on_executors():
    pickled = cloudpickle.dumps(
        [LanguageModel([b"a"], ["x"]), TextCnn([], [])], protocol=3
    )
    imports = [
        name
        for op, name, _ in pickletools.genops(pickled)
        if op.code.encode("latin-1") == pickle.GLOBAL
    ]
    assert imports and not any(name.startswith("hireledger") for name in imports)
