import re
from collections import Counter
from math import gcd

import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from hireledger.llm.mixing import (
    CorpusInventory,
    assign_cyclic_weights,
    golden_ratio_stride,
    mix_sources,
)
from hireledger.llm.queries import source_mix
from hireledger.session import configured
from tests.comparison import assert_same_rows, to_sorted_rows
from tests.llm.corpus import CorpusGenerator, table

WEIGHT_SCHEMA = "source string, weight double"


def count_tokens(text):
    return len((text or "").encode().split())


def compute_capped_targets(sizes):
    weights = {
        source: i % 3 + 1
        for i, source in enumerate(sorted(sizes, key=lambda name: (name is None, name)))
    }
    capped = {}
    while True:
        uncapped = sizes.keys() - capped.keys()
        scale = (sizes.total() - sum(capped.values())) / sum(
            weights[name] for name in uncapped
        )
        newly_capped = {
            name: 3 * sizes[name]
            for name in uncapped
            if weights[name] * scale > 3 * sizes[name]
        }
        if not newly_capped:
            return {
                name: float(capped.get(name, weights[name] * scale)) for name in sizes
            }
        capped |= newly_capped


def mixed(documents, **options):
    inventory = CorpusInventory.of(documents)
    return mix_sources(
        inventory, assign_cyclic_weights(inventory, (1, 2, 3)), **options
    )


@pytest.fixture(scope="module")
def even_mix(spark):
    return mixed(table(spark, CorpusGenerator(4).documents(300)), block_words=16)


def test_edge_case_sources_meet_capped_word_targets(odd, odd_rows, as_if_huge):
    sizes = Counter()
    for _, text, _, source in odd_rows:
        sizes[source] += count_tokens(text)
    targets = compute_capped_targets(sizes)
    mix = mixed(odd, block_words=64)
    usage = to_sorted_rows(mix.usage())
    expected = [
        (doc, count_tokens(text), sizes[source], targets[source], source)
        for doc, text, _, source in odd_rows
    ]
    assert_same_rows([(*row[:4], row[5]) for row in usage], expected)
    assert all(0 <= taken <= 3 * size for _, size, _, _, taken, _ in usage)
    assert all(
        abs(sum(row[4] for row in usage if row[5] == name) - targets[name]) <= 0.5
        for name in sizes
    )

    documents_df = mix.whole_documents()
    copy_counts = Counter()
    for doc, size, _, _, taken, _ in usage:
        copy_counts[doc, size] += size and (2 * taken + size) // (2 * size)
    assert documents_df.columns == odd.columns
    assert (
        Counter((row.doc_id, count_tokens(row.text)) for row in documents_df.collect())
        == +copy_counts
    )


def test_slots_are_contiguous_equal_blocks_without_repeats_within_an_epoch(even_mix):
    spans = even_mix.spans().toPandas().sort_values(["slot", "offset"])
    slots = spans.groupby("slot").agg(
        words=("length", "sum"), sources=("source", "nunique"), source=("source", "max")
    )
    assert list(slots.index) == list(range(len(slots))) and (slots.sources == 1).all()
    assert (slots[slots.duplicated("source", keep="last")].words == 16).all()
    assert (spans.offset == spans.groupby("slot").length.cumsum() - spans.length).all()
    assert (
        spans.start == spans.groupby(["doc_id", "epoch"]).length.cumsum() - spans.length
    ).all()


def test_every_schedule_prefix_matches_weights_within_tolerance(even_mix):
    one_hot = pd.get_dummies(even_mix.spans().toPandas().groupby("slot").source.max())
    assert (
        len(one_hot) > 1_000
        and (one_hot - one_hot.mean()).cumsum().abs().max().max() < 4
    )


def test_mix_is_independent_of_row_order_and_partitioning(spark, even_mix):
    with configured(spark, {"spark.sql.shuffle.partitions": 3}):
        expected = to_sorted_rows(
            mixed(
                table(spark, CorpusGenerator(4).documents(300)[::-1]), block_words=16
            ).spans()
        )
    assert_same_rows(even_mix.spans(), expected)


def test_ignores_invalid_weights_and_caps_usage_at_max_epochs(spark):
    inventory = CorpusInventory.of(
        table(spark, [(n, "one two", None, source) for n, source in enumerate("abcde")])
    )
    weights = [
        ("a", 1.0),
        ("a", 1.0),
        ("b", None),
        ("c", float("nan")),
        ("d", -1.0),
        ("absent", 9.0),
    ]
    usage = mix_sources(
        inventory, table(spark, weights, WEIGHT_SCHEMA), total_words=100, max_epochs=2
    ).usage()
    assert to_sorted_rows(usage.select("source", "taken")) == [
        ("a", 4),
        ("b", 0),
        ("c", 0),
        ("d", 0),
        ("e", 0),
    ]


def test_empty_input_returns_empty_mix(no_documents):
    mix = mixed(no_documents)
    assert (
        mix.usage().collect()
        == mix.spans().collect()
        == mix.whole_documents().collect()
        == []
    )


@given(st.integers(1, 10**13))
def test_stride_is_coprime_with_slot_count(slots):
    assert gcd(golden_ratio_stride(slots), slots) == 1


def test_sample_mix_meets_targets_without_python_udfs(spark, sample_dir, capsys):
    usage = source_mix(spark, sample_dir)
    usage.explain()
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop|ExistingRDD", capsys.readouterr().out
    )
    sources = (
        usage.toPandas()
        .groupby("source")
        .agg({"size": "sum", "taken": "sum", "target": "max"})
    )
    assert sources.target.to_dict() == pytest.approx(
        compute_capped_targets(Counter(sources["size"].to_dict()))
    )
    assert (sources.taken - sources.target).abs().max() <= 0.5
