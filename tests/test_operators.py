"""Test the skew-safe operators against plain Python results, with and without hot-key handling."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from hireledger.operators import intervals, ordered, quantiles
from hireledger.operators.ordered import (
    RunningAggregate,
    with_global_running_aggregates,
    with_running_aggregates_per_key,
    split_into_sorted_slices,
)
from hireledger.operators.rows import deduplicate_by_key, create_literal_df
from hireledger.operators.skew import HotKeys, skewed_join
from hireledger.session import configured
from hireledger.sources.feeds import BIGINT, DOUBLE, TEXT, build_schema
from tests.comparison import assert_same_rows, to_sorted_rows

NO_AQE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.fixture(params=[(), ("a",)], ids=["no hot key", "hot key"])
def hot(request):
    return HotKeys("key", request.param)


@pytest.fixture(scope="module")
def spans():
    """Return intervals on a coarse grid, so many are adjacent, nested or identical, plus one covering all others."""
    rng = random.Random(3)
    starts = [rng.randrange(-20, 60) * 900 for _ in range(150)]
    rows = [
        (rng.choice("aabc"), i, start, start + rng.choice([900, 1800, 9000]))
        for i, start in enumerate(starts)
    ]
    return [*rows, ("a", 999, -(10**6), 10**6)]


def make_spans_df(spark, spans):
    return create_literal_df(
        spark, spans, build_schema(key=TEXT, name=BIGINT, start=BIGINT, end=BIGINT)
    )


def max_partition_fraction(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame split evenly between one hot key, null keys and unique keys."""
    remainder = F.col("id") % 3
    return spark.range(0, 120_000, numPartitions=48).select(
        F.when(remainder == 0, -1).when(remainder == 1, F.col("id")).alias("key"),
        (F.col("id") * 10).alias("at"),
    )


def test_detects_only_keys_above_hot_key_threshold(lopsided):
    assert HotKeys.find("key", lopsided).values == (-1,)
    assert HotKeys.find("key", lopsided.filter("key > 0")).values == ()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, hot, how):
    df = create_literal_df(
        spark, enumerate([*"aaaabbc", None] * 3), build_schema(n=BIGINT, key=TEXT)
    )
    lookup_df = create_literal_df(
        spark, enumerate([*"aabz", None]), build_schema(m=BIGINT, key=TEXT)
    )
    joined_df = hot.join(df, lookup_df, how)
    assert_same_rows(
        joined_df,
        to_sorted_rows(df.join(lookup_df, "key", how).select(joined_df.columns)),
    )


def test_salted_join_distributes_hot_and_null_keys_across_partitions(spark, lopsided):
    lookup_df = spark.range(-1, 10).select((F.col("id") + 0).alias("key"))
    with configured(spark, NO_AQE_OR_BROADCAST_CONF):
        assert max_partition_fraction(lopsided.join(lookup_df, "key", "left")) > 1 / 3
        assert (
            max_partition_fraction(skewed_join(lopsided, lookup_df, "key", "left"))
            < 1 / 4
        )


def test_lookup_within_broadcast_threshold_skips_sampling_and_shuffle(
    spark, lopsided, capsys
):
    failing_keys_df = lopsided.select(
        F.raise_error("sampled").cast("long").alias("key")
    )
    skewed_join(
        lopsided,
        spark.range(-1, 10).toDF("key"),
        "key",
        "left",
        keys_from=failing_keys_df,
    ).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_unsalted_join_does_not_fall_back_to_sort_merge_at_runtime(
    spark, lopsided, capsys
):
    underestimated_df = (
        spark.range(1)
        .select(F.expr("explode(sequence(id - 1, 5000)) AS key"))
        .distinct()
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": 1_000}):
        counts_df = (
            skewed_join(lopsided, underestimated_df, "key", "left_semi")
            .groupBy("key")
            .count()
        )
        assert dict(counts_df.collect())[-1] == 40_000
    counts_df.explain()
    assert "SortMergeJoin" not in capsys.readouterr().out


def test_apply_passes_complete_key_groups_and_splits_only_hot_keys_across_partitions(
    spark, lopsided
):
    def tag_partitions(df, hot):
        return df.select(
            "key",
            F.lit(bool(hot.values)).alias("as_hot"),
            F.spark_partition_id().alias("task"),
        )

    df = lopsided.filter("key IS NOT NULL")
    grouped = (
        HotKeys("key", (-1,))
        .apply(tag_partitions, df.union(df))
        .groupBy("key", "as_hot")
    )
    key_stats_df = grouped.agg(
        F.count("*").alias("rows"), (F.count_distinct("task") > 1).alias("is_split")
    )
    assert to_sorted_rows(
        key_stats_df.groupBy("as_hot", "rows", "is_split").count()
    ) == [
        (False, 2, False, 40_000),
        (True, 80_000, True, 1),
    ]


def test_running_aggregates_carry_across_hot_key_slices(spark, hot, spans):
    result_df = with_running_aggregates_per_key(
        make_spans_df(spark, spans),
        hot,
        ["start", "name"],
        names=RunningAggregate(F.sum, F.col("name")),
        reach=RunningAggregate(F.max, F.col("end")),
    )
    expected = []
    for key, name, start, end in spans:
        preceding = [
            span
            for span in spans
            if span[0] == key and (span[2], span[1]) < (start, name)
        ]
        name_sum, max_end = (
            (sum(s[1] for s in preceding), max(s[3] for s in preceding))
            if preceding
            else (None, None)
        )
        expected.append((key, name, start, end, name_sum, max_end))
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize(
    "instant", ["at", "0"], ids=["spread over time", "all at once"]
)
def test_running_aggregates_distribute_hot_key_across_partitions(
    spark, lopsided, instant
):
    df = lopsided.filter("key IS NOT NULL").withColumn("instant", F.expr(instant))
    with configured(
        spark, NO_AQE_OR_BROADCAST_CONF | {"spark.sql.shuffle.partitions": 64}
    ):
        hot_keys = HotKeys.find("key", df)
        result_df = with_running_aggregates_per_key(
            df, hot_keys, ["instant", "at"], last=RunningAggregate(F.max, F.col("at"))
        )
        assert max_partition_fraction(result_df.filter("last IS NOT NULL")) < 1 / 8


@pytest.mark.parametrize(
    "smallest_slice", [2**30, 1], ids=["one per task", "several per core"]
)
def test_global_running_total_splits_ties_across_slices(
    spark, monkeypatch, smallest_slice
):
    monkeypatch.setattr(ordered, "_SMALLEST_SLICE_BYTES", smallest_slice)
    order_by = [F.desc("score"), F.asc("id")]
    df = spark.range(3_000).withColumn("score", (F.col("id") >= 2_500).cast("int"))
    with configured(spark, NO_AQE_OR_BROADCAST_CONF):
        sliced_df = split_into_sorted_slices(df, order_by)
    assert sliced_df.groupBy("_slice").count().agg(F.max("count")).first()[0] < 750
    ranked_df = with_global_running_aggregates(
        sliced_df, order_by, ahead=RunningAggregate(F.sum, F.lit(1))
    ).select("id", "ahead")
    assert_same_rows(ranked_df, [(n, (n + 500) % 3_000 or None) for n in range(3_000)])


@pytest.mark.parametrize("broadcast_bins", [0, 1_000])
def test_order_statistics_are_exact(spark, monkeypatch, broadcast_bins):
    monkeypatch.setattr(quantiles, "_MAX_BROADCAST_BINS", broadcast_bins)
    rng = random.Random(5)
    groups = {
        "spread": [rng.uniform(-1e6, 1e9) for _ in range(500)],
        "close": [1 + rng.random() * 1e-9 for _ in range(101)],
        "ties": [float(rng.choice([-1, 0, 0, 7])) for _ in range(200)],
        "apart": [-1e300, 1e300],
        "single": [4.0],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    result_df = quantiles.get_values_at_ranks(
        create_literal_df(spark, rows, build_schema(name=TEXT, value=DOUBLE)),
        ["name"],
        "value",
        lower=quantiles.lower_middle,
        upper=quantiles.upper_middle,
        last=lambda size: size,
    )
    sorted_groups = {name: sorted(values) for name, values in groups.items()}
    expected = {
        (name, v[(len(v) - 1) // 2], v[len(v) // 2], v[-1])
        for name, v in sorted_groups.items()
    }
    assert set(to_sorted_rows(result_df)) == expected


def test_disjoint_intervals_preserve_coverage_without_overlap(spark, hot, spans):
    disjoint_intervals = to_sorted_rows(
        intervals.to_disjoint_intervals(make_spans_df(spark, spans[:-1]), hot)
    )
    coverage = Counter(
        (key, ts)
        for key, start, end in disjoint_intervals
        for ts in range(start, end, 900)
    )
    assert set(coverage.values()) == {1}
    assert set(coverage) == {
        (key, ts) for key, _, start, end in spans[:-1] for ts in range(start, end, 900)
    }


def test_finds_each_overlapping_pair_exactly_once(spark, monkeypatch, hot, spans):
    monkeypatch.setattr(intervals, "_PARTNERS_PER_CHUNK", 7)
    sorted_spans = sorted(spans, key=lambda span: (span[2], span[1]))
    expected = [
        (a[0], a[1], b[1], b[2], min(a[3], b[3]))
        for a, b in combinations(sorted_spans, 2)
        if a[0] == b[0] and b[2] < a[3]
    ]
    assert_same_rows(
        intervals.find_overlapping_pairs(make_spans_df(spark, spans), hot, "name"),
        expected,
    )


def test_adjacent_intervals_are_not_concurrent(spark):
    day = 86_400
    spans = [
        ("a", 1, 0, day),
        ("a", 2, day, 5 * day),
        ("a", 3, 2 * day, 3 * day),
        ("a", 4, 4 * day, 9 * day),
    ]
    assert to_sorted_rows(
        intervals.compute_peak_concurrency(make_spans_df(spark, spans), "key")
    ) == [("a", 4, 2, 2 * day)]


def test_deduplication_orders_nulls_lowest_and_nan_highest(spark):
    nan = float("nan")
    rows = [
        ("a", None, 9.0),
        ("a", "", None),
        ("b", "x", 1e30),
        ("b", "x", nan),
        (None, "z", 1.0),
    ]
    df = create_literal_df(
        spark, rows, build_schema(key=TEXT, text=TEXT, number=DOUBLE)
    )
    assert_same_rows(deduplicate_by_key(df, "key"), [("a", "", None), ("b", "x", nan)])


def test_hot_key_threshold_is_half_a_partition_for_large_tables(
    spark, as_if_huge, monkeypatch
):
    df = spark.range(1_500).selectExpr("if(id < 500, -1, id % 100) AS key")
    assert len(HotKeys.find("key", df).values) == 101
    monkeypatch.setattr("hireledger.operators.skew._LARGE_INPUT_BYTES", 1_000)
    assert HotKeys.find("key", df).values == (-1,)
