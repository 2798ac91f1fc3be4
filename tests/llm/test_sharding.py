from pathlib import Path
from zlib import crc32

import pandas as pd
import pytest
from pyspark.sql import functions as F

from hireledger.llm.queries import document_shards
from hireledger.llm.sharding import assign_shards, line_bytes, write_shards
from hireledger.session import configured
from tests.comparison import assert_same_rows, to_sorted_rows
from tests.llm.corpus import CorpusGenerator, table

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_shards_match_sequential_split_across_many_partitions(spark):
    rows = CorpusGenerator(2).documents(300)
    sizes = [len(text.encode()) + 1 for _, text, _, _ in rows]
    shards = [
        (2 * sum(sizes[:i]) + size) * 7 // (2 * sum(sizes))
        for i, size in enumerate(sizes)
    ]
    with configured(spark, NO_COALESCE_CONF):
        sharded_df = assign_shards(
            table(spark, rows[::-1]), 7, ["doc_id"], line_bytes("text")
        )
        actual = to_sorted_rows(sharded_df.select("doc_id", "shard", "slot"))
    assert_same_rows(
        actual, [(i, shard, i - shards.index(shard)) for i, shard in enumerate(shards)]
    )


def test_edge_case_rows_keep_columns_and_get_contiguous_slots(odd):
    sharded_df = assign_shards(
        odd.withColumn("SHARD", F.lit("old")), 4, ["doc_id"], line_bytes("text")
    )
    assert sharded_df.columns == [*odd.columns, "shard", "slot"]
    assert_same_rows(sharded_df.drop("shard", "slot"), to_sorted_rows(odd))
    assignments = (
        sharded_df.select("shard", "slot", "doc_id")
        .toPandas()
        .sort_values(["shard", "slot"])
    )
    assert (assignments.slot == assignments.groupby("shard").cumcount()).all()
    assert assignments.doc_id.fillna(-100).is_monotonic_increasing


def test_duplicate_rows_are_distributed_evenly(spark):
    with configured(spark, NO_COALESCE_CONF):
        sharded_df = assign_shards(
            spark.range(64).select(F.lit(0).alias("id")), 4, ["id"], F.lit(5)
        )
        assert_same_rows(
            sharded_df, [(0, shard, slot) for shard in range(4) for slot in range(16)]
        )


def test_invalid_sizes_empty_input_and_zero_shards(spark, no_documents):
    invalid_sizes_df = table(spark, [(1, None), (2, -5), (3, 0)], "id long, size long")
    sharded_df = assign_shards(invalid_sizes_df, 3, ["id"], F.col("size"))
    assert to_sorted_rows(sharded_df.select("shard", "slot")) == [
        (0, 0),
        (0, 1),
        (0, 2),
    ]
    assert (
        assign_shards(no_documents, 3, ["doc_id"], line_bytes("text")).collect() == []
    )
    with pytest.raises(ValueError):
        assign_shards(invalid_sizes_df, 0, ["id"], F.col("size"))


def test_small_shard_is_written_as_one_file_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(90), 3, ["id"], F.lit(1)), str(tmp_path / "shards")
    )
    files = sorted(Path(tmp_path, "shards").glob("shard=*/*.parquet"))
    assert [pd.read_parquet(file).id.tolist() for file in files] == [
        list(range(n, n + 30)) for n in (0, 30, 60)
    ]


def test_large_shard_is_written_by_multiple_tasks_in_slot_order(spark, tmp_path):
    with configured(spark, NO_COALESCE_CONF):
        write_shards(
            assign_shards(spark.range(800), 2, ["id"], F.lit(1)),
            str(tmp_path / "shards"),
        )
    parts = [
        pd.read_parquet(file).id.tolist()
        for file in sorted(Path(tmp_path, "shards").glob("shard=*/*.parquet"))
    ]
    assert sum(parts, []) == list(range(800)) and max(map(len, parts)) < 200


def test_sizes_and_checksums_are_computed_from_sharded_text(
    spark, tmp_path, monkeypatch
):
    # Simulate data corruption by truncating the sharded text.
    def assign_and_truncate(*args):
        return assign_shards(*args).withColumn("text", F.substring("text", 1, 3))

    monkeypatch.setattr("hireledger.llm.queries.assign_shards", assign_and_truncate)
    table(spark, [(1, "a whole text", None, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert to_sorted_rows(
        document_shards(spark, str(tmp_path)).select("size", "text_crc32")
    ) == [(4, crc32(b"a w"))]


def test_sample_is_split_into_sixteen_balanced_shards(spark, sample_dir):
    texts = (
        pd.read_parquet(f"{sample_dir}/documents.parquet")
        .set_index("doc_id")
        .text.str.encode("utf-8")
    )
    shards = (
        document_shards(spark, sample_dir)
        .toPandas()
        .set_index("doc_id")
        .loc[texts.index]
    )
    assert (shards["size"] == texts.map(len) + 1).all() and (
        shards.text_crc32 == texts.map(crc32)
    ).all()
    totals = shards.groupby("shard")["size"].sum()
    assert (
        list(totals.index) == list(range(16))
        and (totals - totals.mean()).abs().max() <= shards["size"].max()
    )
