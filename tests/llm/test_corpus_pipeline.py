from collections import Counter

import pandas as pd
import pytest

import corpus_pipeline
from hireledger.storage.scratch import stage
from tests.llm.corpus import CorpusGenerator, table, with_conflicting_columns


def ids_of(rows):
    return Counter(row.doc_id for row in rows.collect())


def iter_stage_outputs(spark, docs_df, input_dir):
    for _, stage_fn in corpus_pipeline.STAGES:
        yield (docs_df := stage(stage_fn(spark, docs_df, str(input_dir))))


@pytest.fixture
def folder(spark, tmp_path):
    labels = [(doc_id, 0) for doc_id in range(40)] + [
        (doc_id, 1) for doc_id in range(1_000, 1_020)
    ]
    table(spark, labels, "doc_id long, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    return tmp_path


def test_each_stage_produces_expected_output_for_edge_case_documents(
    spark, odd_rows, folder
):
    generator = CorpusGenerator(14)
    toxic_rows = [
        (1_000 + i, generator.rude_prose(30), "north", "a") for i in range(25)
    ]
    near_duplicate = (2**62 + 1, odd_rows[-1][1] + " el", "north", "a")
    docs_df = with_conflicting_columns(
        table(spark, [*odd_rows, *toxic_rows, near_duplicate])
    )
    *intermediate_dfs, segments_df = iter_stage_outputs(spark, docs_df, folder)
    assert all(df.columns == docs_df.columns for df in intermediate_dfs)

    input_ids, quality_ids, non_toxic_ids, deduped_ids, mixed_ids = map(
        ids_of, [docs_df, *intermediate_dfs]
    )
    assert input_ids - quality_ids == Counter([None, None, 100, 101, 102, 103])
    assert quality_ids - non_toxic_ids == Counter(range(1_000, 1_025))
    assert non_toxic_ids - deduped_ids == Counter(
        [0, 0, 0, 0, 0, 105, near_duplicate[0]]
    )
    assert mixed_ids.keys() <= deduped_ids.keys() and mixed_ids[0] == 3
    assert ids_of(segments_df.where("start = 0")) == mixed_ids


def test_pipeline_returns_no_rows_for_empty_input(spark, no_documents, folder):
    no_documents.write.parquet(str(folder / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(folder)).collect() == []


def test_cli_writes_full_length_sequences_for_sample_corpus(
    spark, sample_dir, tmp_path
):
    corpus_pipeline.main([sample_dir, str(tmp_path / "sequences")])
    sequences = pd.read_parquet(tmp_path / "sequences").sort_values("sequence_id")
    assert len(sequences) > 100 and sequences.sequence_id.tolist() == list(
        range(len(sequences))
    )
    assert set(sequences.tokens[:-1]) == {2_048} and set(
        sequences.ids[:-1].map(len)
    ) == {4 * 2_048}
