import os
from collections import Counter
from pathlib import Path
from zlib import crc32

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hireledger.llm import packing
from hireledger.llm.packing import assemble_sequences, pack_documents
from hireledger.llm.queries import packed_pieces
from hireledger.llm.round_robin import DeficitRoundRobin, compute_turn_offsets
from hireledger.llm.tokens import DEFAULT_TOKENIZER, Encoder
from hireledger.session import configured
from tests.comparison import assert_same_rows, to_sorted_rows
from tests.llm.corpus import CorpusGenerator, table


@pytest.fixture(scope="module")
def definition():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER).read_text("utf-8")


@pytest.fixture(scope="module")
def ids_of(definition):
    tokenizer = Tokenizer.from_str(definition)
    return lambda text: (*tokenizer.encode(text or "", add_special_tokens=False).ids, 1)


@pytest.fixture(scope="module")
def encoder(definition):
    return Encoder(definition)


def assert_full_and_gapless(pieces, window):
    pieces = pieces.sort_values(["sequence_id", "offset"])
    assert (
        pieces.sequence_id * window + pieces.offset
        == pieces.length.cumsum() - pieces.length
    ).all()
    assert (pieces.length > 0).all() and (pieces.offset + pieces.length <= window).all()


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.text("ab'stl1 \n\t\u00a0\u2003\x1c\x85.é𠮷"),
        min_size=1,
        max_size=4,
    )
)
def test_encoder_matches_reference_tokenizer(encoder, ids_of, texts):
    ids, offsets = encoder.encode([text.encode() for text in texts])
    assert [(*token_ids, 1) for token_ids in np.split(ids, offsets[1:-1])] == [
        ids_of(text) for text in texts
    ]


def test_chunking_long_texts_preserves_token_ids(encoder, ids_of):
    generator = CorpusGenerator(5)
    text = "".join(
        word + generator.choice([" ", "  ", "\n", " \n\n ", "'s ", "\u00a0 "])
        for word in generator.words(90_000)
    )
    for long_text in (text, " " * 200_000 + "a"):
        assert (*encoder.encode([long_text.encode()])[0], 1) == ids_of(long_text)


def test_encoder_supports_other_tokenizer_types():
    definition = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(
        "utf-8"
    )
    ids, _ = Encoder(definition).encode([b"Two  WORDS"])
    assert (
        ids.tolist()
        == Tokenizer.from_str(definition)
        .encode("Two  WORDS", add_special_tokens=False)
        .ids
    )


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 90), st.integers(1, 9)), min_size=1, max_size=5),
    st.integers(1, 7),
)
def test_closed_form_matches_deficit_round_robin_simulation(queues, packet):
    sizes, weights = zip(*queues, strict=True)
    remaining, deficits, stream = list(sizes), [0] * len(sizes), []
    while active := [queue for queue, tokens in enumerate(remaining) if tokens]:
        for queue in active:
            deficits[queue] += (
                round(
                    weights[queue]
                    / sum(weights[other] for other in active)
                    * 16
                    * 2**14
                )
                / 2**14
            )
            while 0 < (size := min(packet, remaining[queue])) <= deficits[queue]:
                stream += [queue] * size
                remaining[queue] -= size
                deficits[queue] -= size
    schedule = DeficitRoundRobin(sizes, weights, 16, packet)
    queue_ids = np.repeat(range(len(sizes)), sizes)
    rounds = np.zeros(sum(sizes), int)
    for queue in set(stream):
        rounds[queue_ids == queue] = schedule.round_of(
            queue, np.arange(sizes[queue]), sizes[queue]
        )
    for queue in set(stream):
        offsets = compute_turn_offsets(rounds, np.ones_like(rounds))[queue_ids == queue]
        assert offsets.tolist() == [
            offset for offset, queue_id in enumerate(stream) if queue_id == queue
        ]


def test_edge_case_documents_can_be_reconstructed_from_pieces(
    odd, odd_rows, ids_of, as_if_huge
):
    packed_df = pack_documents(odd, window=256)
    pieces = packed_df.withColumn("doc_id", packed_df.doc_id.cast("string")).toPandas()
    assert_full_and_gapless(pieces, 256)
    reconstructed = Counter()
    for (doc_id, _, _), group in (
        pieces.fillna("None")
        .sort_values("start")
        .groupby(["doc_id", "doc_tokens", "copy"])
    ):
        assert (group.start == group.length.cumsum() - group.length).all()
        reconstructed[doc_id, tuple(np.frombuffer(b"".join(group.ids), "<u4"))] += 1
    assert reconstructed == Counter(
        (str(doc_id), ids_of(text)) for doc_id, text, _, _ in odd_rows
    )


def test_windows_match_target_proportions_until_a_source_is_exhausted(spark):
    generator = CorpusGenerator(6)
    documents = table(
        spark,
        [(n, generator.prose(60), None, ["a", "b", None][n % 3]) for n in range(90)],
    )
    pieces = pack_documents(
        documents, window=100, weights={"a": 6.25, "b": 2.5, None: 1.25}, packet=1
    ).toPandas()
    assert_full_and_gapless(pieces, 100)
    windows = pieces.fillna("none").pivot_table(
        "length", "sequence_id", "source", "sum", fill_value=0
    )
    three_sources = windows[windows.a > 0][:-2]
    two_sources = windows[(windows.a == 0) & (windows.b > 0)][1:-2]
    assert (
        len(three_sources) > 50
        and (three_sources - [62.5, 25, 12.5]).cumsum().abs().max().max() <= 2
    )
    assert len(two_sources) > 20 and (two_sources.b - 200 / 3).abs().max() <= 2


@pytest.mark.parametrize(
    "weights", [None, {"hot": 1}], ids=["by size", "tail not named"]
)
def test_long_tail_sources_maintain_cumulative_share(spark, as_if_huge, weights):
    rows = [(n, " a" * 199, None, f"tail{n}" if n < 300 else "hot") for n in range(600)]
    pieces = pack_documents(table(spark, rows), window=512, weights=weights).toPandas()
    assert_full_and_gapless(pieces, 512)
    assert pieces.groupby("doc_id").length.sum().to_dict() == dict.fromkeys(
        range(600), 200
    )
    windows = pieces.pivot_table("length", "sequence_id", "source", "sum", fill_value=0)
    expected_cumulative = np.outer(
        windows.sum(axis=1).cumsum(), windows.sum() / pieces.length.sum()
    )
    assert (windows.cumsum() - expected_cumulative).drop(
        columns="hot"
    ).abs().max().max() <= 9
    assert windows.hot[:-1].between(128, 384).all()


def test_pieces_are_independent_of_block_size(spark, monkeypatch):
    documents = table(spark, CorpusGenerator(8).documents(60))
    expected = to_sorted_rows(pack_documents(documents, window=128))
    monkeypatch.setattr(packing, "_TOKENS_PER_BLOCK", 1)
    monkeypatch.setattr(packing, "_BLOCKS_PER_SLICE", 7)
    assert_same_rows(pack_documents(documents, window=128), expected)


def test_pieces_are_independent_of_row_order_and_partitioning(spark):
    rows = CorpusGenerator(7).documents(60)
    with configured(spark, {"spark.sql.shuffle.partitions": 3}):
        expected = to_sorted_rows(pack_documents(table(spark, rows), window=128))
    assert_same_rows(pack_documents(table(spark, rows[::-1]), window=128), expected)


@pytest.mark.parametrize(("words", "padding"), [(18, 13), (19, 0)])
def test_last_sequence_is_padded_unless_length_is_a_power_of_two(
    spark, ids_of, words, padding
):
    pieces = pack_documents(table(spark, [(1, " a" * words, None, "s")]), window=16)
    sequences = (
        assemble_sequences(pieces, 16, pad_id=7).orderBy("sequence_id").collect()
    )
    assert (
        tuple(np.frombuffer(b"".join(row.ids for row in sequences), "<u4"))
        == ids_of(" a" * words) + (7,) * padding
    )


def test_empty_input_returns_no_pieces_and_zero_weight_raises(no_documents):
    assert pack_documents(no_documents).collect() == []
    with pytest.raises(ValueError):
        pack_documents(no_documents, weights={"a": 0})


def test_sample_packing_preserves_source_proportions(spark, sample_dir, ids_of):
    texts = pd.read_parquet(f"{sample_dir}/documents.parquet").set_index("doc_id").text
    ids_by_doc = {
        doc_id: np.array(ids_of(text), "<u4") for doc_id, text in texts.items()
    }
    pieces = packed_pieces(spark, sample_dir).toPandas()
    assert_full_and_gapless(pieces, 2_048)
    assert pieces.groupby("doc_id").length.sum().to_dict() == {
        doc_id: len(ids) for doc_id, ids in ids_by_doc.items()
    }
    assert all(
        crc32(ids_by_doc[p.doc_id][p.start : p.start + p.length]) == p.ids_crc32
        for p in pieces.itertuples()
    )
    windows = pieces.pivot_table(
        "length", "sequence_id", "source", "sum", fill_value=0
    )[:-1]
    assert (windows - windows.mean()).abs().sum(axis=1).max() < 0.08 * 2_048
