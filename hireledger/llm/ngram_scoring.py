"""Compute stupid-backoff scores (Brants et al. 2007) from corpus-wide n-gram counts.

1. Group documents into blocks of about a million words.
2. Explode each block into its distinct n-grams and their counts, partitioned by n-gram order and hash.
3. Aggregate each partition into its part of the count table, and join the totals back to the per-block n-grams.
4. Regroup the joined counts by block, score every word and sum the scores per document.

Counts are pre-aggregated, so each block emits an n-gram only once. A frequent n-gram is still emitted by every
block, so large numbers of blocks are first aggregated in bands to limit the fan-in of any one task. All n-grams
from one block to one partition are shuffled as a single row of packed columns, which is much cheaper than one
row per n-gram.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import ceil, log10

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireledger.llm.arrays import (
    pack_binary_cells,
    unpack_binary_cells,
    find_run_offsets,
    splitmix64,
    expand_run_lengths,
)
from hireledger.llm.columns import chunks, utf8
from hireledger.llm.words import Words
from hireledger.operators.rows import union_all
from hireledger.storage.scratch import stage_compactly, stage_and_count

_MIN_RANGES = 64
_RANGE_SHIFT = np.uint64(32)

_KEYS = ["block", "length", "range"]
_NGRAM_COUNTS_SCHEMA = "block long, length int, range int, grams binary, counts binary"
_JOINED_COUNTS_SCHEMA = "block long, length int, range int, counts binary"


@dataclass(frozen=True)
class BatchConfig:
    """Batching and partitioning settings. These do not affect the scores.

    A task holds either one block of `block_words` words, or one partition of up to about `partition_grams`
    n-grams from about `fan_in` blocks or bands of blocks. Partitions are counted in several `passes`, and only
    one pass's n-grams are on disk at a time.
    """

    block_words: int = 2**20
    partition_grams: int = 2**21
    passes: int = 4
    fan_in: int = 2**16

    def __post_init__(self):
        if (
            min(self.block_words, self.partition_grams, self.passes) < 1
            or self.fan_in < 2
        ):
            raise ValueError(
                "block_words, partition_grams and passes must be positive, and fan_in at least 2"
            )


def compute_backoff_scores(
    documents: DataFrame,
    order: int = 3,
    backoff: float = 0.4,
    counted: Column | None = None,
    batching: BatchConfig = BatchConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Score each document with a leave-one-out stupid-backoff language model.

    Words are case-insensitive runs of letters and digits, and n-grams are identified by 64-bit hashes.
    A word's score is the count of the longest matching n-gram ending at that word (up to `order` words), divided
    by the count of its context, and multiplied by `backoff` for each longer n-gram that was not found. The context
    count of a unigram is the total word count N, and an unknown word gets a unigram score of `backoff` / (N + 1).
    Counts come from the documents where `counted` is true (all by default), excluding the document being scored
    so that it cannot inflate its own score.

    Returns `doc_id`, `n_words`, `unknown_words`, the summed `log10_score`, and `perplexity`. A text that is null
    or has no words scores 0 with a null perplexity. Long texts are not truncated. Each row is treated as a separate
    document, even with a null or duplicate id, so duplicates contribute to each other's scores. Empty input
    returns no rows. Other columns are ignored.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError("order must be positive, and backoff above 0 and at most 1")
    counted = F.lit(True) if counted is None else F.coalesce(counted, F.lit(False))
    texts = documents.select(
        F.col(doc_id).alias("doc_id"),
        counted.alias("counted"),
        utf8(text).alias("text"),
    )
    blocks = texts.mapInArrow(
        lambda batches: _iter_blocks(batches, batching.block_words),
        "documents binary, words long, counted_words long",
    )
    blocks, num_blocks = stage_and_count(
        blocks.withColumn("block", F.monotonically_increasing_id())
    )
    total_words, corpus_words = (
        total or 0
        for total in blocks.agg(F.sum("words"), F.sum("counted_words")).first()
    )

    num_ranges = max(_MIN_RANGES, ceil(total_words / batching.partition_grams))
    counts_by_pass = (
        _count_block_ngrams(blocks, order, range(pass_idx, num_ranges, batching.passes))
        for pass_idx in range(batching.passes)
    )
    joined_counts = union_all(
        _count_in_other_blocks(ngram_counts, num_blocks, batching.fan_in)
        for ngram_counts in counts_by_pass
    )

    def score_group(block: pa.Table, counts: pa.Table) -> pa.Table:
        return _score_block(
            _Block(block["documents"][0]), counts, order, backoff, corpus_words
        )

    score_schema = (
        texts.select("doc_id")
        .schema.add("n_words", "long")
        .add("unknown_words", "long")
    )
    scored = (
        blocks.select("block", "documents")
        .groupBy("block")
        .cogroup(joined_counts.groupBy("block"))
    )
    scored = scored.applyInArrow(score_group, score_schema.add("log10_score", "double"))
    return scored.withColumn(
        "perplexity", F.pow(10, -F.try_divide("log10_score", "n_words"))
    )


class _Block:
    """A block of documents as word hashes. `owner` is each word's document index and `place` its position in it."""

    def __init__(self, cell: pa.Scalar):
        documents = pa.ipc.open_stream(cell.as_buffer()).read_next_batch()
        self.ids = documents["doc_id"]
        self.counted = documents["counted"].to_numpy(zero_copy_only=False)
        self.lengths = documents["words"].value_lengths().to_numpy().astype(np.int64)
        self.words = documents["words"].flatten().dictionary_decode().to_numpy()
        self.owner, self.place = expand_run_lengths(self.lengths)

    def grams(self, order: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (length, last-word indices, n-gram hashes) for each n-gram length up to `order`."""
        hashes = self.words
        for length in range(1, order + 1):
            if length > 1:
                hashes = splitmix64(np.roll(hashes, 1)) + self.words
            end_idx = np.flatnonzero(self.place >= length - 1)
            yield length, end_idx, hashes[end_idx]


def _iter_blocks(
    batches: Iterable[pa.RecordBatch], block_words: int
) -> Iterator[pa.RecordBatch]:
    buffer, buffer_size = [], 0
    for batch in batches:
        for chunk in chunks(batch["text"], min(block_words, 2**20)):
            words = Words(batch["text"][chunk].to_pylist())
            hashes = pa.ListArray.from_arrays(
                pa.array(words.offsets, pa.int32()), words.hashes()
            )
            buffer.append(
                batch[chunk].drop_columns("text").append_column("words", hashes)
            )
            buffer_size += len(words.starts) + len(words.counts)
            if buffer_size >= block_words:
                yield _pack_block(pa.concat_batches(buffer))
                buffer, buffer_size = [], 0
    if buffer:
        yield _pack_block(pa.concat_batches(buffer))


def _pack_block(documents: pa.RecordBatch) -> pa.RecordBatch:
    """Serialize a block as one row. Its documents form one compressed cell, about half the size of their text in Parquet."""
    words = documents["words"]
    encoded_words = pa.ListArray.from_arrays(
        words.offsets, words.values.dictionary_encode()
    )
    block = documents.drop_columns("words").append_column("words", encoded_words)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, block.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as writer:
        writer.write(block)
    counted_words = len(words.filter(documents["counted"]).flatten())
    return pa.record_batch(
        {
            "documents": [sink.getvalue().to_pybytes()],
            "words": [len(words.values)],
            "counted_words": [counted_words],
        }
    )


def _count_block_ngrams(blocks: DataFrame, order: int, range_ids: range) -> DataFrame:
    """Return each block's n-gram counts, sorted by hash, for `range_ids` out of `range_ids.stop` hash ranges."""

    def get_range_id(hashes: np.ndarray) -> np.ndarray:
        return (
            (hashes >> _RANGE_SHIFT) * np.uint64(range_ids.stop) >> _RANGE_SHIFT
        ).astype(np.int32)

    def explode_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, block in zip(
                batch["block"], map(_Block, batch["documents"]), strict=True
            ):
                for length, end_idx, hashes in block.grams(order):
                    selected_idx = np.flatnonzero(
                        get_range_id(hashes) % range_ids.step == range_ids.start
                    )
                    ngrams, counts = _count_hashes(
                        hashes[selected_idx],
                        block.counted[block.owner[end_idx[selected_idx]]],
                    )
                    offsets = find_run_offsets(get_range_id(ngrams))
                    yield pa.record_batch(
                        {
                            "block": pa.repeat(block_id, len(offsets) - 1),
                            "length": np.full(len(offsets) - 1, length, np.int32),
                            "range": get_range_id(ngrams[offsets[:-1]]),
                            "grams": pack_binary_cells(ngrams, offsets),
                            "counts": pack_binary_cells(
                                counts.astype(np.uint32), offsets
                            ),
                        }
                    )

    return blocks.select("block", "documents").mapInArrow(
        explode_ngrams, _NGRAM_COUNTS_SCHEMA
    )


def _count_in_other_blocks(
    ngram_counts: DataFrame, num_blocks: int, fan_in: int, dtype: str = "u4"
) -> DataFrame:
    """Count how often each block's n-grams occur in all other blocks.

    With more than `fan_in` blocks, use a tree aggregation: hash the blocks into bands, recurse on the bands'
    count tables as if they were blocks, then propagate each band's result back to its blocks.
    """

    def build_count_table(band: pa.Table) -> pa.Table:
        ngrams, ngram_idx = np.unique(
            unpack_binary_cells(band["grams"], "u8")[0], return_inverse=True
        )
        counts = np.bincount(
            ngram_idx, unpack_binary_cells(band["counts"], dtype)[0]
        ).astype(np.int64)
        cells = [
            pack_binary_cells(values, np.array([0, len(ngrams)]))
            for values in (ngrams, counts)
        ]
        return pa.table(
            [*band.select(["band", "length", "range"])[:1].columns, *cells],
            [*_KEYS, "grams", "counts"],
        )

    def join_count_table(partition: pa.Table, other_bands: pa.Table | None) -> pa.Table:
        ngrams, offsets = unpack_binary_cells(partition["grams"], "u8")
        local_counts, _ = unpack_binary_cells(partition["counts"], dtype)
        encoded_ngrams = pa.array(ngrams).dictionary_encode()
        ngram_idx = encoded_ngrams.indices.to_numpy()
        totals = np.bincount(ngram_idx, local_counts).astype(np.int64)
        if other_bands is not None:
            totals[
                np.argsort(encoded_ngrams.dictionary.to_numpy())
            ] += unpack_binary_cells(other_bands["counts"], "i8")[0]
        return partition.select(_KEYS).append_column(
            "counts", pack_binary_cells(totals[ngram_idx] - local_counts, offsets)
        )

    if num_blocks <= fan_in:
        partitions = ngram_counts.groupBy("length", "range")
        return stage_compactly(
            partitions.applyInArrow(
                lambda partition: join_count_table(partition, None),
                _JOINED_COUNTS_SCHEMA,
            )
        )
    num_bands = ceil(num_blocks / fan_in)
    by_band = ngram_counts.withColumn(
        "band", F.pmod(F.xxhash64("block"), F.lit(num_bands))
    ).groupBy("band", "length", "range")
    other_band_counts = _count_in_other_blocks(
        by_band.applyInArrow(build_count_table, _NGRAM_COUNTS_SCHEMA),
        num_bands,
        fan_in,
        "i8",
    )
    return stage_compactly(
        by_band.cogroup(other_band_counts.groupBy(_KEYS)).applyInArrow(
            join_count_table, _JOINED_COUNTS_SCHEMA
        )
    )


def _count_hashes(
    hashes: np.ndarray, counted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes and the number of occurrences of each where `counted` is true."""
    ngrams, counts = np.unique(hashes, return_counts=True)
    return ngrams, counts - np.bincount(
        np.searchsorted(ngrams, np.sort(hashes[~counted])), minlength=len(ngrams)
    )


def _score_block(
    block: _Block,
    joined_counts: pa.Table,
    order: int,
    backoff: float,
    corpus_words: int,
) -> pa.Table:
    """Score a block from unigrams upwards: a longer match replaces a word's score, a miss applies the backoff penalty."""
    joined_counts = joined_counts.sort_by("range")
    context_counts = (corpus_words - block.lengths * block.counted)[block.owner]
    word_scores = -np.log10(context_counts + 1)
    for length, end_idx, hashes in block.grams(order):
        counts = np.zeros(len(block.words), np.int64)
        if len(end_idx):
            other_block_counts, _ = unpack_binary_cells(
                joined_counts["counts"].filter(
                    joined_counts["length"].to_numpy() == length
                ),
                "i8",
            )
            counts[end_idx] = _count_in_other_documents(
                hashes, block.owner[end_idx], block.counted, other_block_counts
            )
        matched_idx = np.flatnonzero(counts)
        word_scores[end_idx] += log10(backoff)
        word_scores[matched_idx] = np.log10(
            counts[matched_idx] / context_counts[matched_idx]
        )
        context_counts = np.roll(counts, 1)
        if length == 1:
            unknown_counts = np.bincount(
                block.owner[counts == 0], minlength=len(block.lengths)
            )
    doc_scores = np.bincount(block.owner, word_scores, len(block.lengths)).astype(
        np.float64
    )
    return pa.table(
        {
            "doc_id": block.ids,
            "n_words": block.lengths,
            "unknown_words": unknown_counts,
            "log10_score": doc_scores,
        }
    )


def _count_in_other_documents(
    hashes: np.ndarray,
    doc_idx: np.ndarray,
    counted: np.ndarray,
    other_block_counts: np.ndarray,
) -> np.ndarray:
    """For each n-gram occurrence, return its count in other blocks plus its count in this block's other documents."""
    _, ngram_idx = np.unique(hashes, return_inverse=True)
    sorted_keys = np.sort(ngram_idx << 32 | np.arange(len(ngram_idx)))
    ngram_idx = sorted_keys >> 32
    occurrence_idx = sorted_keys & 0xFFFFFFFF
    doc_idx = doc_idx[occurrence_idx]
    is_counted = counted[doc_idx]
    run_lengths = np.diff(find_run_offsets(ngram_idx, doc_idx))
    corpus_counts = other_block_counts + np.bincount(
        ngram_idx[is_counted], minlength=len(other_block_counts)
    )
    counts = np.empty_like(ngram_idx)
    counts[occurrence_idx] = (
        corpus_counts[ngram_idx] - np.repeat(run_lengths, run_lengths) * is_counted
    )
    return counts
