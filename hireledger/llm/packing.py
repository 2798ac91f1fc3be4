"""Pack documents into training sequences that each contain the sources in their target proportions."""

from collections.abc import Iterable, Iterator, Mapping
from itertools import pairwise
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireledger.llm.arrays import (
    pack_binary_cells,
    unpack_binary_cells,
    lengths_to_offsets,
    find_run_offsets,
    expand_run_lengths,
)
from hireledger.llm.columns import chunks, content_hash
from hireledger.llm.queues import assign_queue_positions
from hireledger.llm.round_robin import DeficitRoundRobin, compute_turn_offsets
from hireledger.llm.tokens import tokenize_column
from hireledger.operators.ordered import (
    RunningAggregate,
    with_global_running_aggregates,
)
from hireledger.operators.skew import skewed_join
from hireledger.storage.scratch import stage_compactly

_ID_TYPE = np.dtype("<u4")
_PIECE_COLUMNS = ("start", "length", "doc_tokens", "sequence_id", "offset")

# A turn is the span of tokens one document emits in one round. `at` holds the round number, and later the stream offset.
_TURN_DTYPE = np.dtype([("at", "<i8"), ("length", "<i8")])
# These sizes only control batching and do not affect the result. A block is a range of consecutive rounds.
_TOKENS_PER_BATCH = 2**20
_TOKENS_PER_BLOCK = 2**16
_BLOCKS_PER_SLICE = 2**10


def pack_documents(
    documents: DataFrame,
    tokenizer: str | None = None,
    window: int = 2_048,
    end_id: int = 1,
    weights: Mapping[str | None, float] | None = None,
    packet: int = 8,
    seed: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Split documents into pieces that fill sequences of `window` tokens. Only the last sequence may be shorter.

    Each document is encoded with the `tokenizer` file and terminated with `end_id`. Documents are shuffled into
    one queue per source, and deficit round-robin interleaves the queues in packets of `packet` tokens; larger
    packets give longer pieces but less accurate proportions. By default, sources are weighted by token count, so
    all queues are exhausted at the same time. With `weights`, unlisted sources split the smallest given weight in
    proportion to their sizes, and an exhausted queue's share is redistributed to the others. Each source has its
    own queue, quantum and deficit, regardless of the number of sources. A source whose quantum is less than one
    packet per window accumulates credit until it can emit one.

    Each output row is a piece: `length` of the `doc_tokens` token ids of `doc_id`, beginning at `start` and placed
    at `offset` in sequence `sequence_id`. `ids` stores them as little-endian uint32. Every token belongs to exactly
    one piece. Texts are tokenized once, and their token ids are shuffled once.

    A null or empty text produces only `end_id`, and a long text spans multiple sequences. A null source is treated
    like any other. Rows with a null or duplicate id are packed normally, and identical rows are distinguished by
    `copy`. Empty input returns no rows. Other columns are ignored. The result is deterministic for the same rows
    and seed.
    """
    if min(window, packet) < 1 or not all(
        0 < weight < inf for weight in (weights or {}).values()
    ):
        raise ValueError("window, packet and weights must be positive")
    token_ids, dtype = tokenize_column(documents.sparkSession, text, tokenizer, end_id)
    metadata_cols = [
        F.col(doc_id).alias("doc_id"),
        F.col(source).cast("string").alias("source"),
    ]
    tokenized = documents.select(
        *metadata_cols,
        content_hash(doc_id, source, text).alias("key"),
        token_ids.alias("ids"),
    )
    tokenized = stage_compactly(
        tokenized.withColumn(
            "size", F.expr(f"length(ids) div {np.dtype(dtype).itemsize}")
        )
    )

    queue_col = content_hash("source").alias("queue")
    share_col = _source_index(list(weights or {})).alias("share")
    queues = stage_compactly(
        tokenized.groupBy("source")
        .agg(F.sum("size").alias("total"))
        .select(queue_col, share_col, "total")
    )
    share_weights = [*weights.values(), min(weights.values())] if weights else [1]
    tokens_by_share = dict(queues.groupBy("share").agg(F.sum("total")).collect())
    schedule = DeficitRoundRobin(
        [tokens_by_share.get(share_idx, 0) for share_idx in range(len(share_weights))],
        share_weights,
        window,
        packet,
    )

    # Stagger the queues with jitter, or small queues of similar size would all emit in the same round and crowd out large ones.
    jitter = F.pmod(F.xxhash64(F.lit(seed), "queue"), F.lit(2**32)) / 2**32
    queued_docs = stage_compactly(
        assign_queue_positions(tokenized.select("key", "size", queue_col), seed)
    )
    turns = stage_compactly(
        _schedule_turns(
            skewed_join(queued_docs, queues.withColumn("lead", jitter), "queue"),
            schedule,
        )
    )

    def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _split_documents(batch[chunk], dtype, window)
                for chunk in chunks(batch["ids"])
            )

    scheduled_docs = skewed_join(
        stage_compactly(_assign_stream_offsets(turns)),
        tokenized.drop("size").dropDuplicates(["key"]),
        "key",
    )
    placeholder_cols = (F.lit(None).cast("long").alias(name) for name in _PIECE_COLUMNS)
    return scheduled_docs.mapInArrow(
        split_batches,
        scheduled_docs.select(
            "doc_id", "source", "copy", *placeholder_cols, "ids"
        ).schema,
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 2_048, pad_id: int = 0
) -> DataFrame:
    """Concatenate the pieces from `pack_documents` into one row per `sequence_id`.

    `ids` holds the token ids, padded to `window` unless their count, `tokens`, is a power of two. `offsets`
    holds the start of each piece, for masking attention across pieces.
    """
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"), sorted_pieces
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    target_bytes = (
        F.when(F.bit_count("tokens") == 1, F.col("tokens")).otherwise(window)
        * _ID_TYPE.itemsize
    )
    padded_ids = F.rpad(
        concatenated_ids,
        target_bytes.cast("int"),
        F.lit(np.array(pad_id, _ID_TYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        "tokens",
        padded_ids.alias("ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _source_index(sources: list[str | None]) -> Column:
    """Return the index of the row's source in `sources`, or `len(sources)` if it is not listed."""
    cases = (
        F.when(F.col("source").eqNullSafe(source), idx)
        for idx, source in enumerate(sources)
    )
    return F.coalesce(*cases, F.lit(len(sources)))


def _schedule_turns(queued_docs: DataFrame, schedule: DeficitRoundRobin) -> DataFrame:
    """Return one row per document and scheduled `block`, with its `turns` in that block and their total `tokens`."""

    def schedule_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_ids = np.cumsum(batch["size"].to_numpy()) // _TOKENS_PER_BATCH
            for start, end in pairwise(
                find_run_offsets(batch["share"].to_numpy(), chunk_ids)
            ):
                yield _schedule_queue_turns(batch[start:end], schedule)

    schema = "key binary, copy long, queue binary, position long, block long, tokens long, turns binary"
    return queued_docs.sortWithinPartitions("share").mapInArrow(
        schedule_batches, schema
    )


def _schedule_queue_turns(
    documents: pa.RecordBatch, schedule: DeficitRoundRobin
) -> pa.RecordBatch:
    positions, doc_sizes, queue_sizes, jitter = (
        documents[name].to_numpy() for name in ("position", "size", "total", "lead")
    )
    doc_idx, token_offsets, lengths = _split_at_multiples(
        positions, doc_sizes, schedule.packet
    )
    rounds = schedule.round_of(
        documents["share"][0].as_py(),
        token_offsets,
        queue_sizes[doc_idx],
        jitter[doc_idx],
    )
    turn_starts = find_run_offsets(doc_idx, rounds)[:-1]
    turns = np.empty(len(turn_starts), _TURN_DTYPE)
    turns["at"], turns["length"] = rounds[turn_starts], np.add.reduceat(
        lengths, turn_starts
    )

    doc_idx = doc_idx[turn_starts]
    block_ids = turns["at"] // max(1, _TOKENS_PER_BLOCK // schedule.window)
    offsets = find_run_offsets(doc_idx, block_ids)
    block_arrays = (
        block_ids[offsets[:-1]],
        np.add.reduceat(turns["length"], offsets[:-1]),
    )
    doc_metadata = documents.select(["key", "copy", "queue", "position"]).take(
        doc_idx[offsets[:-1]]
    )
    columns = [
        *doc_metadata.columns,
        *map(pa.array, block_arrays),
        pack_binary_cells(turns, offsets),
    ]
    return pa.record_batch(
        columns, [*doc_metadata.schema.names, "block", "tokens", "turns"]
    )


def _assign_stream_offsets(turns: DataFrame) -> DataFrame:
    """Assign stream offsets to each document's `turns`, using a prefix sum across blocks and then within each block."""
    block_totals = turns.groupBy("block").agg(F.sum("tokens").alias("tokens"))
    block_totals = block_totals.withColumn(
        "_slice", F.expr(f"block div {_BLOCKS_PER_SLICE}")
    )
    block_offsets = with_global_running_aggregates(
        block_totals, ["block"], before=RunningAggregate(F.sum, F.col("tokens"))
    ).fillna({"before": 0})
    by_block = (
        turns.drop("tokens")
        .join(block_offsets.drop("tokens"), "block")
        .groupBy("block")
    )
    turns_with_offsets = by_block.applyInArrow(
        _assign_block_offsets, "key binary, copy long, block long, turns binary"
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("block", "turns")))
    return turns_with_offsets.groupBy("key", "copy").agg(
        sorted_turns["turns"].alias("turns")
    )


def _assign_block_offsets(block: pa.Table) -> pa.Table:
    block = block.sort_by([("queue", "ascending"), ("position", "ascending")])
    turns, cell_offsets = unpack_binary_cells(block["turns"], _TURN_DTYPE)
    turns_with_offsets = turns.copy()
    turns_with_offsets["at"] = block["before"][0].as_py() + compute_turn_offsets(
        turns["at"], turns["length"]
    )
    return block.select(["key", "copy", "block"]).append_column(
        "turns", pack_binary_cells(turns_with_offsets, cell_offsets)
    )


def _split_documents(
    documents: pa.RecordBatch, dtype: str, window: int
) -> pa.RecordBatch:
    """Split documents into pieces at turn and window boundaries."""
    token_ids, doc_offsets = unpack_binary_cells(documents["ids"], dtype)
    turns, _ = unpack_binary_cells(documents["turns"].flatten(), _TURN_DTYPE)
    _, stream_offsets, lengths = _split_at_multiples(
        turns["at"], turns["length"], window
    )

    piece_offsets = lengths_to_offsets(lengths)
    doc_idx = np.searchsorted(doc_offsets, piece_offsets[:-1], side="right") - 1
    piece_arrays = (
        piece_offsets[:-1] - doc_offsets[doc_idx],
        lengths,
        np.diff(doc_offsets)[doc_idx],
        *np.divmod(stream_offsets, window),
    )
    doc_metadata = documents.select(["doc_id", "source", "copy"]).take(doc_idx)
    columns = [
        *doc_metadata.columns,
        *map(pa.array, piece_arrays),
        pack_binary_cells(token_ids.astype(_ID_TYPE), piece_offsets),
    ]
    return pa.record_batch(
        columns, [*doc_metadata.schema.names, *_PIECE_COLUMNS, "ids"]
    )


def _split_at_multiples(
    starts: np.ndarray, lengths: np.ndarray, step: int
) -> tuple[np.ndarray, ...]:
    """Split ranges at every multiple of `step` and return each segment's range index, start and length."""
    ends = starts + lengths
    range_idx, segment_idx = expand_run_lengths((ends - 1) // step - starts // step + 1)
    aligned_starts = ((starts // step)[range_idx] + segment_idx) * step
    segment_starts = np.maximum(aligned_starts, starts[range_idx])
    return (
        range_idx,
        segment_starts,
        np.minimum(aligned_starts + step, ends[range_idx]) - segment_starts,
    )
