"""SimHash of weighted terms (Charikar 2002), searched using permuted block tables (Manku et al. 2007)."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireledger.llm.columns import map_text_batches
from hireledger.llm.tiles import find_oversized_buckets, tiled, rebatch_by_tile
from hireledger.llm.words import Words
from hireledger.operators.rows import count_row_occurrences
from hireledger.storage.scratch import stage

BITS = 64

# Frequent words tend to be short and uninformative, so a term's weight grows with its length up to this cap.
_FULL_WEIGHT_CHARS = 8
_BYTE_TO_VOTES = (
    np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) * 2.0 - 1
)


def term_simhash(text_col: Column | str) -> Column:
    """Compute the 64-bit SimHash of a text's terms as a long. Similar texts differ in few bits.

    A term is a case-insensitive run of letters and digits. It votes for the set bits of its hash and against
    the unset bits, with weight `min(length, 8) * (1 + floor(log2(frequency)))`.
    The fingerprint depends on the full text and nothing else. Null texts and texts without terms hash to zero.
    """
    return map_text_batches(_compute_term_simhashes, "long", text_col)


def as_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), BITS // 4, "0"))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching fingerprint bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - F.bit_count(left.bitwiseXOR(right)) / BITS


@dataclass(frozen=True)
class HammingIndex:
    """Index for finding all fingerprints within Hamming distance `radius` of each other.

    The bits are split into `radius + key_blocks` blocks, so neighbouring fingerprints match on at least
    `key_blocks` of them. Each combination of that many blocks is the key of one table, and only fingerprints with
    the same key in a table are compared. More key blocks mean more tables and fewer comparisons.
    Buckets larger than `chunk_rows` are compared across multiple tasks.

    Both search methods read only the long column `fingerprint`. Nulls never match, identical fingerprints
    are deduplicated before the search, and empty input gives an empty result.
    """

    radius: int = 3
    key_blocks: int = 2
    chunk_rows: int = 4_096

    def __post_init__(self):
        if self.radius < 0 or not 1 <= self.key_blocks <= BITS - self.radius:
            raise ValueError(
                f"radius must be 0 or more, key_blocks 1 or more, and their sum at most {BITS}"
            )

    def pairs(self, df: DataFrame) -> DataFrame:
        """Return each distinct pair of fingerprints `a` < `b` within the radius, with its Hamming `distance`."""
        find_matches = partial(
            _iter_matching_pairs, masks=self._masks(), radius=self.radius
        )

        def find_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, offsets in rebatch_by_tile(batches):
                fingerprints = batch["fingerprint"].to_numpy()
                for left, right in find_matches(batch, offsets):
                    a, b = fingerprints[left], fingerprints[right]
                    yield pa.record_batch(
                        {"a": np.minimum(a, b), "b": np.maximum(a, b)}
                    )

        matches = self._tables(_deduplicate_fingerprints(df)).mapInArrow(
            find_pairs, "a long, b long"
        )
        return matches.withColumn(
            "distance", F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
        )

    def neighbour_counts(self, df: DataFrame) -> DataFrame:
        """Return each distinct `fingerprint` with `n_near`, the count of other rows in range, including duplicates."""
        find_matches = partial(
            _iter_matching_pairs, masks=self._masks(), radius=self.radius
        )

        def count_neighbours(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, offsets in rebatch_by_tile(batches):
                copies = batch["copies"].to_numpy()
                n_near = np.zeros(len(batch), np.int64)
                for left, right in find_matches(batch, offsets):
                    n_near[left] += copies[right]
                    n_near[right] += copies[left]
                yield pa.record_batch(
                    {"fingerprint": batch["fingerprint"], "near": n_near}
                ).filter(pa.array(n_near > 0))

        distinct_df = _deduplicate_fingerprints(df)
        partial_counts = self._tables(distinct_df).mapInArrow(
            count_neighbours, "fingerprint long, near long"
        )
        counts = partial_counts.union(
            distinct_df.select("fingerprint", F.col("copies") - 1)
        )
        return counts.groupBy("fingerprint").agg(F.sum("near").alias("n_near"))

    def _masks(self) -> np.ndarray:
        """Return the bitmask that selects each table's key blocks."""
        num_blocks = self.radius + self.key_blocks
        masks = [
            2**end - 2**start
            for start, end in pairwise(
                BITS * i // num_blocks for i in range(num_blocks + 1)
            )
        ]
        return np.array(
            [sum(key_masks) for key_masks in combinations(masks, self.key_blocks)],
            np.uint64,
        )

    def _tables(self, distinct_df: DataFrame) -> DataFrame:
        table_keys = F.array(
            *(
                F.col("fingerprint").bitwiseAND(mask)
                for mask in self._masks().view(np.int64).tolist()
            )
        )
        entries = distinct_df.select(
            "*", F.posexplode(table_keys).alias("table", "leading")
        )
        entries = entries.withColumn("bucket", F.xxhash64("table", "leading")).drop(
            "leading"
        )
        return tiled(
            entries,
            "fingerprint",
            find_oversized_buckets(entries.groupBy("bucket").count(), self.chunk_rows),
        )


def _iter_matching_pairs(
    batch: pa.RecordBatch, offsets: np.ndarray, masks: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield matching row indices within each tile at lag 1, 2, etc. A pair counts only in its first matching table."""
    fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
    table = batch["table"].to_numpy()
    side = batch["side"].to_numpy()
    tile_ends = np.repeat(offsets[1:], np.diff(offsets))
    rows = np.arange(len(batch))
    for lag in count(1):
        rows = rows[rows + lag < tile_ends[rows]]
        if not len(rows):
            return
        left = rows[
            np.bitwise_count(fingerprints[rows] ^ fingerprints[rows + lag]) <= radius
        ]
        right = left + lag
        first_table = (
            (fingerprints[left] ^ fingerprints[right])[:, None] & masks == 0
        ).argmax(axis=1)
        should_emit = (
            (table[left] == first_table)
            & (table[right] == first_table)
            & (side[left] + side[right] == 0)
        )
        if should_emit.any():
            yield left[should_emit], right[should_emit]


def _deduplicate_fingerprints(df: DataFrame) -> DataFrame:
    return stage(count_row_occurrences(df.select("fingerprint").dropna()))


def _compute_term_simhashes(texts: list[bytes]) -> pa.Array:
    words = Words(texts)
    term_ids, unique_word_idx = words.kinds()
    starts = words.starts[unique_word_idx]
    ends = words.ends[unique_word_idx]
    hashes = words.span_hashes(starts, ends)
    lengths = np.minimum(ends - starts, _FULL_WEIGHT_CHARS)

    text_term_keys, term_frequency = np.unique(
        words.owners() << 32 | term_ids, return_counts=True
    )
    text_idx = text_term_keys >> 32
    term_idx = text_term_keys & 0xFFFFFFFF
    weights = lengths[term_idx] * np.frexp(term_frequency)[1]

    # Sum the weights by hash byte value first, so the votes for all eight bits of a byte are computed at once.
    votes = [
        np.bincount(256 * text_idx + byte, weights, 256 * len(texts)).reshape(-1, 256)
        @ _BYTE_TO_VOTES
        for byte in hashes[term_idx].view(np.uint8).reshape(-1, BITS // 8).T
    ]
    return pa.array(np.packbits(np.hstack(votes) > 0).view(np.int64))
