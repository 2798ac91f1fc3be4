"""Near-duplicate detection using SimHash fingerprints of word shingles and a pivot distance table.

By the triangle inequality, if two fingerprints are within Hamming distance r, their distances to any pivot
differ by at most r. Comparing distances to many fixed pivots therefore prunes almost every pair (Micó et al. 1994).
The first pivots partition the fingerprints into overlapping cells across the cluster, the next ones split each
cell within its task, and all of them filter the remaining candidate pairs, which are then verified.
The search has no false negatives.
"""

from collections.abc import Iterable, Iterator
from itertools import combinations_with_replacement, islice, pairwise
from math import ceil, comb, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from hireledger.llm.columns import content_hash, map_text_batches
from hireledger.llm.linking import DisjointSets, with_component_ids
from hireledger.llm.tiles import find_oversized_buckets, tiled, rebatch_by_tile
from hireledger.operators.skew import skewed_join
from hireledger.storage.scratch import stage, stage_compactly, stage_and_count

SEED = 42

# The rows of a Hadamard matrix. Any two differ in half their bits, so distances to them are uncorrelated.
PIVOTS = np.array(
    [sum((row & bit).bit_count() % 2 << bit for bit in range(64)) for row in range(64)],
    np.uint64,
)

_MIN_PARTITION_PIVOTS = 6
_PIVOT_FILTER_ROWS = 384
_PIVOTS_PER_BATCH = 8
_SHINGLES_PER_BATCH = 2**16


def shingle_simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Return the text's SimHash as a long. A bit is set if over half of the shingles' XXH64 hashes have it set.

    The text is split on ASCII whitespace and A-Z is lowercased. A shingle is `shingle_words` words joined by
    spaces, or all words of a shorter text. Repeated shingles count each time. Null or blank text hashes to zero.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    def compute_fingerprints(texts: list[bytes]) -> pa.Array:
        bits = np.array(
            [_majority_bits(text.lower().split(), shingle_words) for text in texts]
        )
        return pa.array(np.packbits(bits).view(np.int64))

    return map_text_batches(compute_fingerprints, "long", text)


def cluster_by_simhash(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    cell_rows: int = 2**18,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each document's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Documents are connected if their `shingle_simhash` differs in at most `max_distance` bits. Fingerprints are
    deduplicated before the search, and no task compares more than about twice `cell_rows` distinct ones.

    Null, empty and blank texts have fingerprint zero and are clustered normally. Long texts are not truncated.
    Duplicate rows are preserved. Rows with null ids are clustered too, and a component containing only such
    rows has a null `component_id`. Empty input returns no rows. Other columns are ignored.
    """
    members = documents.select(
        F.col(doc_id).alias("id"), shingle_simhash(text, shingle_words).alias("node")
    )
    members = stage(members)
    clustered = skewed_join(
        members, _find_components(members, max_distance, cell_rows), "node"
    )
    return clustered.select(
        F.col("id").alias("doc_id"), F.col("node").alias("fingerprint"), "component_id"
    )


def drop_simhash_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    cell_rows: int = 2**18,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per `cluster_by_simhash` cluster: the one with the smallest id, with all its columns.

    Null ids sort last, and ties are broken by a hash of the text.
    """
    key = content_hash(doc_id, text).alias("key")
    sort_key = F.struct(
        F.isnull(doc_id).alias("unnamed"), F.col(doc_id).alias("doc_id"), key
    )
    members = stage(
        documents.select(
            sort_key.alias("id"), shingle_simhash(text, shingle_words).alias("node")
        )
    )
    canonical_keys = stage_compactly(
        _find_components(members, max_distance, cell_rows)
        .select("component_id.key")
        .distinct()
    )
    rows = documents.select(key, F.struct("*").alias("row")).dropDuplicates(["key"])
    return rows.join(canonical_keys, "key").select("row.*")


def find_near_duplicate_links(
    nodes: DataFrame, node_count: int, max_distance: int, cell_rows: int
) -> DataFrame:
    """Return edges (`a`, `b`) that form the same connected components as all pairs within `max_distance`.

    `nodes` holds `node_count` distinct fingerprints in its `node` column.
    """
    if not 0 <= max_distance <= 64:
        raise ValueError("max_distance must be between 0 and 64")
    near_end, far_start = _split_bounds(max_distance)
    num_pivots = _count_partition_pivots(node_count, max_distance, cell_rows)

    def assign_cells(cells: Column, pivot: Column) -> Column:
        distance = F.bit_count(F.col("node").bitwiseXOR(pivot))
        sides = F.sequence(
            (distance > near_end).cast("long"), (distance >= far_start).cast("long")
        )
        return F.flatten(
            F.transform(
                sides, lambda side: F.transform(cells, lambda cell: 2 * cell + side)
            )
        )

    def find_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in rebatch_by_tile(batches):
            for begin, end in pairwise(offsets):
                cell = batch["node"][begin:end].to_numpy()
                roots = cell[
                    _find_component_roots(
                        cell.view(np.uint64), max_distance, num_pivots
                    )
                ]
                yield pa.record_batch(
                    {"a": cell[cell != roots], "b": roots[cell != roots]}
                )

    pivots = F.lit(PIVOTS[:num_pivots].view(np.int64).tolist()).cast("array<long>")
    cells = nodes.select(
        "node",
        F.explode(
            F.aggregate(pivots, F.lit([0]).cast("array<long>"), assign_cells)
        ).alias("bucket"),
    )
    oversized_buckets = find_oversized_buckets(
        cells.groupBy("bucket").count(), cell_rows
    )
    return tiled(cells, "node", oversized_buckets).mapInArrow(
        find_edges, "a long, b long"
    )


def _find_components(
    members: DataFrame, max_distance: int, cell_rows: int
) -> DataFrame:
    nodes, node_count = stage_and_count(
        members.groupBy("node").agg(F.min("id").alias("least_id"))
    )
    return with_component_ids(
        nodes, find_near_duplicate_links(nodes, node_count, max_distance, cell_rows)
    ).select("node", "component_id")


def _majority_bits(words: list[bytes], shingle_words: int) -> np.ndarray:
    shifted = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted, strict=False))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while hashes := [
        xxh64_intdigest(shingle, SEED)
        for shingle in islice(shingles, _SHINGLES_PER_BATCH)
    ]:
        bit_counts += (
            np.unpackbits(np.array(hashes, np.uint64).view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    return 2 * bit_counts > num_shingles


def _split_bounds(max_distance: int) -> tuple[int, int]:
    """Return the maximum distance in a pivot's near half and the minimum distance in its far half.

    The halves overlap so that every pair within `max_distance` shares at least one of them.
    """
    near_end = 32 + (max_distance - 1) // 2
    return near_end, near_end + 1 - max_distance


def _count_partition_pivots(node_count: int, max_distance: int, cell_rows: int) -> int:
    """Return the number of pivots needed to partition uniformly distributed fingerprints into cells of `cell_rows`.

    Return zero if the overlap between cells would outweigh the benefit of partitioning.
    """
    near_end, far_start = _split_bounds(max_distance)
    fraction = (
        sum(comb(64, distance) for distance in range(max(near_end, 64 - far_start) + 1))
        / 2**64
    )
    if 2 * fraction**2 >= 1:
        return 0
    return max(
        _MIN_PARTITION_PIVOTS,
        ceil(log(max(node_count, 1) / cell_rows) / -log(fraction)),
    )


def _find_component_roots(
    fingerprints: np.ndarray, max_distance: int, used_pivots: int
) -> np.ndarray:
    """Return, for each fingerprint in a cell, the lowest index in its connected component within that cell."""
    distance_table = np.array(
        [np.bitwise_count(fingerprints ^ pivot) for pivot in PIVOTS], np.int8
    )
    components = DisjointSets(len(fingerprints))
    for rows in _split_cell(distance_table, max_distance, used_pivots):
        blocks = np.array_split(rows, ceil(len(rows) / _PIVOT_FILTER_ROWS))
        for left, right in combinations_with_replacement(blocks, 2):
            left, right = _filter_candidate_pairs(
                distance_table[::-1], left, right, max_distance
            )
            is_match = (
                np.bitwise_count(fingerprints[left] ^ fingerprints[right])
                <= max_distance
            )
            components.unite(left[is_match], right[is_match])
    return components.roots()


def _split_cell(
    distance_table: np.ndarray, max_distance: int, used_pivots: int
) -> Iterator[np.ndarray]:
    """Split a cell at the median distance to each successive pivot, if that reduces the pair count despite overlap."""
    pending = [(np.arange(distance_table.shape[1]), used_pivots)]
    while pending:
        rows, pivot = pending.pop()
        if len(rows) <= _PIVOT_FILTER_ROWS or pivot >= len(distance_table):
            yield rows
            continue
        distances = distance_table[pivot, rows]
        near_end = int(np.median(distances)) + (max_distance - 1) // 2
        halves = [
            rows[distances <= near_end],
            rows[distances > near_end - max_distance],
        ]
        should_split = sum(len(half) ** 2 for half in halves) < 0.9 * len(rows) ** 2
        pending += [
            (part, pivot + 1)
            for part in (halves if should_split else [rows])
            if len(part)
        ]


def _filter_candidate_pairs(
    distance_table: np.ndarray, left: np.ndarray, right: np.ndarray, max_distance: int
) -> tuple[np.ndarray, ...]:
    """Return the index pairs with left < right whose distances to every pivot differ by at most `max_distance`."""
    first_batch, *other_batches = np.split(
        distance_table, len(distance_table) // _PIVOTS_PER_BATCH
    )
    lower_bounds = np.abs(
        first_batch.take(left, axis=1)[:, :, None]
        - first_batch.take(right, axis=1)[:, None, :]
    ).max(axis=0)
    left_idx, right_idx = np.divmod(
        np.flatnonzero(lower_bounds <= max_distance), len(right)
    )
    left, right = left[left_idx], right[right_idx]
    is_candidate = left < right
    for distances in other_batches:
        left = left[is_candidate]
        right = right[is_candidate]
        is_candidate = (
            np.abs(distances[:, left] - distances[:, right]).max(axis=0) <= max_distance
        )
    return left[is_candidate], right[is_candidate]
