"""Near-duplicate vector detection using a random-projection forest with spill (Dasgupta and Sinha 2013).

Each tree node splits its vectors by the sign of their projection onto a random direction. Vectors close to
the split go to both children, so near neighbours are rarely separated, and almost never in every tree. A node's
direction is derived from its id, so no tree is stored or broadcast. Vectors are compared within leaves, and
a pair is counted only in its first shared leaf, so links can be counted without materialising the pairs.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement, pairwise, product
from math import erf, log, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireledger.llm.arrays import splitmix64
from hireledger.llm.columns import content_hash
from hireledger.llm.linking import DisjointSets, with_component_ids
from hireledger.llm.tiles import find_oversized_buckets, tiled, rebatch_by_tile
from hireledger.operators.rows import union_all
from hireledger.operators.skew import skewed_join
from hireledger.session import get_shuffle_partitions
from hireledger.storage.scratch import stage, stage_compactly, stage_and_count

_NUM_PROJECTIONS = 1_024
_LEVELS_PER_ROUND = 12
_MAX_ROUNDS = 6
_ELEMENTS_PER_BATCH = 2**18
_ROWS_PER_BATCH = 512


@dataclass(frozen=True)
class ForestConfig:
    """Search parameters for the forest. Increasing `trees` or `spill` improves recall at a higher cost.

    A vector goes to both children if its distance from the split is within `spill` times the maximum link
    distance. With the defaults, a tree separates a pair with cosine similarity 0.98 at 1.3% of its splits, and a
    forest 25 levels deep misses one such pair in 20,000. Nodes are split until they have at most `leaf_rows` rows
    or are too tightly clustered to split. Leaves larger than `chunk_rows` are compared across multiple tasks.

    Deeper trees assign each vector to more leaves. Leaves are compared in passes. Each pass shuffles roughly the
    input vector count, or one chunk per task if that is larger, and frees its disk space before the next starts.
    """

    trees: int = 8
    spill: float = 0.5
    leaf_rows: int = 256
    chunk_rows: int = 4_096
    seed: int = 0


def cluster_embeddings(
    vectors: DataFrame,
    threshold: float = 0.98,
    forest: ForestConfig = ForestConfig(),
    id_col: str = "vec_id",
    embedding_col: str = "embedding",
    within: str | None = None,
) -> DataFrame:
    """Cluster near-duplicate vectors, returning `vec_id`, `n_links`, `component_id` and `kept` for each row.

    Two vectors are linked if their double-precision cosine similarity is at least `threshold` and, when `within`
    is set, they have the same non-null value in that column. `n_links` counts direct links, `component_id` is the
    minimum id in the connected component, and `kept` flags the vector with that id. Identical vectors are
    deduplicated before the search.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked, nor are
    vectors of different dimensions. Every input row is returned, and duplicate rows link to each other. Rows with
    a null id can be linked but are never kept. Empty input gives an empty result. Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    scope = F.col(within) if within else F.lit(0)
    vector = F.col(embedding_col)
    key = F.when(
        scope.isNotNull() & _is_finite_nonzero(vector), content_hash(scope, vector)
    )
    root = F.xxhash64(scope, F.size(vector))
    keyed = vectors.select(
        F.col(id_col).alias("vec_id"),
        key.alias("key"),
        root.alias("root"),
        vector.alias("vector"),
    )

    first_aggs = [F.first(column).alias(column) for column in ("root", "vector")]
    points = keyed.dropna(subset="key").groupBy("key")
    points = points.agg(
        *first_aggs, F.min("vec_id").alias("least_id"), F.count("*").alias("copies")
    )
    points = stage_compactly(points.withColumn("node", F.monotonically_increasing_id()))

    links = _compare_in_leaves(
        points, *_build_forest(points, threshold, forest), threshold, forest
    )
    clusters = with_component_ids(
        points.drop("vector"),
        links.select(F.col("node").alias("a"), F.col("hub").alias("b")),
    )
    clusters = clusters.join(
        links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    n_links = F.col("copies") - 1 + F.coalesce("links", F.lit(0))
    clusters = clusters.select("key", n_links.alias("n_links"), "component_id")

    result = skewed_join(keyed.select("vec_id", "key"), clusters, "key", "left").fillna(
        {"n_links": 0}
    )
    result = result.select(
        "vec_id", "n_links", F.coalesce("component_id", "vec_id").alias("component_id")
    )
    return result.withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))
    )


def _is_finite_nonzero(vector: Column) -> Column:
    return F.forall(vector, lambda value: F.abs(value) < float("inf")) & F.exists(
        vector, lambda value: value != 0
    )


def _build_forest(
    points: DataFrame, threshold: float, forest: ForestConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the leaf assignments (`bucket`) of each point (`node`), and the row `count` of each leaf.

    Each round moves the points of splittable tree nodes down as many levels as balanced splits would require.
    Nodes that are still too large are split again in the next round, so dense regions get deeper trees.
    """
    max_distance = sqrt(2 - 2 * threshold)
    margin = forest.spill * max_distance
    log_shrink_factor = log(2 / (1 + min(erf(margin / sqrt(2)), 0.9)))
    required_levels = F.ceil(
        F.log(2 * F.col("count") / forest.leaf_rows) / log_shrink_factor
    )
    levels = F.least(
        F.greatest(required_levels, F.lit(1)), F.lit(_LEVELS_PER_ROUND)
    ).alias("levels")

    def assign_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directions = {}
        for batch in batches:
            dims = pc.list_value_length(batch["vector"])
            for dim in dims.unique().to_pylist():
                if dim not in directions:
                    directions = {
                        dim: np.random.default_rng(forest.seed).standard_normal(
                            (_NUM_PROJECTIONS, dim)
                        )
                    }
                dim_batch = batch.filter(pc.equal(dims, dim))
                step = _ELEMENTS_PER_BATCH // dim + 1
                for start in range(0, len(dim_batch), step):
                    yield _descend_trees(
                        dim_batch[start : start + step], directions[dim], margin
                    )

    roots = F.array(
        *(
            F.xxhash64("root", F.lit(forest.seed), F.lit(tree))
            for tree in range(forest.trees)
        )
    )
    pending = skewed_join(
        points, stage(points.groupBy("root").count().select("root", levels)), "root"
    )
    pending = pending.withColumn("bucket", F.explode(roots))
    leaves = []
    sizes = []
    needs_split = (F.col("count") > forest.leaf_rows) & (
        F.col("spread") > max_distance**2
    )
    while True:
        pending = pending.select("node", "bucket", "levels", "vector")
        assigned = stage(
            pending.mapInArrow(assign_buckets, "node long, bucket long, next float")
        )
        bucket_stats = assigned.groupBy("bucket").agg(
            F.count("*").alias("count"), F.var_pop("next").alias("spread")
        )
        bucket_stats, num_to_split = stage_and_count(bucket_stats, needs_split)
        sizes.append(bucket_stats)
        if not num_to_split or len(sizes) == _MAX_ROUNDS:
            return union_all([*leaves, assigned.drop("next")]), union_all(sizes)
        buckets_to_split = stage(
            bucket_stats.filter(needs_split).select("bucket", levels)
        )
        assigned = skewed_join(
            assigned.drop("next"), buckets_to_split, "bucket", "left"
        )
        leaves.append(assigned.filter(F.isnull("levels")).drop("levels"))
        pending = assigned.dropna().join(points, "node")


def _normalise_vectors(vectors: pa.Array) -> np.ndarray:
    matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(np.float64)
    # Scale first so that squaring very large or very small elements does not overflow or underflow.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _descend_trees(
    points: pa.RecordBatch, directions: np.ndarray, margin: float
) -> pa.RecordBatch:
    """Return the tree nodes each point reaches after `levels` splits, with its projection for the `next` split."""
    unit_vectors = _normalise_vectors(points["vector"])
    levels = points["levels"].to_numpy()
    rows, buckets = np.arange(len(points)), points["bucket"].to_numpy().view(np.uint64)
    results = []
    for level in range(levels.max() + 1):
        projection = np.einsum(
            "ij,ij->i",
            unit_vectors[rows],
            directions[buckets % np.uint64(len(directions))],
        )
        done = levels[rows] == level
        results.append(
            (
                rows[done],
                buckets[done].view(np.int64),
                projection[done].astype(np.float32),
            )
        )
        child_masks = [~done & (projection <= margin), ~done & (projection > -margin)]
        rows = np.concatenate([rows[mask] for mask in child_masks])
        buckets = np.concatenate(
            [splitmix64(buckets[mask], side) for side, mask in enumerate(child_masks)]
        )
    rows, buckets, projection = map(np.concatenate, zip(*results, strict=True))
    return pa.record_batch(
        {"node": points["node"].take(rows), "bucket": buckets, "next": projection}
    )


def _compare_in_leaves(
    points: DataFrame,
    leaves: DataFrame,
    leaf_sizes: DataFrame,
    threshold: float,
    forest: ForestConfig,
) -> DataFrame:
    """Return a row per `node` and tile with new links: the link count and the local component root (`hub`)."""

    def compare_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in rebatch_by_tile(batches):
            tiles = (
                batch[start:end]
                for start, end in pairwise(offsets.tolist())
                if end - start > 1
            )
            if link_batches := [
                links
                for tile in tiles
                if (links := _find_new_links(tile, threshold)) is not None
            ]:
                yield pa.concat_batches(link_batches)

    leaves_by_node = leaves.groupBy("node").agg(
        F.collect_list("bucket").alias("leaves")
    )
    indexed = stage_compactly(
        points.select("node", "copies", "vector").join(leaves_by_node, "node")
    )
    oversized = find_oversized_buckets(leaf_sizes, forest.chunk_rows)
    num_passes = (
        leaves.count()
        // max(
            points.count(),
            get_shuffle_partitions(points.sparkSession) * forest.chunk_rows,
        )
        or 1
    )

    def run_pass(pass_index: int) -> DataFrame:
        pass_leaves = F.filter(
            "leaves", lambda leaf: F.pmod(leaf, F.lit(num_passes)) == pass_index
        )
        earlier = F.filter("leaves", lambda leaf: leaf < F.col("bucket"))
        entries = (
            indexed.withColumn("bucket", F.explode(pass_leaves))
            .withColumn("earlier", earlier)
            .drop("leaves")
        )
        return stage_compactly(
            tiled(entries, "node", oversized).mapInArrow(
                compare_tiles, "node long, hub long, links long"
            )
        )

    return union_all(map(run_pass, range(num_passes)))


def _find_new_links(tile: pa.RecordBatch, threshold: float) -> pa.RecordBatch | None:
    unit_vectors = _normalise_vectors(tile["vector"])
    copies = tile["copies"].to_numpy()
    components = DisjointSets(len(tile))
    link_counts = np.zeros(len(tile), np.int64)
    for left, right in _iter_block_pairs(tile["side"].to_numpy()):
        is_linked = (unit_vectors[left] @ unit_vectors[right].T >= threshold) & (
            left[:, None] < right
        )
        if is_linked.any():
            for membership in _iter_shared_leaf_matrices(
                tile["earlier"].take(np.concatenate([left, right]))
            ):
                is_linked &= membership[: len(left)] @ membership[len(left) :].T == 0
            left_idx, right_idx = np.nonzero(is_linked)
            components.unite(left[left_idx], right[right_idx])
            link_counts[left] += is_linked @ copies[right]
            link_counts[right] += copies[left] @ is_linked
    if not link_counts.any():
        return None
    result = pa.record_batch(
        {
            "node": tile["node"],
            "hub": tile["node"].take(components.roots()),
            "links": link_counts,
        }
    )
    return result.filter(pa.array(link_counts > 0))


def _iter_block_pairs(side: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split a tile's row indices into small blocks and iterate over the block pairs to compare."""

    def get_blocks(target_side: int) -> list[np.ndarray]:
        rows = np.flatnonzero(side == target_side)
        return [
            rows[start : start + _ROWS_PER_BATCH]
            for start in range(0, len(rows), _ROWS_PER_BATCH)
        ]

    return (
        product(get_blocks(-1), get_blocks(1))
        if side.any()
        else combinations_with_replacement(get_blocks(0), 2)
    )


def _iter_shared_leaf_matrices(leaves: pa.Array) -> Iterator[np.ndarray]:
    """Yield bounded-size row-by-leaf membership matrices for the leaves shared by multiple rows."""
    rows = np.repeat(np.arange(len(leaves)), pc.list_value_length(leaves).to_numpy())
    _, leaf_idx, counts = np.unique(
        leaves.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    rows = rows[is_shared[leaf_idx]]
    columns = (np.cumsum(is_shared) - 1)[leaf_idx[is_shared[leaf_idx]]]
    num_columns = int(is_shared.sum())
    step = _ELEMENTS_PER_BATCH // len(leaves) + 1
    for start in range(0, num_columns, step):
        membership = np.zeros((len(leaves), min(step, num_columns - start)), np.float32)
        in_chunk = (columns >= start) & (columns < start + step)
        membership[rows[in_chunk], columns[in_chunk] - start] = 1
        yield membership
