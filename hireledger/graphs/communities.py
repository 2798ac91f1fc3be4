"""Community detection: find groups of nodes with more internal edge weight than expected by chance.

Implements the Louvain method (Blondel et al. 2008) with synchronous moves. Each sweep uses a few joins to move
nodes to the neighbouring community with the highest modularity gain. After several sweeps each community is
contracted to one node, and the process repeats on the coarsened graph until no move improves modularity. The same
code path is used for all graph sizes.
"""

from collections.abc import Iterator
from itertools import count, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireledger.graphs.shrinking import (
    symmetrize_edges,
    compute_degrees,
    contract_graph,
    uncoarsen_labels,
    to_undirected,
)
from hireledger.operators.skew import skewed_join
from hireledger.storage.scratch import stage, stage_and_count

_SWEEPS_PER_LEVEL = 4


def detect_communities(edges: DataFrame) -> DataFrame:
    """Assign each `node` a deterministic community `label` by greedily optimizing modularity."""
    edges = stage(to_undirected(edges))
    level_mappings = []
    sweep_ids = count()
    total_degree = 2.0 * (edges.agg(F.sum("weight")).first()[0] or 1)
    while (leaders := _optimize_level(edges, total_degree, sweep_ids)) is not None:
        level_mappings.append(leaders)
        edges = stage(to_undirected(contract_graph(edges, leaders)))
    return uncoarsen_labels(
        compute_degrees(edges).select("node", F.col("node").alias("label")),
        level_mappings,
    )


def _optimize_level(
    edges: DataFrame, total_degree: float, sweep_ids: Iterator[int]
) -> DataFrame | None:
    """Run one level's sweeps and map each `node` to its community `leader`. Return None if no node has a move."""
    adjacency = symmetrize_edges(edges).filter(F.col("node") != F.col("neighbour"))
    singletons = nodes = compute_degrees(edges).withColumn("leader", F.col("node"))
    for sweep_id in islice(sweep_ids, _SWEEPS_PER_LEVEL):
        updated, movable_count = stage_and_count(
            _run_local_move_sweep(nodes, adjacency, total_degree, sweep_id),
            F.col("restless"),
        )
        if not movable_count:
            break
        nodes = updated
    return None if nodes is singletons else nodes.select("node", "leader")


def _run_local_move_sweep(
    nodes: DataFrame, adjacency: DataFrame, total_degree: float, sweep_id: int
) -> DataFrame:
    """Move about half of the nodes to their best community, and flag all that had a better one as `restless`.

    A hash selects the active half and the next sweep uses the other, so two nodes cannot swap indefinitely.
    """
    memberships = nodes.select(
        F.col("node").alias("neighbour"), F.col("leader").alias("option")
    )
    community_edges = skewed_join(adjacency, memberships, "neighbour").select(
        "node", "option", "weight"
    )
    community_weights = (
        community_edges.union(memberships.select("*", F.lit(0)))
        .groupBy("node", "option")
        .agg(F.sum("weight").alias("tie"))
    )
    volumes = nodes.groupBy(F.col("leader").alias("option")).agg(
        F.sum("degree").alias("volume")
    )
    candidates = skewed_join(community_weights, nodes, "node", keys_from=adjacency)
    candidates = skewed_join(candidates, volumes, "option", keys_from=community_edges)

    is_current = F.col("option") == F.col("leader")
    volume_without_node = F.col("volume") - F.when(
        is_current, F.col("degree")
    ).otherwise(0)
    gain = F.col("tie") * total_degree - volume_without_node.cast("double") * F.col(
        "degree"
    )
    best = F.max(F.struct(gain, is_current, "option"))
    best_moves = candidates.groupBy("node", "degree", "leader").agg(
        best.option.alias("wish")
    )
    is_active = (F.xxhash64(F.lit(sweep_id // 2), "node") < 0) == bool(sweep_id % 2)
    leader = F.when(is_active, F.col("wish")).otherwise(F.col("leader"))
    return best_moves.select(
        "node",
        "degree",
        leader.alias("leader"),
        (F.col("wish") != F.col("leader")).alias("restless"),
    )
