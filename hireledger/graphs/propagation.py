"""Propagate values along the edges (`src`, `dst`, `weight`) of a directed graph until convergence.

Nodes are hash-partitioned into blocks, with the block count derived from `spark.hireledger.edgesPerTask`.
In each iteration a task solves one block over its internal edges, then a join propagates the values along
cross-block edges. A graph that fits in one block needs only one iteration.
"""

import heapq
import math
from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireledger.operators.skew import skewed_join
from hireledger.session import EDGES_PER_TASK, register_module_by_value
from hireledger.storage.scratch import stage

register_module_by_value(__name__)

_UNREACHABLE_COST = 2**62


class _PartitionedGraph:
    def __init__(self, edges: DataFrame):
        self.count = max(
            1, math.ceil(edges.count() / EDGES_PER_TASK.get(edges.sparkSession))
        )
        self.nodes = edges.select(
            F.explode(F.array("src", "dst")).alias("node")
        ).distinct()
        is_internal = self._of("src") == self._of("dst")
        self._inner = (
            edges.where(is_internal)
            .withColumn("block", self._of("dst"))
            .groupBy("block")
        )
        self._crossing = edges.where(~is_internal)

    def _of(self, node_col: str) -> Column:
        return F.pmod(F.xxhash64(node_col), F.lit(self.count))

    def settle(
        self,
        node_values: DataFrame,
        solver: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
    ) -> DataFrame:
        """Apply `solver` to each block's node values and internal edges, and return the updated values."""
        blocks = node_values.withColumn("block", self._of("node"))
        return (
            blocks.groupBy("block")
            .cogroup(self._inner)
            .applyInPandas(solver, blocks.schema)
            .drop("block")
        )

    def carried_across(self, node_values: DataFrame) -> DataFrame:
        """Join each cross-block edge to the values of its source node."""
        return skewed_join(
            self._crossing, node_values.withColumnRenamed("node", "src"), "src"
        )


def compute_pagerank(
    edges: DataFrame, follow: float, tolerance: float = 1e-10
) -> DataFrame:
    """Compute the PageRank (`share`) of each `node`, its stationary probability under a random walk.

    `follow` is the damping factor: the walk takes an edge with probability `follow` times its weight, and
    otherwise teleports to a random node. A node's outgoing weights, if any, must sum to 1. Scores are the
    normalized expected visit counts of walks that start once at every node and stop at their first teleport.
    `edges` is scanned multiple times.
    """

    def accumulate_visits(nodes: pd.DataFrame, inner: pd.DataFrame) -> pd.DataFrame:
        index = pd.Index(nodes.node)
        src = index.get_indexer(inner.src)
        dst = index.get_indexer(inner.dst)
        transition_prob = inner.weight.to_numpy()
        visits = residual = nodes.visits.to_numpy()
        while residual.sum() > tolerance * visits.sum() / 100:
            residual = np.bincount(
                dst, residual[src] * transition_prob * follow, len(nodes)
            )
            visits = visits + residual
        return nodes.assign(visits=visits)

    graph = _PartitionedGraph(edges)
    incoming_visits = initial_visits = graph.nodes.withColumn("visits", F.lit(1.0))
    total = 0.0
    while True:
        visits = stage(graph.settle(incoming_visits, accumulate_visits))
        # Visit counts never decrease, so the increase in their total equals the L1 change.
        previous_total = total
        total = visits.agg(F.sum("visits")).first()[0]
        if graph.count == 1 or total - previous_total <= tolerance * total:
            return visits.select(
                "node", (F.col("visits") / F.lit(total)).alias("share")
            )
        contributions = graph.carried_across(visits).select(
            "dst", F.col("visits") * F.col("weight") * follow
        )
        incoming_visits = (
            initial_visits.union(contributions)
            .groupBy("node")
            .agg(F.sum("visits").alias("visits"))
        )


def _relax_block(nodes: pd.DataFrame, inner: pd.DataFrame) -> pd.DataFrame:
    """Run multi-source Dijkstra within a block, seeding every node with its current cost."""
    adjacency = defaultdict(list)
    for src, dst, weight in zip(inner.src, inner.dst, inner.weight, strict=True):
        adjacency[src].append((dst, weight))
    queue = sorted(zip(nodes.cost, nodes.hops, nodes.node, strict=True))
    best = {}
    while queue:
        cost, hops, node = heapq.heappop(queue)
        if node not in best:
            best[node] = cost, hops
            for dst, weight in adjacency[node]:
                heapq.heappush(queue, (cost + weight, hops + 1, dst))
    costs, hop_counts = zip(*(best[node] for node in nodes.node), strict=True)
    return nodes.assign(cost=costs, hops=hop_counts)


def find_shortest_paths(edges: DataFrame, origin: int | str | None) -> DataFrame:
    """Return the minimum `cost`, and the fewest `hops` at that cost, for each `node` reachable from `origin`.

    Weights must be positive integers. `edges` is scanned multiple times.
    """
    graph = _PartitionedGraph(edges)
    is_reachable = F.col("cost") < _UNREACHABLE_COST
    initial_cost = F.when(F.col("node") == origin, 0).otherwise(_UNREACHABLE_COST)
    distances = graph.nodes.select(
        "node", initial_cost.alias("cost"), F.lit(0).alias("hops")
    )
    if graph.count == 1:
        return graph.settle(distances, _relax_block).where(is_reachable)
    while True:
        relaxed = stage(graph.settle(distances, _relax_block))
        cross_block_paths = graph.carried_across(relaxed.where(is_reachable)).select(
            "dst", F.col("cost") + F.col("weight"), F.col("hops") + 1, F.lit(True)
        )
        candidates = (
            relaxed.withColumn("improved", F.lit(False))
            .union(cross_block_paths)
            .groupBy("node")
        )
        best = stage(
            candidates.agg(F.min(F.struct("cost", "hops", "improved")).alias("best"))
        )
        if best.where("best.improved").isEmpty():
            return relaxed.where(is_reachable)
        distances = best.select("node", "best.cost", "best.hops")
