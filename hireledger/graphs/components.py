"""Connected components by iterative graph contraction.

Each iteration uses joins to merge nodes into a neighbour. Once at most `spark.hireledger.linksPerTask` edges
remain, a single task finishes with union-find. This avoids a long tail of small iterations and produces the
same components.
"""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireledger.graphs.shrinking import (
    symmetrize_edges,
    contract_graph,
    uncoarsen_labels,
    to_undirected,
)
from hireledger.session import LINKS_PER_TASK, register_module_by_value
from hireledger.storage.scratch import stage, stage_and_count

register_module_by_value(__name__)


def connected_components(pairs: DataFrame) -> DataFrame:
    """Assign a component `label` to each `node` connected to another node by the (`a`, `b`) pairs."""
    edges = pairs.withColumn("weight", F.lit(1))
    level_mappings = []
    while True:
        edges, edge_count = stage_and_count(
            to_undirected(edges.where(F.col("a") != F.col("b")))
        )
        if edge_count <= LINKS_PER_TASK.get(pairs.sparkSession):
            labels = edges.groupBy().applyInPandas(
                _union_find, edges.select("a", "b").toDF("node", "label").schema
            )
            return uncoarsen_labels(stage(labels), level_mappings)
        level_mappings.append(stage(_find_min_neighbours(edges, len(level_mappings))))
        edges = contract_graph(edges, level_mappings[-1])


def _find_min_neighbours(edges: DataFrame, level: int) -> DataFrame:
    """Map each node to its `leader`, the minimum of itself and its neighbours.

    The first iteration compares ids, which immediately collapses stars centred on their lowest id. Later
    iterations compare reseeded hashes, so a chain of any length loses a roughly constant fraction of its
    nodes each time and the iteration count is logarithmic.
    """

    def sort_key(node_col: str) -> Column:
        return F.struct(
            (F.xxhash64(F.lit(level), node_col) if level else F.lit(0)),
            F.col(node_col).alias("id"),
        )

    min_key = F.min(F.least(sort_key("node"), sort_key("neighbour")))
    return symmetrize_edges(edges).groupBy("node").agg(min_key.id.alias("leader"))


def _union_find(edges: pd.DataFrame) -> pd.DataFrame:
    parent = {}

    def find_root(node):
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for a, b in sorted(zip(edges.a, edges.b, strict=True)):
        parent[find_root(b)] = find_root(a)
    return pd.DataFrame({"node": list(parent), "label": list(map(find_root, parent))})
