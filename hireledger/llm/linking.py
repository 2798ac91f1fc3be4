"""Group linked near-duplicates into connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireledger.graphs.components import connected_components
from hireledger.operators.skew import skewed_join
from hireledger.storage.scratch import stage


class DisjointSets:
    """Union-find over the rows of one tile, so a task can emit one link per row instead of one per pair."""

    def __init__(self, size: int):
        self._parent = np.arange(size)

    def roots(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        while True:
            parents = self._parent[indices]
            grandparents = self._parent[parents]
            if np.array_equal(parents, grandparents):
                return parents
            self._parent[indices] = grandparents

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        while len(left):
            left, right = self.roots(left), self.roots(right)
            roots_differ = left != right
            left = left[roots_differ]
            right = right[roots_differ]
            np.minimum.at(
                self._parent, np.maximum(left, right), np.minimum(left, right)
            )


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `component_id` to nodes (`node`, `least_id`): the minimum `least_id` reachable via edges (`a`, `b`)."""
    labelled = stage(
        nodes.select("node", "least_id").join(connected_components(edges), "node")
    )
    min_ids = labelled.groupBy("label").agg(F.min("least_id").alias("component_id"))
    component_ids = skewed_join(labelled, min_ids, "label").select(
        "node", "component_id"
    )
    return nodes.join(component_ids, "node", "left").withColumn(
        "component_id", F.coalesce("component_id", "least_id")
    )
