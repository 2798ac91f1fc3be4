"""Helpers for undirected edge lists (`a`, `b`, `weight`) and for coarsening them by merging nodes into leaders."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireledger.operators.skew import skewed_join
from hireledger.storage.scratch import stage


def to_undirected(edges: DataFrame) -> DataFrame:
    """Return one edge per node pair, with `a` <= `b` and weights summed over both directions."""
    pairs = edges.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    return pairs.agg(F.sum("weight").alias("weight"))


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions as (`node`, `neighbour`, `weight`)."""
    forward = edges.select(
        F.col("a").alias("node"), F.col("b").alias("neighbour"), "weight"
    )
    return forward.union(edges.select("b", "a", "weight"))


def compute_degrees(edges: DataFrame) -> DataFrame:
    return symmetrize_edges(edges).groupBy("node").agg(F.sum("weight").alias("degree"))


def contract_graph(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint `node` with its `leader`. Edges within a merged node become self-loops."""
    contracted = edges
    for endpoint in ("a", "b"):
        contracted = skewed_join(
            contracted, leaders.toDF(endpoint, "leader"), endpoint, keys_from=edges
        )
        contracted = contracted.withColumn(endpoint, F.col("leader")).drop("leader")
    return contracted


def uncoarsen_labels(
    labels: DataFrame, level_mappings: Sequence[DataFrame]
) -> DataFrame:
    """Propagate each `label` from the coarsest graph back through `level_mappings` to the original nodes."""
    for leaders in reversed(level_mappings):
        labelled = skewed_join(
            leaders, labels.toDF("leader", "label"), "leader", "left"
        )
        labels = stage(
            labelled.select("node", F.coalesce("label", "leader").alias("label"))
        )
    return labels
