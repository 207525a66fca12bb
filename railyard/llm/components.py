"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard.llm.steps import stored

ONE_TASK_EDGES = 4_000_000


def components(edges: DataFrame, one_task_edges: int = ONE_TASK_EDGES) -> DataFrame:
    """For every node on an edge (`a`, `b`), the smallest node it is connected with.

    Returns `node` and `component`. A graph of at most `one_task_edges` edges is solved by
    one task, in 16 bytes for each. For a larger one, each round hangs every neighbour of a node on the
    smallest one, first the larger neighbours, then the smaller, until only stars are
    left; the number of rounds grows with the logarithm of the longest path. Rows
    with a null end are ignored; repeated edges and loops change nothing.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    if edges.count() <= one_task_edges:
        return edges.coalesce(1).groupBy().applyInArrow(_solve, "node long, component long")
    while not _only_stars(edges):
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        parents = large.groupBy("a").agg(F.min("b").alias("m"))
        ends = F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))
        edges = stored(large.join(parents, "a").select(F.explode(ends).alias("e")).select("e.*").where("a <> b").distinct(), "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select(F.col("b"), F.col("b")).distinct())


def _solve(table: pa.Table) -> pa.Table:
    """Every node takes its neighbours' smallest label, then the label of its label, until nothing changes."""
    ends = np.concatenate([table["a"].to_numpy(), table["b"].to_numpy()])
    nodes, place = np.unique(ends, return_inverse=True)
    a, b = place.reshape(2, -1)
    label = np.arange(len(nodes))
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], least)
        np.minimum.at(new, label[b], least)
        new = new[new]
        if (new == label).all():
            return pa.table({"node": nodes, "component": nodes[label]})
        label = new


def _only_stars(edges: DataFrame) -> bool:
    """Whether every node with a smaller neighbour has just that one neighbour."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("below")),
                                          F.struct(F.col("b").alias("node"), F.lit(0).alias("below")))).alias("e")).select("e.*")
    nodes = ends.groupBy("node").agg(F.sum("below").alias("below"), F.min("below").alias("least"))
    return nodes.where("below > 1 or below = 1 and least = 0").isEmpty()
