"""Connected components by iterative randomised graph contraction, similar to Boruvka's algorithm.

Each iteration assigns every node a random rank and points it at its lowest-ranked neighbour. Following the
pointers leads, usually within a few hops, to a two-node cycle, and all nodes that reach that cycle are merged. A
star collapses in one iteration and a chain shrinks to about a quarter of its length, so n nodes take O(log n)
iterations, each cheaper than the last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.operators.skew import lookup_join
from stayledger.sources.scratch import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with an arbitrary ``component`` label, given edges ``(a, b)`` with no self-loops."""
    edges = materialise(edges.select("a", "b"))
    contractions = []
    while not edges.isEmpty():
        labels = materialise(_contract_graph(edges, seed=len(contractions)))
        contractions.append(labels)
        edges = materialise(_contract_edges(edges, labels))

    # Propagate labels back from the smallest graph to keep the total work linear in the size of the input graph.
    final_labels = contractions.pop() if contractions else edges.toDF("node", "label")
    for labels in reversed(contractions):
        final_labels = _relabel(labels, "label", final_labels, spread_by="node")
    return final_labels.select("node", F.col("label").alias("component"))


def _contract_graph(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to a merge ``label``: the smaller of the node ids three and four pointer hops away."""
    pointers = materialise(
        edges.select(F.stack(F.lit(2), "a", "b", "b", "a").alias("node", "neighbour"))
        .groupBy("node")
        .agg(F.min_by("neighbour", F.xxhash64("neighbour", F.lit(seed))).alias("far"))
    )
    paths = pointers.withColumn("near", F.col("node"))
    for _ in range(2):
        endpoints = paths.select(
            F.col("node").alias("start"), F.col("far").alias("node")
        )
        paths = lookup_join(endpoints, paths, "node", spread_by="start").select(
            F.col("start").alias("node"), "near", "far"
        )
    return paths.select("node", F.least("near", "far").alias("label"))


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Relabel both endpoints of each edge, then drop self-loops and duplicate edges."""
    relabelled = edges.withColumn("edge", F.xxhash64("a", "b"))
    for endpoint in ("a", "b"):
        relabelled = _relabel(
            relabelled, endpoint, labels, spread_by="edge", like=edges
        )
    remaining = relabelled.where(F.col("a") != F.col("b"))
    return remaining.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _relabel(
    df: DataFrame,
    column: str,
    labels: DataFrame,
    *,
    spread_by: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Replace the node ids in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    label_lookup = labels.select(
        F.col("node").alias(column), F.col("label").alias("_label")
    )
    joined = lookup_join(
        df, label_lookup, column, "left", spread_by=spread_by, like=like
    )
    return joined.withColumn(column, F.coalesce("_label", column)).select(*df.columns)
