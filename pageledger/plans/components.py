"""Join-based connected components, with an iteration count logarithmic in the length of the longest path."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageledger.plans.lookups import Lookup, fits_broadcast, estimate_row_bytes
from pageledger.plans.scratch import materialize, materialize_with_metrics


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with its ``component``: the smallest node connected to it.

    Every node points to a parent no greater than itself. In each iteration, a node proposes its parent to its
    neighbours' parents, which merges trees (hooking), and then points to its grandparent, which halves their depth
    (shortcutting). See Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected Components", 2019.
    """
    src_col, dst_col = edges.columns
    symmetric_edges = materialize(
        edges.select(
            F.stack(F.lit(2), src_col, dst_col, dst_col, src_col).alias(
                "node", "neighbour"
            )
        )
    )
    parents = Lookup.of(
        symmetric_edges.groupBy("node").agg(
            F.least("node", F.min("neighbour")).alias("parent")
        )
    )
    while True:
        updated = _update_parents(symmetric_edges, parents)
        materialized, metrics = materialize_with_metrics(
            updated,
            moves=F.count_if("moved"),
            size=F.sum(estimate_row_bytes(updated.schema)),
        )
        parents = Lookup(
            materialized.drop("moved"),
            fits_broadcast(edges.sparkSession, metrics["size"]),
            parents.count,
        )
        if not metrics["moves"]:
            return parents.rows.withColumnRenamed("parent", "component")


def _update_parents(edges: DataFrame, parents: Lookup) -> DataFrame:
    hooks = (
        edges.join(parents.join_side, "node")
        .join(parents.join_side.toDF("neighbour", "offer"), "neighbour")
        .filter(F.col("offer") < F.col("parent"))
        .select(F.col("parent").alias("node"), "offer")
    )
    shortcuts = parents.rows.join(parents.join_side.toDF("parent", "offer"), "parent")
    return (
        shortcuts.unionByName(hooks, allowMissingColumns=True)
        .groupBy("node")
        .agg(F.min("offer").alias("best"), F.min("parent").alias("before"))
        .select(
            "node",
            F.col("best").alias("parent"),
            (F.col("best") < F.col("before")).alias("moved"),
        )
    )
