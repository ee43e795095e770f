"""Weighted PageRank with a fixed number of iterations.

A node's score is the sum of its incoming edge contributions and a base score common to all nodes. The base
is stored as the score of a virtual node, `_ALL_NODES_ID`. Each iteration is then a single join and sum, with
no separate total to collect for teleportation or dangling nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    when,
    zeroifnull,
)

from tallyweir.operators.shaping import union_all
from tallyweir.operators.skew import compute_salt_counts, salted_join
from tallyweir.session import materialize

_ALL_NODES_ID = -1
# Checkpoint scores at this interval to truncate lineage and limit recomputation after an executor is lost.
_ITERATIONS_PER_CHECKPOINT = 5


def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the `score` of each `node` from edges with a `source`, `target` and positive `weight`.

    Scores are initialized uniformly and sum to 1. Dangling nodes distribute their score evenly across all nodes.
    """
    edges = materialize(edges)
    out_weights = edges.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("outflow")
    )
    nodes = materialize(
        nodes.join(out_weights, "node", "left").withColumn(
            "id", monotonically_increasing_id()
        )
    )
    n_nodes = max(nodes.count(), 1)
    transitions = materialize(_build_transitions(nodes, edges, n_nodes, damping))
    salt_counts = compute_salt_counts(transitions, ["source"])

    scores = nodes.sparkSession.range(_ALL_NODES_ID, 0, numPartitions=1).withColumn(
        "score", lit(1 / n_nodes)
    )
    for iteration in range(1, iterations + 1):
        joined = salted_join(
            transitions,
            scores.withColumnRenamed("id", "source"),
            ["source"],
            salt_counts,
            "inner",
        )
        scores = joined.groupBy(col("target").alias("id")).agg(
            F.sum(col("score") * col("share")).alias("score")
        )
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
            scores = materialize(scores)

    base_score = scores.filter(col("id") == _ALL_NODES_ID).select("score").scalar()
    return nodes.join(scores, "id", "left").select(
        "node", (zeroifnull("score") + base_score).alias("score")
    )


def _build_transitions(
    nodes: DataFrame, edges: DataFrame, n_nodes: int, damping: float
) -> DataFrame:
    """Build the transition matrix: the `share` of each `source` id's score sent to each `target` id per iteration."""
    sources = nodes.select(col("node").alias("source"), "id", "outflow")
    targets = nodes.select(col("node").alias("target"), col("id").alias("target_id"))
    indexed_edges = edges.join(sources, "source").join(targets, "target")
    edge_transitions = indexed_edges.select(
        "id", "target_id", damping * col("weight") / col("outflow")
    )
    teleport_prob = when(col("outflow").isNull(), 1.0).otherwise(1 - damping)
    teleport_transitions = nodes.select(
        "id", lit(_ALL_NODES_ID), teleport_prob / n_nodes
    )
    shares = union_all(
        df.toDF("source", "target", "share")
        for df in (edge_transitions, teleport_transitions)
    )
    # Every node's score includes the base score, so its transitions are the sum of all nodes' transitions.
    base_shares = (
        shares.groupBy("target")
        .agg(F.sum("share").alias("share"))
        .withColumn("source", lit(_ALL_NODES_ID))
    )
    return shares.unionByName(base_shares)
