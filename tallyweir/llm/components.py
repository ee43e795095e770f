"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from tallyweir.llm.scratch import stored
from tallyweir.operators.lookup import LookupTable
from tallyweir.operators.shaping import union_all
from tallyweir.session import materialize


@stored
def component_roots(links: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node reachable via `links` (node, other). Roots are omitted.

    Each iteration attaches every node to its smallest neighbour and contracts the resulting trees,
    which at least halves the graph every two iterations. High-degree nodes do not cause skew, because
    their edges are only processed in partial aggregations and salted lookups.
    """
    forests = []
    while not (links := materialize(_orient_edges(links))).isEmpty():
        forest = _compress_paths(
            links.groupBy("node").agg(F.min("other").alias("root"))
        )
        forests.append(forest.rows)
        relabeled = forest.join(links).select(
            col("root").alias("other"), col("other").alias("node")
        )
        links = forest.join(relabeled).select(
            coalesce("root", "node").alias("node"), "other"
        )
    if len(forests) > 1:
        return _compress_paths(union_all(forests)).rows
    return forests[0] if forests else links.toDF("node", "root")


def _orient_edges(links: DataFrame) -> DataFrame:
    endpoints = [
        greatest("node", "other").alias("node"),
        least("node", "other").alias("other"),
    ]
    return links.filter(col("node") != col("other")).select(*endpoints)


def _compress_paths(parents: DataFrame) -> LookupTable:
    """Map every node in a forest to its root by pointer jumping, three edges at a time, until convergence."""
    forest = LookupTable(parents, ["node"])
    while True:
        ancestors = forest.rows.select(
            col("node").alias("origin"), col("root").alias("node")
        )
        for _ in range(2):
            next_hop = [
                coalesce("root", "node").alias("node"),
                col("root").isNotNull().alias("moved"),
            ]
            ancestors = forest.join(ancestors).select("origin", *next_hop)
        ancestors = materialize(ancestors)
        forest = LookupTable(
            ancestors.select("origin", "node").toDF("node", "root"),
            ["node"],
            stored=True,
        )
        if ancestors.filter("moved").isEmpty():
            return forest
