"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from targetrank.llm.corpus import stage_to_storage
from targetrank.operators.joins import lookup


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edges ``(a, b)`` to a representative node of its ``component``, ignoring self-loops.

    Each iteration draws a new pseudo-random ordering and maps every node to the minimum of itself and
    its neighbours. On average this shrinks the graph by a constant factor, regardless of its topology.
    """
    edges = stage_to_storage(edges.select("a", "b").filter("a != b"))
    mappings = []
    while not edges.isEmpty():
        adjacency = edges.selectExpr(
            "inline(array(struct(a, b), struct(b AS a, a AS b))) AS (node, neighbour)"
        )
        candidates = adjacency.selectExpr(
            "node", "explode(array(node, neighbour)) AS choice"
        )
        representative = F.min_by("choice", F.xxhash64("choice", F.lit(len(mappings))))
        mapping = stage_to_storage(
            candidates.groupBy("node").agg(representative.alias("component"))
        )
        mappings.append(mapping)
        edges = stage_to_storage(
            _relabel_nodes(_relabel_nodes(edges, "a", mapping), "b", mapping)
            .filter("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
    components = mappings.pop() if mappings else edges.toDF("node", "component")
    for prev_mapping in reversed(mappings):
        components = _relabel_nodes(prev_mapping, "component", components)
    return components


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    new_labels = mapping.select(
        F.col("node").alias(column), F.col("component").alias("renamed")
    )
    return (
        lookup(df, new_labels, [column])
        .withColumn(column, F.coalesce("renamed", column))
        .drop("renamed")
    )
