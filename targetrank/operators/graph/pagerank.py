"""Weighted PageRank computed with iterative joins.

Dangling vertices (those with no outgoing weight) distribute their rank uniformly, like the random
jump, so they only scale the result. It is therefore enough to start every vertex with unit mass,
propagate the damped mass along the edges until convergence, and normalise once at the end. Only edges
into non-dangling vertices take part in the iteration. Most evidence edges end at a disease or cell
type, which is dangling, so they are used only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from targetrank.errors import NotConverged
from targetrank.functions.formulas import to_aliased_columns
from targetrank.operators.graph.structure import Graph
from targetrank.operators.joins import lookup
from targetrank.runtime import materialize, materialize_as_parquet

ITERATIONS_PER_CHECKPOINT = 4


def pagerank(
    graph: Graph,
    damping: float = 0.85,
    tolerance: float = 1e-5,
    max_iterations: int = 200,
) -> DataFrame:
    """Return the ``id`` and ``pagerank`` of every vertex, accurate to a relative ``tolerance``.

    The bound holds per vertex: once no vertex receives more than ``tolerance`` units of mass in an
    iteration, all later iterations combined add at most that fraction to any vertex's total.
    """
    out_weights = materialize(
        graph.edges.filter("weight > 0")
        .groupBy("src")
        .agg(
            *to_aliased_columns(
                {"sent": "sum(weight)", "looped": "sum(if(src = dst, weight, 0D))"}
            )
        )
        # Mass on a self-loop forms a geometric series, so sum it in closed form instead of iterating.
        .selectExpr("src", "sent", f"1 / (1 - {damping}D * looped / sent) AS echo")
    )
    edges = lookup(
        graph.edges.filter("weight > 0 AND src != dst"), out_weights, ["src"], "inner"
    )
    edges = edges.selectExpr(
        "src", "dst", f"{damping}D * echo * weight / sent AS share"
    )
    non_dangling_edges = materialize_as_parquet(
        lookup(edges, out_weights.selectExpr("src AS dst"), ["dst"], "left_semi")
    )

    # ``received`` is a vertex's cumulative incoming mass; ``latest`` is the delta from the last iteration.
    inflow = non_dangling_edges.groupBy(F.col("dst").alias("src")).agg(
        *to_aliased_columns({"received": "sum(share)", "latest": "sum(share)"})
    )
    for iteration in range(1, max_iterations + 1):
        inflow = _propagate_rank(non_dangling_edges, inflow)
        if iteration % ITERATIONS_PER_CHECKPOINT == 0 or iteration == max_iterations:
            inflow = materialize(inflow)
            if inflow.filter(F.col("latest") > tolerance).isEmpty():
                break
    else:
        raise NotConverged(
            f"PageRank has not settled after {max_iterations} iterations"
        )

    mass = materialize(
        graph.vertices.selectExpr("id AS src")
        .join(_propagate_rank(edges, inflow), "src", "left")
        .join(out_weights, "src", "left")
        .selectExpr(
            "src AS id", "(1 + coalesce(received, 0)) * coalesce(echo, 1) AS mass"
        )
    )
    total = mass.agg(F.sum("mass")).scalar()
    return mass.select("id", (F.col("mass") / total).alias("pagerank"))


def _propagate_rank(edges: DataFrame, inflow: DataFrame) -> DataFrame:
    inflow_aggs = {
        "received": "sum(share * (1 + coalesce(received, 0)))",
        "latest": "sum(share * coalesce(latest, 0))",
    }
    return (
        lookup(edges, inflow, ["src"])
        .groupBy(F.col("dst").alias("src"))
        .agg(*to_aliased_columns(inflow_aggs))
    )
