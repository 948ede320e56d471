"""Link prediction from common neighbours, returning the exact top-k partners of each target.

A pair's score is the mean of its Jaccard and Adamic-Adar indices. Diseases and cell types are adjacent to
most of the graph, so enumerating all pairs through them would be quadratic. These *hubs* are handled
separately:

* Pairs are enumerated only through non-hub neighbours, with a tiled join for large groups.
* Each vertex stores its set of hubs, so a pair's shared hubs are the intersection of the two sets.
* For pairs that share only hubs, each target's top candidates are found with prefix filtering and score bounds
  (:mod:`targetrank.operators.graph.similarity`). A partner is pruned only if enough others outrank it, so the
  result is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from targetrank.functions.formulas import to_aliased_columns
from targetrank.operators.graph.similarity import (
    HUB_OVERLAP_FORMULAS,
    PROFILE_COLUMNS,
    find_top_partners_by_hubs,
    link_sort_order,
    with_similarity_measures,
)
from targetrank.operators.graph.structure import Graph, neighbours
from targetrank.operators.joins import lookup, union_by_name, tiled_join
from targetrank.operators.ordering import first_per_key, top_k_per_key
from targetrank.runtime import materialize, materialize_as_parquet

MEASURES = ["jaccard", "adamic_adar", "shared_nodes", "link_score"]
# Limits each vertex to 250 enumerated pairs per neighbour, so the pair count grows linearly with the edge count.
MAX_ENUMERATED_PAIRS = 250_000

_PAIR_KEY = ["target", "partner"]
_ENDPOINT_COLUMNS = ["target_hubs", "target_size", "partner_hubs", "partner_size"]


def find_top_partners(
    graph: Graph,
    partner_type: str,
    known_pairs: DataFrame,
    k: int,
    hub_threshold: int | None = None,
) -> DataFrame:
    """Return the top ``k`` ``partner`` vertices that share a neighbour with each ncRNA ``target``.

    ``known_pairs`` holds the (``target``, ``partner``) pairs to exclude. A neighbour is a hub if it
    connects more than ``hub_threshold`` pairs. The threshold defaults to the total neighbour count of
    all targets and partners, capped at ``MAX_ENUMERATED_PAIRS``.
    """
    adjacency = _build_weighted_adjacency(graph, partner_type)
    hubs = materialize_as_parquet(
        adjacency.groupBy("neighbour", "weight")
        .agg(F.expr("double(count_if(is_target)) * count_if(NOT is_target) AS pairs"))
        .filter(
            F.col("pairs")
            > (
                min(adjacency.count(), MAX_ENUMERATED_PAIRS)
                if hub_threshold is None
                else hub_threshold
            )
        )
        .selectExpr(
            "neighbour",
            "struct(weight, monotonically_increasing_id() AS number) AS hub",
        )
    )
    adjacency = lookup(adjacency, hubs, ["neighbour"])
    endpoints = materialize_as_parquet(
        adjacency.groupBy("id", "is_target", "size").agg(
            F.expr("sort_array(collect_list(hub)) AS hubs")
        )
    )
    # Attach the hub sets to the adjacency rows to avoid another join on the much larger set of pairs.
    non_hub_adjacency = lookup(
        adjacency.filter("hub IS NULL"), endpoints.select("id", "hubs"), ["id"]
    )
    targets = _select_endpoint(non_hub_adjacency, "target", "neighbour", "weight")
    pairs = tiled_join(
        targets,
        _select_endpoint(non_hub_adjacency, "partner", "neighbour"),
        ["neighbour"],
    )
    if not hubs.isEmpty():
        pairs = union_by_name(
            [
                pairs,
                _find_hub_candidates(
                    _select_endpoint(endpoints, "target"),
                    _select_endpoint(endpoints, "partner"),
                    known_pairs,
                    k,
                ),
            ]
        )
    pair_aggs = {
        name: f"max({formula})" for name, formula in HUB_OVERLAP_FORMULAS.items()
    }
    pair_aggs |= {name: f"max({name})" for name in ("target_size", "partner_size")}
    non_hub_aggs = {
        "n_ordinary": "count(weight)",
        "ordinary_sum": "coalesce(sum(weight), 0)",
    }
    candidates = (
        pairs.groupBy(_PAIR_KEY)
        .agg(*to_aliased_columns(pair_aggs | non_hub_aggs))
        .join(known_pairs, _PAIR_KEY, "left_anti")
    )
    scored = with_similarity_measures(candidates).select(*_PAIR_KEY, *MEASURES)
    return top_k_per_key(scored, ["target"], link_sort_order("partner"), k)


def predict_gene_links(
    graph: Graph, k: int = 5, hub_threshold: int | None = None
) -> DataFrame:
    """Return each target's top ``k`` genes, excluding those already linked to it in either direction."""
    genes = graph.vertices.filter("node_type = 'Gene'").selectExpr("id AS partner")
    undirected_edges = graph.edges.selectExpr(
        "stack(2, src, dst, dst, src) AS (target, partner)"
    )
    known_pairs = lookup(undirected_edges, genes, ["partner"], "left_semi")
    return find_top_partners(graph, "Gene", known_pairs, k, hub_threshold).selectExpr(
        "target AS ncrna_id", "position", "partner AS gene", *MEASURES
    )


def predict_disease_links(
    graph: Graph, k: int = 5, hub_threshold: int | None = None
) -> DataFrame:
    """Return the overall top ``k`` target-disease pairs with no edge from the target to the disease.

    Pairs without a shared neighbour score 0 and pad the result in id order.
    """
    diseases = graph.vertices.filter("node_type = 'Disease'").selectExpr(
        "id AS partner"
    )
    edges = graph.edges.selectExpr("src AS target", "dst AS partner")
    known_pairs = lookup(edges, diseases, ["partner"], "left_semi").distinct()
    order = link_sort_order(*_PAIR_KEY)
    top_pairs = find_top_partners(graph, "Disease", known_pairs, k, hub_threshold).drop(
        "position"
    )
    top_pairs = materialize(top_pairs.orderBy(order).limit(k))
    if top_pairs.filter("link_score > 0").count() < k:
        unscored = _first_unlinked_pairs(graph, diseases, known_pairs, k)
        top_pairs = top_pairs.unionByName(unscored, allowMissingColumns=True).fillna(0)
        top_pairs = first_per_key(top_pairs, _PAIR_KEY, [F.desc("shared_nodes")])
    return (
        top_pairs.orderBy(order)
        .limit(k)
        .withColumn("position", F.row_number().over(Window.orderBy(order)))
        .selectExpr(
            "position", "target AS ncrna_id", "partner AS disease_id", *MEASURES
        )
    )


def _select_endpoint(rows: DataFrame, endpoint: str, *columns: str) -> DataFrame:
    """Select the ``target`` or ``partner`` rows, aliasing id, hubs and size for that endpoint."""
    endpoint_rows = rows.filter(F.col("is_target") == (endpoint == "target"))
    return endpoint_rows.selectExpr(
        f"id AS {endpoint}",
        f"hubs AS {endpoint}_hubs",
        f"size AS {endpoint}_size",
        *columns,
    )


def _build_weighted_adjacency(graph: Graph, partner_type: str) -> DataFrame:
    """Return one row per target or partner ``id`` and ``neighbour``, with the neighbour's Adamic-Adar ``weight``."""
    adjacency = materialize(neighbours(graph.edges))
    vertices = materialize_as_parquet(
        adjacency.groupBy("id")
        .agg(*to_aliased_columns({"size": "count(*)", "weight": "1 / log1p(sum(n))"}))
        .join(graph.vertices, "id")
    )
    endpoints = vertices.filter(
        F.col("node_type").isin("ncRNA", partner_type)
    ).selectExpr("id", "size", "node_type = 'ncRNA' AS is_target")
    neighbour_weights = vertices.selectExpr("id AS neighbour", "weight")
    return materialize_as_parquet(
        lookup(
            lookup(adjacency, endpoints, ["id"], "inner"),
            neighbour_weights,
            ["neighbour"],
            "inner",
        )
    )


def _find_hub_candidates(
    targets: DataFrame, partners: DataFrame, known_pairs: DataFrame, k: int
) -> DataFrame:
    """Return a superset of each target's top ``k`` candidates, scored on shared hubs only."""
    partners = partners.filter("size(partner_hubs) > 0")
    # Fetch ``k`` partners per target, plus one for each known pair that may be filtered out later.
    known_counts = (
        lookup(known_pairs, partners, ["partner"], "left_semi")
        .groupBy("target")
        .count()
    )
    targets = materialize_as_parquet(
        targets.filter("size(target_hubs) > 0")
        .join(known_counts, "target", "left")
        .selectExpr(
            "target",
            "target_hubs",
            "target_size",
            f"{k} + coalesce(count, 0) AS needed",
        )
    )
    top_partners = find_top_partners_by_hubs(
        targets.select(PROFILE_COLUMNS).distinct(), partners
    )
    return lookup(targets, top_partners, PROFILE_COLUMNS, "inner").select(
        *_PAIR_KEY, *_ENDPOINT_COLUMNS
    )


def _first_unlinked_pairs(
    graph: Graph, partners: DataFrame, known_pairs: DataFrame, k: int
) -> DataFrame:
    """Return the first ``k`` pairs in id order that are not in ``known_pairs``.

    Only the first ``k`` targets that are not already linked to every partner need to be considered.
    """
    fully_linked = (
        known_pairs.groupBy("target").count().filter(F.col("count") == partners.count())
    )
    targets = graph.vertices.filter("node_type = 'ncRNA'").selectExpr("id AS target")
    first_targets = (
        targets.join(fully_linked, "target", "left_anti").orderBy("target").take(k)
    )
    target_ids = F.lit([row.target for row in first_targets]).cast("array<string>")
    pairs = partners.withColumn("target", F.explode(target_ids))
    return pairs.join(known_pairs, _PAIR_KEY, "left_anti").orderBy(_PAIR_KEY).limit(k)
