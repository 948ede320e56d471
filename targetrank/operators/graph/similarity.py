"""Link scoring and exact top-k partner search over shared hubs, without enumerating all pairs.

Implements a top-k set similarity join (Xiao, Wang, Lin and Shang, 2009) with adaptive prefix lengths (Wang, Li
and Feng, 2012). Hubs are ordered from rare to common, and vertices are grouped by *prefix*, their first shared
hubs. Groups with few pairs per member are enumerated directly. In larger groups:

* Scores of partners that share only the prefix vary only with degree, so just the lowest-degree ones are needed.
* Pairs that share more hubs are revisited in smaller groups, with the prefix extended by one hub.
* A vertex is pruned unless its remaining hubs could still raise a pair to the k-th best score found so far.

If the hub sets are so dense that extending prefixes costs more than the pairs it avoids, the search falls back to
enumerating pairs with a tiled join. These choices affect only the cost, never the result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from targetrank.functions.formulas import round_half_up, to_aliased_columns
from targetrank.operators.joins import lookup, union_by_name, tiled_join
from targetrank.operators.ordering import top_k_per_key
from targetrank.runtime import materialize_as_parquet

# Targets with the same hubs, degree and required partner count share a profile, which is searched only once.
PROFILE_COLUMNS = ["target_hubs", "target_size", "needed"]
# Sort and join profiles on a surrogate key, since comparing hub arrays costs far more than scoring a pair.
_PROFILE_COLUMNS_WITH_ID = ["profile", *PROFILE_COLUMNS]
PARTNER_COLUMNS = ["partner", "partner_hubs", "partner_size"]
HUB_OVERLAP_FORMULAS = {
    "n_hubs": "size(array_intersect(target_hubs.number, partner_hubs.number))",
    "hub_sum": """aggregate(target_hubs, 0D,
        (total, own) -> total + if(array_contains(partner_hubs.number, own.number), own.weight, 0D))""",
}
ENUMERATED_PAIRS_PER_MEMBER = 8
# Scores within this tolerance may tie after rounding.
_ROUNDING_TOLERANCE = 2e-4


def with_similarity_measures(pairs: DataFrame) -> DataFrame:
    """Add rounded similarity measures, computed from each pair's degrees and its hub and non-hub overlap."""
    measures = {
        "shared_nodes": "n_ordinary + n_hubs",
        "overlap": "shared_nodes / (target_size + partner_size - shared_nodes)",
        "rarity": "hub_sum + ordinary_sum",
        "jaccard": round_half_up("overlap", 4),
        "adamic_adar": round_half_up("rarity", 4),
        "link_score": round_half_up("(overlap + rarity) / 2", 4),
    }
    return pairs.select("*", *to_aliased_columns(measures)).drop("overlap", "rarity")


def link_sort_order(*tiebreakers: str) -> list[Column | str]:
    """Return the sort order for predicted links: descending score, then ``tiebreakers``."""
    return [F.desc("link_score"), *tiebreakers]


def find_top_partners_by_hubs(profiles: DataFrame, partners: DataFrame) -> DataFrame:
    """Return the top ``needed`` partners (``PARTNER_COLUMNS``) per profile (``PROFILE_COLUMNS``) by shared hubs only."""
    profiles = materialize_as_parquet(
        profiles.select(
            F.monotonically_increasing_id().alias("profile"), *PROFILE_COLUMNS
        )
    )
    max_k = profiles.agg(F.max("needed")).first()[0] or 1
    # Partners with the same hubs and degree have equal scores, so they are ranked by id alone.
    partners = top_k_per_key(partners, PARTNER_COLUMNS[1:], ["partner"], max_k)
    initial_state = {
        "is_target": "needed IS NOT NULL",
        "size": "coalesce(target_size, partner_size)",
        "rest": "reverse(coalesce(target_hubs, partner_hubs))",
        "prefix": "CAST(array() AS array<bigint>)",
        "gained": "0D",
        "floor": "0D",
    }
    members = union_by_name([profiles, partners.select(PARTNER_COLUMNS)]).select(
        "*", *to_aliased_columns(initial_state)
    )
    top_pairs = members.limit(0)
    min_pairs = math.inf
    fallback_members = members
    extension_cost = 0
    while extension_cost < min_pairs:
        members = materialize_as_parquet(_extend_prefixes(members))
        groups = materialize_as_parquet(_summarise_prefix_groups(members))
        small_groups = lookup(members, groups.filter("listed"), ["prefix"], "left_semi")
        large_groups = lookup(
            members, groups.filter("NOT listed"), ["prefix"], "left_semi"
        )
        candidates = [
            top_pairs,
            lookup(*_split_targets_and_partners(small_groups), ["prefix"], "inner"),
        ]
        if not (n_pairs := groups.filter("NOT listed").agg(F.sum("pairs")).first()[0]):
            return _select_top_candidates(candidates, max_k)
        if n_pairs < min_pairs:
            min_pairs = n_pairs
            fallback_members = large_groups
            extension_cost = 0
        top_pairs = materialize_as_parquet(
            _select_top_candidates(
                [*candidates, _join_lowest_degree_partners(large_groups, max_k)], max_k
            )
        )
        members = materialize_as_parquet(_prune_members(large_groups, top_pairs))
        if not (n_extensions := members.agg(F.sum(F.size("rest"))).first()[0]):
            return top_pairs
        extension_cost += n_extensions
    return _select_top_candidates(
        [
            top_pairs,
            tiled_join(*_split_targets_and_partners(fallback_members), ["prefix"]),
        ],
        max_k,
    )


def _extend_prefixes(members: DataFrame) -> DataFrame:
    """Explode each member's remaining hubs, appending the hub to ``prefix`` and adding its weight to ``gained``."""
    updates = {
        "prefix": F.expr("array_append(prefix, col.number)"),
        "gained": F.expr("gained + col.weight"),
        "rest": F.expr("slice(rest, pos + 2, size(rest))"),
    }
    return (
        members.select("*", F.posexplode("rest"))
        .withColumns(updates)
        .drop("pos", "col")
    )


def _summarise_prefix_groups(members: DataFrame) -> DataFrame:
    count_aggs = to_aliased_columns(
        {
            "pairs": "double(count_if(is_target)) * count_if(NOT is_target)",
            "n": "count(*)",
        }
    )
    group_counts = members.groupBy("prefix").agg(*count_aggs).filter("pairs > 0")
    return group_counts.selectExpr(
        "prefix", "pairs", f"pairs <= {ENUMERATED_PAIRS_PER_MEMBER} * n AS listed"
    )


def _split_targets_and_partners(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    targets = members.filter("is_target")
    partners = members.filter("NOT is_target")
    return targets.select(
        *_PROFILE_COLUMNS_WITH_ID, "prefix", "gained", "floor"
    ), partners.select(*PARTNER_COLUMNS, "prefix")


def _join_lowest_degree_partners(members: DataFrame, max_k: int) -> DataFrame:
    """Join each target to the top partners in its group, assuming they share only the prefix.

    Partners scoring below the target's ``floor`` are skipped. If they share more hubs, a longer prefix covers them.
    """
    targets, partners = _split_targets_and_partners(members)
    degree_window = "OVER (PARTITION BY prefix ORDER BY partner_size)"
    degree_counts = (
        partners.groupBy("prefix", "partner_size")
        .count()
        .selectExpr(
            "*",
            f"sum(count) {degree_window} - count AS n_smaller",
            f"lag(partner_size) {degree_window} AS next_smaller",
        )
    )
    score, previous_score = (
        _link_score_expr("size(prefix)", "gained", "target_size", degree)
        for degree in ("partner_size", "next_smaller")
    )
    return (
        lookup(targets, degree_counts, ["prefix"], "inner")
        .filter(
            f"n_smaller < needed OR {previous_score} - {score} < {_ROUNDING_TOLERANCE}"
        )
        .filter(f"{score} > floor - {_ROUNDING_TOLERANCE}")
        .withColumn(
            "position", F.expr("explode(sequence(1, int(least(needed, count))))")
        )
        .transform(
            lookup,
            top_k_per_key(partners, ["prefix", "partner_size"], ["partner"], max_k),
            ["prefix", "partner_size", "position"],
            "inner",
        )
    )


def _prune_members(members: DataFrame, top_pairs: DataFrame) -> DataFrame:
    """Keep the members that could still form a top-k pair by sharing more hubs.

    Each target's ``floor`` is set to the lowest score in its current top k, or 0 if it has too few pairs.
    """
    thresholds = top_pairs.groupBy("profile").agg(
        F.expr("if(count(*) < max(needed), 0D, min(link_score)) AS floor")
    )
    remaining_weight = F.expr("aggregate(rest, 0D, (total, hub) -> total + hub.weight)")
    members = members.drop("floor").withColumn("to_gain", remaining_weight)
    targets = lookup(members.filter("is_target"), thresholds, ["profile"], "inner")
    partners = members.filter("NOT is_target")

    def filter_by_upper_bound(
        side: DataFrame, other_side: DataFrame, **extra_aggs: str
    ) -> DataFrame:
        bound_aggs = {
            "most_hubs": "max(size(rest))",
            "most_gain": "max(to_gain)",
            "least_size": "min(size)",
            **extra_aggs,
        }
        max_extra_hubs = "least(size(rest), most_hubs)"
        upper_bound = _link_score_expr(
            f"(size(prefix) + {max_extra_hubs})",
            "gained + least(to_gain, most_gain)",
            "size",
            "least_size",
        )
        with_bounds = lookup(
            side,
            other_side.groupBy("prefix").agg(*to_aliased_columns(bound_aggs)),
            ["prefix"],
            "inner",
        )
        return with_bounds.filter(
            f"{max_extra_hubs} > 0 AND {upper_bound} > floor - {_ROUNDING_TOLERANCE}"
        ).drop(*bound_aggs)

    targets = filter_by_upper_bound(targets, partners)
    return union_by_name(
        [targets, filter_by_upper_bound(partners, targets, floor="min(floor)")]
    ).drop("to_gain")


def _link_score_expr(n_shared: str, weight: str, degree: str, other_degree: str) -> str:
    """Return SQL for the unrounded link score. A vertex's degree is at least its number of shared neighbours."""
    return f"({weight} + {n_shared} / ({degree} + greatest({other_degree}, {n_shared}) - {n_shared})) / 2"


def _select_top_candidates(candidates: list[DataFrame], max_k: int) -> DataFrame:
    """Return each profile's top pairs, deduplicated. The constant limit lets Spark drop most pairs before the shuffle."""
    pairs = union_by_name(
        df.select(*_PROFILE_COLUMNS_WITH_ID, *PARTNER_COLUMNS) for df in candidates
    )
    scored = with_similarity_measures(
        pairs.select(
            "*",
            *to_aliased_columns(
                HUB_OVERLAP_FORMULAS | {"n_ordinary": "0", "ordinary_sum": "0D"}
            ),
        )
    )
    rank = F.dense_rank().over(
        Window.partitionBy("profile").orderBy(link_sort_order("partner"))
    )
    ranked = scored.withColumn("place", rank).filter(
        f"place <= {max_k} AND place <= needed"
    )
    return ranked.select(
        *_PROFILE_COLUMNS_WITH_ID, *PARTNER_COLUMNS, "link_score"
    ).dropDuplicates(["profile", "partner"])
