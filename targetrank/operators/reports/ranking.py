"""Rank the stored scores within each scope under the baseline and GF models."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from targetrank.functions.formulas import to_aliased_columns
from targetrank.operators.joins import lookup
from targetrank.operators.ordering import (
    add_dense_ranks,
    first_per_key,
    add_row_numbers,
)
from targetrank.operators.reports.scores import normalize_tier
from targetrank.runtime import materialize
from targetrank.schemas import SCOPE_KEY

BASELINE_SCORE = "translational_score"
GF_SCORE = "gf_geneformer_like_score"
RANK_COLUMNS = ["baseline_rank", "gf_rank", "delta_rank"]

# GF components that can be a score's top driver, in tie-break order.
LEADING_COMPONENTS = {
    "gf_disease_shift": "Disease shift",
    "gf_regulatory_centrality": "Reg centrality",
    "gf_perturbation_impact": "Perturbation",
    "gf_context_support": "Context",
}


class ScoreFilter(NamedTuple):
    """Filter criteria for the stored scores in a report. Applied before ranking, so ranks have no gaps."""

    tiers: Sequence[str] = ()
    disease_id: str | None = None
    context_id: str | None = None
    curated_only: bool = False
    supported_only: bool = False

    def of(self, scores: DataFrame) -> DataFrame:
        """Return the enriched scores that match all active filters."""
        filters = [
            (self.tiers, F.col("tier").isin(list(self.tiers))),
            (self.disease_id, F.col("disease_id") == self.disease_id),
            (self.context_id, F.col("context_id") == self.context_id),
            (self.curated_only, F.col("has_curated_evidence")),
            (self.supported_only, F.col("has_supported_evidence")),
        ]
        for is_set, condition in filters:
            if is_set:
                scores = scores.filter(condition)
        return scores


def ranking_order(sort_by: str = GF_SCORE) -> list[Column | str]:
    """Return the ranking sort order: ``sort_by`` descending, baseline score descending, then score id."""
    return [
        *map(F.desc_nulls_last, dict.fromkeys([sort_by, BASELINE_SCORE])),
        "score_id",
    ]


def select_best_per_symbol(
    scores: DataFrame, extra_columns: Sequence[str] = (), sort_by: str = GF_SCORE
) -> DataFrame:
    """Select the best score per scope and symbol, ignoring rows with a null scope, symbol or baseline score.

    The result is checkpointed and contains the ids, tier, total scores and ``extra_columns``.
    """
    valid_scores = scores.dropna(subset=[*SCOPE_KEY, "symbol", BASELINE_SCORE]).select(
        *SCOPE_KEY,
        "symbol",
        "ncrna_id",
        "score_id",
        "tier",
        *dict.fromkeys([BASELINE_SCORE, GF_SCORE, sort_by, *extra_columns]),
    )
    return materialize(
        first_per_key(valid_scores, [*SCOPE_KEY, "symbol"], ranking_order(sort_by))
    )


def with_ranks(best_scores: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """Add dense ranks (``RANK_COLUMNS``) to ``best_scores``, or to ``rows`` if given (the same rows with extra columns).

    A positive delta means that the GF score ranks a target higher than the baseline does.
    """
    score_exprs = {
        "baseline_rank": BASELINE_SCORE,
        "gf_rank": f"coalesce({GF_SCORE}, {BASELINE_SCORE})",
    }
    return add_dense_ranks(best_scores, SCOPE_KEY, score_exprs, rows).selectExpr(
        "*",
        "baseline_rank - gf_rank AS delta_rank",
        """CASE WHEN delta_rank > 0 THEN '↑ ' || delta_rank
            WHEN delta_rank < 0 THEN '↓ ' || -delta_rank ELSE '–' END AS delta_display""",
    )


def rank_scores(best_scores: DataFrame, sort_by: str = GF_SCORE) -> DataFrame:
    """Add ``position`` and ``RANK_COLUMNS`` to the result of :func:`select_best_per_symbol`."""
    return with_ranks(
        best_scores, add_row_numbers(best_scores, SCOPE_KEY, ranking_order(sort_by))
    )


def summary(ranked: DataFrame, sort_by: str = GF_SCORE) -> DataFrame:
    """Return each scope's top target and its counts of ranked, improved, curated and supported targets."""
    top_targets = first_per_key(ranked, SCOPE_KEY, ranking_order(sort_by)).selectExpr(
        *SCOPE_KEY, "symbol AS top_symbol", f"coalesce({GF_SCORE}, 0D) AS top_gf_score"
    )
    count_exprs = {
        "n_targets": "count(*)",
        "n_improvers": "count_if(delta_rank > 0)",
        "n_curated": "count_if(has_curated_evidence)",
        "n_supported": "count_if(has_supported_evidence)",
    }
    return top_targets.join(
        ranked.groupBy(SCOPE_KEY).agg(*to_aliased_columns(count_exprs)), SCOPE_KEY
    )


def with_leading_component(scores: DataFrame) -> DataFrame:
    """Add ``top_driver``, the label of the highest-scoring component in ``LEADING_COMPONENTS``."""
    labels_by_expr = {
        f"coalesce({column}, 0D)": label for column, label in LEADING_COMPONENTS.items()
    }
    when_clauses = " ".join(
        f"WHEN {expr} THEN '{label}'" for expr, label in labels_by_expr.items()
    )
    return scores.selectExpr(
        "*",
        f"CASE greatest({', '.join(labels_by_expr)}) {when_clauses} END AS top_driver",
    )


def with_curation(df: DataFrame, curation: DataFrame) -> DataFrame:
    """Add each symbol's ``curated_tiers`` and ``contradictions`` count."""
    tier = F.when(F.col("evidence_tier").isNotNull(), normalize_tier("evidence_tier"))
    curation_by_symbol = curation.groupBy("symbol").agg(
        F.nullif(
            F.array_join(F.sort_array(F.collect_set(tier)), ", "), F.lit("")
        ).alias("curated_tiers"),
        F.sum("is_contradictory").alias("contradictions"),
    )
    return lookup(df, curation_by_symbol, ["symbol"]).fillna(
        {"curated_tiers": "None", "contradictions": 0}
    )
