"""Prepare stored scores for reporting: labels, master details, components and provenance."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from targetrank.functions.lists import json_list
from targetrank.functions.text import translate, trim_to_null
from targetrank.operators.joins import lookup
from targetrank.operators.ordering import add_row_numbers
from targetrank.operators.reports.effects import classify_effects
from targetrank.schemas import TIERS

LISTS = ["top_evidence", "risk_flags", "recommended_experiments"]

DISPLAY_NAMES = {
    "DIS_001": "Steatotic liver disease and its progression",
    "CTX_001": "Hepatocytes in liver tissue",
}

# Source column for each component of the score breakdown.
BREAKDOWN_COMPONENTS = {
    "Relevance": "relevance_score",
    "Specificity": "specificity_score",
    "Mechanism": "mechanism_score",
    "Tractability": "tractability_score",
    "Human evidence": "human_evidence_score",
    "Curated": "curated_score",
    "Risk-adjusted": "risk_score",
    "Baseline total": "translational_score",
    "GF regulatory centrality": "gf_regulatory_centrality",
    "GF perturbation impact": "gf_perturbation_impact",
    "GF disease shift": "gf_disease_shift",
    "GF context support": "gf_context_support",
    "GF risk adjustment": "gf_risk_adjustment",
    "GF total": "gf_geneformer_like_score",
}
# Stored features shown under each GF component.
PROVENANCE_FEATURES = {
    "Regulatory centrality": [
        "n_pathways",
        "max_hub_correlation",
        "mean_lit_confidence",
        "n_unique_papers",
        "conservation_score",
    ],
    "Perturbation impact": [
        "n_perturbation_studies",
        "n_high_conf_perts",
        "mean_pert_effect",
        "de_consistency",
    ],
    "Disease shift": [
        "de_consistency",
        "mean_abs_log2fc",
        "sig_rate",
        "mean_clinical_r",
        "n_sig_clinical",
    ],
    "Context support": [
        "mean_tau",
        "log_tpm_disease",
        "expr_prevalence_tcga_pancan",
        "in_tcga_pancan_expr",
    ],
    "Risk adjustment": [
        "risk_ubiquitous",
        "risk_contradictory_lit",
        "risk_high_isoforms",
        "curated_contradiction_flag",
    ],
}

_TIER_ALIASES = {
    f"Tier{separator}{number}": tier
    for number, tier in enumerate(TIERS, start=1)
    for separator in ("", " ")
}


def normalize_tier(tier: Column | str) -> Column:
    """Expand tier aliases to full labels, map blanks to ``Unspecified`` and trim other values."""
    trimmed = trim_to_null(tier)
    return F.coalesce(translate(trimmed, _TIER_ALIASES), trimmed, F.lit("Unspecified"))


def with_details(scores: DataFrame, master: DataFrame) -> DataFrame:
    """Add master table details and a normalized ``tier``, and parse the JSON columns in ``LISTS``.

    A missing symbol falls back to the target id.
    """
    details = master.selectExpr(
        "ncrna_id",
        "symbol",
        "biotype",
        "transcript_count",
        "conservation_score AS _conservation",
    )
    column_exprs = {
        "symbol": F.coalesce("symbol", "ncrna_id"),
        "conservation_score": F.coalesce("conservation_score", "_conservation"),
        "tier": normalize_tier("confidence_tier"),
        **{name: json_list(F.col(name)) for name in LISTS},
    }
    return (
        lookup(scores, details, ["ncrna_id"])
        .withColumns(column_exprs)
        .drop("_conservation")
    )


def with_evidence_flags(
    scores: DataFrame, curation: DataFrame, effects: DataFrame, literature: DataFrame
) -> DataFrame:
    """Flag whether the symbol is curated and whether literature or direct experiments support the target."""
    curated_symbols = curation.selectExpr(
        "symbol", "true AS has_curated_evidence"
    ).distinct()
    direct_evidence_ids = (
        classify_effects(effects)
        .filter("evidence_class = 'supported'")
        .select("ncrna_id")
    )
    supported_ids = direct_evidence_ids.union(literature.select("ncrna_id")).distinct()
    return (
        lookup(scores, curated_symbols, ["symbol"])
        .transform(
            lookup,
            supported_ids.selectExpr("*", "true AS has_supported_evidence"),
            ["ncrna_id"],
        )
        .fillna(False, ["has_curated_evidence", "has_supported_evidence"])
    )


def build_facets(
    scores: DataFrame, display_names: Mapping[str, str] = DISPLAY_NAMES
) -> DataFrame:
    """Return the distinct tiers, diseases and contexts, each with a display name, count and position."""
    facet_counts = (
        scores.select(
            normalize_tier("confidence_tier").alias("tier"),
            F.col("disease_id").alias("disease"),
            F.col("context_id").alias("context"),
        )
        .unpivot([], None, "facet", "value")
        .filter("value IS NOT NULL")
        .groupBy("facet", "value")
        .agg(F.expr("count(*) AS n"))
    )
    mapped_name = F.when(
        F.col("facet") != "tier", translate(F.col("value"), display_names)
    )
    return add_row_numbers(facet_counts, ["facet"], ["value"]).select(
        "facet",
        "value",
        F.coalesce(mapped_name, "value").alias("display_name"),
        "n",
        F.col("position").cast("int"),
    )


def build_breakdown(scores: DataFrame) -> DataFrame:
    """Unpivot to one row per score and component in ``BREAKDOWN_COMPONENTS``, filling nulls with 0."""
    exprs = [
        f"coalesce({column}, 0D) AS `{component}`"
        for component, column in BREAKDOWN_COMPONENTS.items()
    ]
    return scores.selectExpr("score_id", *exprs).unpivot(
        "score_id", None, "component", "score"
    )


def build_provenance(
    scores: DataFrame, features: Mapping[str, Sequence[str]] = PROVENANCE_FEATURES
) -> DataFrame:
    """Return one row per score, GF component and contributing stored feature."""
    feature_structs = ", ".join(
        f"named_struct('component', '{component}', 'feature', '{name}', 'value', double({name}))"
        for component, names in features.items()
        for name in names
    )
    signal_expr = """coalesce(in_tcga_pancan_expr != 0 OR expr_prevalence_tcga_pancan != 0
        OR expr_max_tcga_pancan != 0, false)"""
    return scores.selectExpr(
        "score_id",
        f"inline(array({feature_structs}))",
        f"{signal_expr} AS has_pancan_signal",
    )
