"""Aggregate each evidence type into one row of features per target.

All of these use partial aggregation, so a heavily studied target shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from targetrank.functions.formulas import to_aliased_columns
from targetrank.functions.text import trim
from targetrank.operators.joins import lookup
from targetrank.operators.ordering import first_per_key
from targetrank.operators.uploads import parse_pancancer_records
from targetrank.schemas import SCOPE_KEY, TARGET_SCOPE_KEY

_SIGNIFICANT = "padj <= 0.05"
_UP_COUNT_EXPR = f"count_if({_SIGNIFICANT} AND lower(direction) = 'up')"
_DOWN_COUNT_EXPR = f"count_if({_SIGNIFICANT} AND lower(direction) = 'down')"

DIRECT_EXPRESSION_FORMULAS = {
    "n_expression_studies": "count(*)",
    "mean_abs_log2fc": "avg(abs(log2fc))",
    "mean_log2fc": "avg(log2fc)",
    "max_abs_log2fc": "max(abs(log2fc))",
    "sig_rate": f"count_if({_SIGNIFICANT}) / count(*)",
    "de_consistency": f"greatest({_UP_COUNT_EXPR}, {_DOWN_COUNT_EXPR}) / greatest(count_if({_SIGNIFICANT}), 1)",
    "min_padj": "min(padj)",
    "n_sig_expression_studies": f"count_if({_SIGNIFICANT})",
    "n_up_sig_expression_studies": _UP_COUNT_EXPR,
    "n_down_sig_expression_studies": _DOWN_COUNT_EXPR,
    "mean_tpm_disease": "avg(tpm_disease)",
    "mean_tpm_healthy": "avg(tpm_healthy)",
    "mean_tau": "avg(specificity_tau)",
    "log_tpm_disease": "log1p(coalesce(avg(tpm_disease), 0))",
}
EXPRESSION_FORMULAS = {
    name: f"coalesce({formula}, 0)"
    for name, formula in DIRECT_EXPRESSION_FORMULAS.items()
} | {
    "n_expression_studies": "count(DISTINCT dataset_id)",
    "de_consistency": f"greatest({_UP_COUNT_EXPR}, {_DOWN_COUNT_EXPR}) / greatest({_UP_COUNT_EXPR} + {_DOWN_COUNT_EXPR}, 1)",
    "min_padj": "coalesce(min(padj), 1)",
    "log_tpm_disease": "log1p(greatest(avg(tpm_disease), 0))",
}

PERTURBATION_FORMULAS = {
    "n_perturbation_studies": "count(*)",
    "mean_pert_effect": "avg(abs(effect_size))",
    "n_high_conf_perts": "count_if(confidence = 'high')",
}
CLINICAL_FORMULAS = {
    "n_clinical_studies": "count(*)",
    "mean_clinical_r": "avg(abs(correlation_r))",
    "n_sig_clinical": "count_if(pvalue < 0.01)",
    "n_prognostic": "count_if(biomarker_type = 'prognostic')",
}
PATHWAY_FORMULAS = {
    "n_pathways": "count(*)",
    "best_pathway_fdr": "min(enrichment_fdr)",
    "max_hub_correlation": "max(abs(pearson_r))",
}
LITERATURE_FORMULAS = {
    "n_lit_statements": "count(*)",
    "mean_lit_confidence": "avg(confidence_score)",
    "n_contradictory": "sum(is_contradictory)",
    "n_unique_papers": "count(DISTINCT pubmed_id)",
    "most_recent_year": "max(year)",
}
EFFECT_FORMULAS = {
    "n_effects": "count(*)",
    "mean_effect_confidence": "avg(evidence_score)",
    "n_improving_effects": "count_if(phenotype_direction = 'improves')",
    "n_worsening_effects": "count_if(phenotype_direction = 'worsens')",
} | {
    f"n_{phenotype}_{direction}": (
        f"count_if(phenotype_category = '{phenotype}' AND phenotype_direction = '{direction}')"
    )
    for phenotype in ("steatosis", "fibrosis", "proliferation")
    for direction in ("improves", "worsens")
}
CURATED_FORMULAS = {
    "curated_tier_score": """max(CASE evidence_tier
        WHEN 'Tier1' THEN 1D WHEN 'Tier2' THEN 0.66D WHEN 'Tier3' THEN 0.33D ELSE 0D END)""",
    "curated_contradiction_flag": "max(int(is_contradictory <=> 1))",
    **{
        f"curated_{stage.lower()}_flag": f"max(int(disease_stage <=> '{stage}'))"
        for stage in ("HCC", "MASLD", "Fibrosis", "MASH")
    },
    "curated_record_count": "count(*)",
}

_MODALITIES = [
    "aso_accessible",
    "sirna_compatible",
    "small_mol_bindable",
    "crispr_feasible",
]
_TRACTABILITY_COLUMNS = [
    "isoform_count",
    "gc_content",
    "secondary_structure_score",
    *_MODALITIES,
]
TRACTABILITY_FORMULAS = {name: name for name in _TRACTABILITY_COLUMNS} | {
    "modality_breadth": " + ".join(f"coalesce({name}, 0)" for name in _MODALITIES),
    "nuclear_flag": "int(lower(localization) <=> 'nuclear')",
    "isoform_complexity": "log1p(coalesce(isoform_count, 0))",
}


def expression_features(evidence: DataFrame) -> DataFrame:
    """Aggregate by target and scope. Each dataset counts as a study; consistency uses only up and down rows."""
    return evidence.groupBy(TARGET_SCOPE_KEY).agg(
        *to_aliased_columns(EXPRESSION_FORMULAS)
    )


def aggregate_direct_expression_features(evidence: DataFrame) -> DataFrame:
    """Aggregate fallback features. Each row counts as a study; consistency divides by all significant rows."""
    return (
        evidence.dropna(subset=TARGET_SCOPE_KEY)
        .groupBy(TARGET_SCOPE_KEY)
        .agg(*to_aliased_columns(DIRECT_EXPRESSION_FORMULAS))
    )


def fill_missing_expression_features(
    stored: DataFrame, evidence: DataFrame
) -> DataFrame:
    """Return the ``stored`` expression features plus fallback features for any missing scopes."""
    stored_scopes = stored.select(SCOPE_KEY).distinct()
    return stored.unionByName(
        aggregate_direct_expression_features(
            lookup(evidence, stored_scopes, SCOPE_KEY, "left_anti")
        )
    )


def tractability_features(master: DataFrame) -> DataFrame:
    """Compute the drug modality count, nuclear localization flag and isoform complexity of each assessed target."""
    assessed = master.filter("tractability IS NOT NULL").select(
        "ncrna_id", "tractability.*"
    )
    return assessed.select("ncrna_id", *to_aliased_columns(TRACTABILITY_FORMULAS))


def perturbation_features(perturbations: DataFrame) -> DataFrame:
    """Compute each target's experiment count, mean absolute effect and high-confidence count."""
    return _aggregate_by_target(perturbations, PERTURBATION_FORMULAS)


def clinical_features(links: DataFrame) -> DataFrame:
    """Compute the number, strength and significance of each target's clinical correlations."""
    return _aggregate_by_target(links, CLINICAL_FORMULAS)


def pathway_features(links: DataFrame) -> DataFrame:
    """Compute each target's pathway link count, lowest enrichment FDR and strongest hub correlation."""
    return _aggregate_by_target(links, PATHWAY_FORMULAS)


def literature_features(literature: DataFrame) -> DataFrame:
    """Compute each target's statement, paper and contradiction counts, mean confidence and latest year."""
    return _aggregate_by_target(literature, LITERATURE_FORMULAS)


def effect_features(effects: DataFrame) -> DataFrame:
    """Count each target's improving and worsening effects, overall and for three phenotypes."""
    return _aggregate_by_target(effects, EFFECT_FORMULAS)


def curated_features(curation: DataFrame) -> DataFrame:
    """Compute the best tier score, contradiction flag and disease stage flags for each trimmed symbol."""
    valid_rows = curation.withColumn("symbol", trim("symbol")).filter("symbol != ''")
    return valid_rows.groupBy("symbol").agg(*to_aliased_columns(CURATED_FORMULAS))


def pancancer_features(sheet_rows: DataFrame) -> DataFrame:
    """Return the most recently delivered pan-cancer summary for each symbol."""
    summaries = parse_pancancer_records(sheet_rows).filter("symbol IS NOT NULL")
    return first_per_key(summaries, ["symbol"], [F.desc("row_id")]).drop("row_id")


def _aggregate_by_target(evidence: DataFrame, formulas: Mapping[str, str]) -> DataFrame:
    return (
        evidence.filter("ncrna_id IS NOT NULL")
        .groupBy("ncrna_id")
        .agg(*to_aliased_columns(formulas))
    )
