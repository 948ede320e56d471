"""Score how well perturbation experiments agree with the expected biology and with each other."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from targetrank.functions.formulas import clip, to_aliased_columns, weighted_sum
from targetrank.functions.lists import parse_marker_set, coalesce_to_empty_array
from targetrank.functions.text import translate, trim
from targetrank.operators.joins import tiled_join
from targetrank.operators.scopes import Scopes
from targetrank.schemas import TARGET_SCOPE_KEY

SETTING_KEY = ["ncrna_id", "gene_symbol", "disease_context", "cell_context"]

# Reliability weights for each perturbation modality and model system.
MODALITY_WEIGHTS = {
    "ASO": 1.0,
    "siRNA": 0.95,
    "CRISPRi": 0.95,
    "KO": 0.9,
    "CRISPRa": 0.85,
    "OE": 0.8,
}
DEFAULT_MODALITY_WEIGHT = 0.6
MODEL_WEIGHTS = {
    "primary_hepatocyte": 1.0,
    "primary_hsc": 1.0,
    "human_biopsy_derived": 1.0,
    "organoid": 0.95,
    "in_vivo_mouse": 0.9,
    "cell_line_liver": 0.7,
    "non_liver_cell_line": 0.35,
}
DEFAULT_MODEL_WEIGHT = 0.5

# Weighted terms for study quality, study coherence and the final score per group.
QUALITY_WEIGHTS = {
    "modality_weight": 0.20,
    "model_weight": 0.20,
    "on_target_confidence": 0.20,
    "1 - off_target_risk": 0.15,
    "liver_relevance": 0.15,
    "log1p(if(replicate_count > 3, 3, replicate_count)) / ln(4)": 0.10,
}
COHERENCE_WEIGHTS = {
    "expected_match_score": 0.35,
    "marker_coherence_score": 0.30,
    "evidence_quality": 0.25,
    "safety_penalty": -0.20,
}
FINAL_WEIGHTS = {
    "biologic_coherence_score": 0.70,
    "best_biologic_evidence": 0.20,
    "least(log1p(n_studies) / ln(5), 1)": 0.10,
    "contradiction_penalty": -0.35,
}

STUDY_COLUMNS = [
    "expected_match_score",
    "marker_coherence_score",
    "safety_penalty",
    "evidence_quality",
    "coherence_score",
]
CONTRADICTION_COLUMNS = [
    "n_studies",
    "n_supportive",
    "n_opposing",
    "n_unclear",
    "contradiction_flag",
    "contradiction_ratio",
    "mean_supportive_score",
    "mean_opposing_score",
    "contradiction_penalty",
]
FEATURE_COLUMNS = [
    "biologic_coherence_score",
    "best_biologic_evidence",
    "mean_evidence_quality",
    "mean_safety_penalty",
    "perturbation_study_count",
    "contradiction_flag",
    "contradiction_penalty",
    "final_perturbation_biology_score",
]

_SUPPORTIVE = "effect IN ('beneficial', 'improve')"
_OPPOSING = "effect IN ('harmful', 'worsen')"
# Means of equal scores can differ by this much due to floating-point summation order.
_SUMMATION_TOLERANCE = 1e-12


def with_evidence_quality(studies: DataFrame) -> DataFrame:
    """Add ``evidence_quality``, which is null if any of the four measured inputs is null."""
    modality_weight = translate(F.col("perturbation_type"), MODALITY_WEIGHTS)
    model_weight = translate(F.col("cell_model"), MODEL_WEIGHTS)
    return studies.select(
        "*",
        F.coalesce(modality_weight, F.lit(DEFAULT_MODALITY_WEIGHT)).alias(
            "modality_weight"
        ),
        F.coalesce(model_weight, F.lit(DEFAULT_MODEL_WEIGHT)).alias("model_weight"),
    ).selectExpr(
        *studies.columns, f"{clip(weighted_sum(QUALITY_WEIGHTS))} AS evidence_quality"
    )


def score_studies(studies: DataFrame, expectations: DataFrame) -> DataFrame:
    """Return ``STUDY_COLUMNS`` and the observed ``effect`` per study and expectation, joined on ``SETTING_KEY``.

    A study with no matching expectation is scored as if the expected outcome were unspecified.
    """
    observed = with_evidence_quality(studies).select(
        "pert_id",
        *SETTING_KEY,
        "evidence_quality",
        F.lower(trim("perturbation_direction")).alias("intervention"),
        F.lower(trim("observed_primary_effect")).alias("effect"),
        parse_marker_set("observed_marker_positive").alias("positive"),
        parse_marker_set("observed_marker_negative").alias("negative"),
    )
    expected = expectations.withColumnRenamed("target_id", "ncrna_id").select(
        *SETTING_KEY,
        F.lower(trim("preferred_intervention")).alias("wanted_intervention"),
        F.lower(trim("expected_phenotype_direction")).alias("wanted_effect"),
        parse_marker_set("expected_marker_positive").alias("wanted_positive"),
        parse_marker_set("expected_marker_negative").alias("wanted_negative"),
        parse_marker_set("safety_liability_marker").alias("liabilities"),
    )

    def build_overlap_ratio(
        reference_markers: str, observed_markers: str, default_if_empty: float
    ) -> str:
        overlap_size = f"size(array_intersect({reference_markers}, {observed_markers}))"
        return f"if(size({reference_markers}) = 0, {default_if_empty}D, {overlap_size} / size({reference_markers}))"

    score_exprs = {
        "right_intervention": """int(coalesce(wanted_intervention, 'either') IN ('either', 'unknown')
            OR wanted_intervention <=> intervention)""",
        "right_effect": """if(wanted_effect NOT IN ('unknown', 'mixed')
            AND effect NOT IN ('unknown', 'mixed'), double(wanted_effect = effect), 0.5D)""",
        "expected_match_score": weighted_sum(
            {"right_intervention": 0.4, "right_effect": 0.6}
        ),
        "marker_coherence_score": f"""({build_overlap_ratio("wanted_positive", "positive", 0.5)}
            + {build_overlap_ratio("wanted_negative", "negative", 0.5)}) / 2""",
        "safety_penalty": build_overlap_ratio(
            "liabilities", "concat(positive, negative)", 0
        ),
        "coherence_score": clip(weighted_sum(COHERENCE_WEIGHTS)),
    }
    marker_columns = ("wanted_positive", "wanted_negative", "liabilities")
    return (
        tiled_join(observed, expected, SETTING_KEY, "left", match_nulls=True)
        .withColumns({name: coalesce_to_empty_array(name) for name in marker_columns})
        .select("*", *to_aliased_columns(score_exprs))
        .select("pert_id", *SETTING_KEY, *STUDY_COLUMNS, "effect")
    )


def summarise_studies(
    scored_studies: DataFrame, group_key: Sequence[str] = tuple(SETTING_KEY)
) -> DataFrame:
    """Compute ``CONTRADICTION_COLUMNS`` and ``FEATURE_COLUMNS`` per group in a single aggregation."""
    agg_exprs = {
        "n_studies": "count(*)",
        "n_supportive": f"count_if({_SUPPORTIVE})",
        "n_opposing": f"count_if({_OPPOSING})",
        "mean_supportive_score": f"coalesce(avg(coherence_score) FILTER (WHERE {_SUPPORTIVE}), 0)",
        "mean_opposing_score": f"coalesce(avg(coherence_score) FILTER (WHERE {_OPPOSING}), 0)",
        "biologic_coherence_score": "avg(coherence_score)",
        "best_biologic_evidence": "max(coherence_score)",
        "mean_evidence_quality": "avg(evidence_quality)",
        "mean_safety_penalty": "avg(safety_penalty)",
    }
    is_opposing_stronger = (
        f"int(mean_opposing_score - mean_supportive_score > {_SUMMATION_TOLERANCE})"
    )
    derived_exprs = {
        "n_unclear": "n_studies - n_supportive - n_opposing",
        "perturbation_study_count": "n_studies",
        "contradiction_flag": "int(n_supportive > 0 AND n_opposing > 0)",
        "contradiction_ratio": """least(n_supportive, n_opposing)
            / greatest(n_supportive + n_opposing, 1)""",
        "contradiction_penalty": weighted_sum(
            {"contradiction_ratio": 0.6, is_opposing_stronger: 0.4}
        ),
        "final_perturbation_biology_score": clip(weighted_sum(FINAL_WEIGHTS)),
    }
    return (
        scored_studies.groupBy(*group_key)
        .agg(*to_aliased_columns(agg_exprs))
        .select("*", *to_aliased_columns(derived_exprs))
    )


def aggregate_scope_features(scored_studies: DataFrame, scopes: Scopes) -> DataFrame:
    """Aggregate ``FEATURE_COLUMNS`` per target and scope over all studies whose setting mentions that scope."""
    scoped_studies = scopes.mentioned_in(
        scored_studies.filter("ncrna_id IS NOT NULL"), "disease_context", "cell_context"
    )
    return (
        summarise_studies(scoped_studies, TARGET_SCOPE_KEY)
        .select(*TARGET_SCOPE_KEY, *FEATURE_COLUMNS)
        .fillna(0)
    )
