"""DuckDB SQL equivalents of the scoring jobs."""

from targetrank.operators.scoring import FEATURES
from targetrank.plans.features_sql import FEATURE_MATRIX, feature_matrix
from targetrank.plans.ingest_sql import AFTER_LOAD_CTES, AFTER_WITHDRAWAL_CTES
from targetrank.plans.reports_sql import ENRICHED_SCORES
from targetrank.plans.text_sql import round_half_up

_KEY = "ncrna_id, disease_id, context_id"
_TOTAL_COLUMNS = "translational_score, confidence_tier, gf_geneformer_like_score"
_COMPONENT_COLUMNS = """relevance_score, specificity_score, mechanism_score, tractability_score,
    human_evidence_score, curated_score, perturbation_biology_score, risk_score"""


def _mean_of_scaled(*features: str) -> str:
    return f"list_avg([{', '.join(f's_{name}' for name in features)}])"


def _scale_features(matrix_sql: str) -> str:
    scaled_columns = ", ".join(
        f"coalesce(({f} - min({f}) OVER w) / nullif(max({f}) OVER w - min({f}) OVER w, 0), 1) AS s_{f}"
        for f in FEATURES
    )
    return f"SELECT *, {scaled_columns} FROM ({matrix_sql}) WINDOW w AS (PARTITION BY disease_id, context_id)"


_MECHANISM_MEAN = _mean_of_scaled(
    "n_perturbation_studies",
    "mean_pert_effect",
    "n_high_conf_perts",
    "n_pathways",
    "max_hub_correlation",
)
_HUMAN_EVIDENCE_MEAN = _mean_of_scaled(
    "n_clinical_studies",
    "mean_clinical_r",
    "n_sig_clinical",
    "n_prognostic",
    "mean_lit_confidence",
    "n_unique_papers",
)
_CURATED_MEAN = _mean_of_scaled(
    "curated_exists",
    "curated_tier_score",
    "curated_hcc_flag",
    "curated_masld_flag",
    "curated_fibrosis_flag",
    "curated_mash_flag",
)
_BIOLOGY_MEAN = _mean_of_scaled(
    "biologic_coherence_score",
    "best_biologic_evidence",
    "mean_evidence_quality",
    "perturbation_study_count",
    "final_perturbation_biology_score",
)
_RISK_MEAN = _mean_of_scaled(
    "risk_ubiquitous",
    "risk_contradictory_lit",
    "risk_high_isoforms",
    "curated_contradiction_flag",
    "contradiction_flag",
    "contradiction_penalty",
    "mean_safety_penalty",
)
_REGULATORY_MEAN = _mean_of_scaled(
    "n_pathways",
    "max_hub_correlation",
    "mean_lit_confidence",
    "n_unique_papers",
    "conservation_score",
)
_PERTURBATION_MEAN = _mean_of_scaled(
    "n_perturbation_studies",
    "n_high_conf_perts",
    "mean_pert_effect",
    "de_consistency",
    "final_perturbation_biology_score",
    "biologic_coherence_score",
    "best_biologic_evidence",
)
_CONTEXT_MEAN = _mean_of_scaled(
    "mean_tau", "log_tpm_disease", "expr_prevalence_tcga_pancan", "in_tcga_pancan_expr"
)


def _compute_scores(matrix_sql: str) -> str:
    return f"""(
SELECT *, least(1, greatest(0, mean_lit_confidence)) AS lit, (n_unique_papers > 0)::INT AS paper,
    0.4 * s_mean_abs_log2fc + 0.3 * sig_rate + 0.2 * de_consistency + 0.1 * s_log_tpm_disease
        AS relevance_score,
    0.7 * least(1, greatest(0, mean_tau)) + 0.3 * s_log_tpm_disease AS specificity_score,
    0.7 * {_MECHANISM_MEAN} + 0.2 * lit + if(n_pathways > 0, 0.1, 0) AS mechanism_score,
    {_mean_of_scaled("modality_breadth", "aso_accessible", "sirna_compatible", "crispr_feasible")} AS tractability_score,
    0.7 * {_HUMAN_EVIDENCE_MEAN} + 0.2 * paper + 0.1 * lit AS human_evidence_score, {_CURATED_MEAN} AS curated_score,
    {_BIOLOGY_MEAN} AS perturbation_biology_score, 1 - {_RISK_MEAN} AS risk_score,
    least(0.18, 0.08 * paper + if(lit >= 0.8, 0.06, 0) + if(n_pathways > 0, 0.04, 0)
        + if(n_high_conf_perts > 0, 0.04, 0))::DOUBLE AS evidence_bonus,
    least(1, 0.20 * relevance_score + 0.10 * specificity_score + 0.14 * mechanism_score
        + 0.10 * tractability_score + 0.14 * human_evidence_score + 0.13 * curated_score
        + 0.14 * perturbation_biology_score + 0.05 * risk_score + evidence_bonus) AS translational_score,
    CASE WHEN translational_score >= 0.68 THEN 'Tier 1 — High Confidence'
        WHEN translational_score >= 0.42 THEN 'Tier 2 — Moderate Confidence'
        ELSE 'Tier 3 — Exploratory' END AS confidence_tier,
    0.75 * {_REGULATORY_MEAN} + 0.15 * lit + 0.10 * paper AS gf_regulatory_centrality,
    {_PERTURBATION_MEAN} AS gf_perturbation_impact,
    {_mean_of_scaled("mean_abs_log2fc", "sig_rate", "mean_clinical_r", "n_sig_clinical")} AS gf_disease_shift,
    {_CONTEXT_MEAN} AS gf_context_support, risk_score AS gf_risk_adjustment,
    least(1, 0.28 * gf_regulatory_centrality + 0.32 * gf_perturbation_impact + 0.22 * gf_disease_shift
        + 0.10 * gf_context_support + 0.08 * risk_score + 0.10 * paper + if(lit >= 0.8, 0.10, 0))
        AS gf_geneformer_like_score
FROM ({_scale_features(matrix_sql)}))"""


_SCORED_MATRIX = _compute_scores(FEATURE_MATRIX)

SCALED_FEATURES = f"""
SELECT {_KEY}, {", ".join(f"s_{name} AS {name}" for name in FEATURES)} FROM ({_scale_features(FEATURE_MATRIX)})"""

COMPONENT_SCORES = f"SELECT {_KEY}, {_COMPONENT_COLUMNS} FROM {_SCORED_MATRIX}"

GF_SCORES = f"SELECT {_KEY}, COLUMNS('^gf_') FROM {_SCORED_MATRIX}"

TARGET_SCORES = (
    f"SELECT {_KEY}, symbol, evidence_bonus, {_TOTAL_COLUMNS} FROM {_SCORED_MATRIX}"
)

TOP_TARGETS = f"""
SELECT disease_id, context_id, row_number() OVER (PARTITION BY disease_id, context_id
        ORDER BY {round_half_up("translational_score", 9)} DESC, ncrna_id)::INT AS position,
    ncrna_id, symbol, {_TOTAL_COLUMNS}, {_COMPONENT_COLUMNS}
FROM {_SCORED_MATRIX} QUALIFY position <= 10"""

EXPERIMENT_PLANS = f"""
SELECT {_KEY}, CASE
    WHEN curated_tier_score >= 0.66 AND round(relevance_score, 9) >= 0.5 THEN 'high_curated_high_relevance'
    WHEN curated_contradiction_flag + contradiction_flag > 0 THEN 'contradictory_target'
    WHEN round(biologic_coherence_score, 9) >= 0.6 AND round(contradiction_penalty, 9) >= 0.25
        THEN 'high_biology_low_consensus'
    WHEN round(mechanism_score, 9) > 0.5 AND round(human_evidence_score, 9) < 0.3
        THEN 'high_mechanism_low_clinical'
    ELSE 'default' END AS plan
FROM {_SCORED_MATRIX}"""

RISK_CODES = f"""
SELECT {_KEY}, coalesce(nullif(flatten([
    if(risk_ubiquitous = 1, ['low_specificity'], []),
    if(risk_contradictory_lit = 1, ['contradictory_literature'], []),
    if(risk_high_isoforms = 1, ['many_isoforms'], []),
    if(curated_contradiction_flag = 1, ['curated_contradiction'], []),
    if(contradiction_flag = 1, ['study_contradiction'], []),
    if(round(contradiction_penalty, 9) >= 0.25, ['contradiction_penalty'], []),
    if(round(mean_safety_penalty, 9) >= 0.25, ['safety_penalty'], []),
    if(curated_exists = 0, ['not_curated'], [])]), []), ['no_major_risk']) AS risk_codes
FROM ({FEATURE_MATRIX})"""

_POSITIVE_FEATURE_CODES = ", ".join(
    f"if({name} > 0, ['{name}'], [])"
    for name in [
        "curated_exists",
        "mean_abs_log2fc",
        "sig_rate",
        "de_consistency",
        "mean_clinical_r",
        "n_high_conf_perts",
        "n_unique_papers",
        "biologic_coherence_score",
        "contradiction_penalty",
        "in_tcga_pancan_expr",
        "gf_geneformer_like_score",
    ]
)

EVIDENCE_CODES = f"""
SELECT {_KEY}, coalesce(nullif(flatten([{_POSITIVE_FEATURE_CODES}]), []), ['limited_evidence']) AS evidence_codes
FROM {_SCORED_MATRIX}"""


def _published_scores_query(scores_sql: str) -> str:
    return f"""
WITH fresh AS MATERIALIZED (
    SELECT concat_ws('_', 'SCR', {_KEY}) AS score_id, {_KEY},
        {round_half_up("translational_score", 4)}::DOUBLE AS translational_score,
        {round_half_up("perturbation_biology_score", 4)}::DOUBLE AS perturbation_biology_score,
        {round_half_up("gf_geneformer_like_score", 6)}::DOUBLE AS gf_geneformer_like_score, confidence_tier,
        'v3.1_biocoherence_evidenceaware' AS model_version, 'gf_v0.7' AS gf_model_version
    FROM {scores_sql})
SELECT *, if(score_id IN (SELECT score_id FROM prior_scores), 'replaced', 'inserted') AS action FROM fresh
UNION ALL
SELECT score_id, {_KEY}, translational_score, NULL, gf_geneformer_like_score, confidence_tier,
    model_version, gf_model_version, 'kept'
FROM prior_scores ANTI JOIN fresh USING (score_id)"""


PUBLISHED_SCORES = _published_scores_query(_SCORED_MATRIX)

SCORES_AFTER_WITHDRAWAL = f"""
WITH {AFTER_WITHDRAWAL_CTES}
SELECT scores.* EXCLUDE (perturbation_biology_score, gf_model_version), coalesce(n_withdrawn, 0) AS n_withdrawn
FROM ({_published_scores_query(_compute_scores(feature_matrix("ncrna_master", "evidence_left")))}) scores
LEFT JOIN touched USING (disease_id, context_id)"""

SCORES_AFTER_LOAD = f"""
WITH {AFTER_LOAD_CTES}
SELECT {_KEY}, symbol, is_new_target, {_TOTAL_COLUMNS}
FROM {_compute_scores(feature_matrix("master_after", "evidence_after"))}
JOIN (SELECT ncrna_id, is_new_target FROM master_after) USING (ncrna_id)"""

SCORE_CHANGES = f"""
WITH stored AS (
    SELECT {_KEY}, score_id AS old_score_id, translational_score AS old_score, tier AS old_tier
    FROM ({ENRICHED_SCORES}) JOIN (SELECT score_id, scored_date FROM prior_scores) USING (score_id)
    WHERE ncrna_id || disease_id || context_id || translational_score IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {_KEY} ORDER BY scored_date DESC NULLS LAST, score_id) = 1),
fresh AS MATERIALIZED (
    SELECT {_KEY}, {round_half_up("translational_score", 4)}::DOUBLE AS new_score, confidence_tier AS new_tier
    FROM {_SCORED_MATRIX}),
compared AS (
    SELECT *, if(old_score IS NULL, 'new', if(new_score IS NULL, 'stale', 'rescored')) AS status
    FROM stored FULL JOIN fresh USING ({_KEY}))
SELECT *, new_score - old_score AS score_change, old_tier <> new_tier AS tier_changed,
    if(status = 'rescored', dense_rank() OVER (peers ORDER BY old_score DESC), NULL) AS old_rank,
    if(status = 'rescored', dense_rank() OVER (peers ORDER BY new_score DESC), NULL) AS new_rank,
    old_rank - new_rank AS rank_change
FROM compared WINDOW peers AS (PARTITION BY disease_id, context_id, status)"""
