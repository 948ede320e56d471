"""DuckDB SQL equivalents of the feature jobs."""

from targetrank.plans.text_sql import clip, trim
from targetrank.plans.uploads_sql import BINDING_FEATURES, PANCANCER_RECORDS

_SIGNIFICANT_COUNTS = """count(*) FILTER (padj <= 0.05) AS sig,
    count(*) FILTER (padj <= 0.05 AND lower(direction) = 'up') AS up,
    count(*) FILTER (padj <= 0.05 AND lower(direction) = 'down') AS down"""


def _expression_totals(evidence_table: str) -> str:
    return f"""(SELECT ncrna_id, disease_id, context_id, count(*) AS n,
        count(DISTINCT dataset_id) AS datasets, avg(abs(log2fc)) AS mean_abs, avg(log2fc) AS mean,
        max(abs(log2fc)) AS max_abs, min(padj) AS least_padj, avg(tpm_disease) AS disease,
        avg(tpm_healthy) AS healthy, avg(specificity_tau) AS tau, {_SIGNIFICANT_COUNTS}
        FROM {evidence_table} GROUP BY ALL)"""


def _expression_features(evidence_table: str) -> str:
    return f"""
SELECT ncrna_id, disease_id, context_id, datasets AS n_expression_studies,
    coalesce(mean_abs, 0) AS mean_abs_log2fc, coalesce(mean, 0) AS mean_log2fc,
    coalesce(max_abs, 0) AS max_abs_log2fc, sig / n AS sig_rate,
    if(up + down = 0, 0, greatest(up, down) / (up + down)) AS de_consistency,
    coalesce(least_padj, 1) AS min_padj, sig AS n_sig_expression_studies,
    up AS n_up_sig_expression_studies, down AS n_down_sig_expression_studies,
    coalesce(disease, 0) AS mean_tpm_disease, coalesce(healthy, 0) AS mean_tpm_healthy,
    coalesce(tau, 0) AS mean_tau, ln(1 + if(disease > 0, disease, 0)) AS log_tpm_disease
FROM {_expression_totals(evidence_table)}"""


EXPRESSION_FEATURES = _expression_features("expression_evidence")

DIRECT_EXPRESSION_FEATURES = f"""
SELECT ncrna_id, disease_id, context_id, n AS n_expression_studies, mean_abs AS mean_abs_log2fc,
    mean AS mean_log2fc, max_abs AS max_abs_log2fc, sig / n AS sig_rate,
    if(sig = 0, 0, greatest(up, down) / sig) AS de_consistency, least_padj AS min_padj,
    sig AS n_sig_expression_studies, up AS n_up_sig_expression_studies,
    down AS n_down_sig_expression_studies, disease AS mean_tpm_disease, healthy AS mean_tpm_healthy,
    tau AS mean_tau, ln(if(disease <= -1, NULL, 1 + coalesce(disease, 0))) AS log_tpm_disease
FROM {_expression_totals("expression_evidence")} WHERE ncrna_id || disease_id || context_id IS NOT NULL"""

TRACTABILITY_FEATURES = """
SELECT * EXCLUDE (localization, best_modality),
    list_sum([0, aso_accessible, sirna_compatible, small_mol_bindable, crispr_feasible])::INT
        AS modality_breadth,
    if(lower(localization) = 'nuclear', 1, 0) AS nuclear_flag,
    ln(if(isoform_count < 0, NULL, 1 + coalesce(isoform_count, 0))) AS isoform_complexity
FROM (SELECT ncrna_id, unnest(tractability) FROM ncrna_master WHERE tractability IS NOT NULL)"""

_GROUP_BY_TARGET = "WHERE ncrna_id IS NOT NULL GROUP BY ncrna_id"

PERTURBATION_FEATURES = f"""
SELECT ncrna_id, count(*) AS n_perturbation_studies, avg(abs(effect_size)) AS mean_pert_effect,
    count(*) FILTER (confidence = 'high') AS n_high_conf_perts
FROM perturbation_evidence {_GROUP_BY_TARGET}"""

CLINICAL_FEATURES = f"""
SELECT ncrna_id, count(*) AS n_clinical_studies, avg(abs(correlation_r)) AS mean_clinical_r,
    count(*) FILTER (pvalue < 0.01) AS n_sig_clinical,
    count(*) FILTER (biomarker_type = 'prognostic') AS n_prognostic
FROM clinical_links {_GROUP_BY_TARGET}"""

PATHWAY_FEATURES = f"""
SELECT ncrna_id, count(*) AS n_pathways, min(enrichment_fdr) AS best_pathway_fdr,
    max(abs(pearson_r)) AS max_hub_correlation
FROM pathway_links {_GROUP_BY_TARGET}"""

LITERATURE_FEATURES = f"""
SELECT ncrna_id, count(*) AS n_lit_statements, avg(confidence_score) AS mean_lit_confidence,
    sum(is_contradictory)::BIGINT AS n_contradictory, count(DISTINCT pubmed_id) AS n_unique_papers,
    max(year) AS most_recent_year
FROM literature_evidence {_GROUP_BY_TARGET}"""

_PHENOTYPE_COUNTS = ", ".join(
    f"count(*) FILTER (phenotype_category = '{category}' AND phenotype_direction = '{direction}') AS n_{category}_{direction}"
    for category in ("steatosis", "fibrosis", "proliferation")
    for direction in ("improves", "worsens")
)

EFFECT_FEATURES = f"""
SELECT ncrna_id, count(*) AS n_effects, avg(evidence_score) AS mean_effect_confidence,
    count(*) FILTER (phenotype_direction = 'improves') AS n_improving_effects,
    count(*) FILTER (phenotype_direction = 'worsens') AS n_worsening_effects, {_PHENOTYPE_COUNTS}
FROM downstream_effects {_GROUP_BY_TARGET}"""

CURATED_FEATURES = f"""
SELECT {trim("symbol")} AS symbol,
    max(CASE evidence_tier WHEN 'Tier1' THEN 1 WHEN 'Tier2' THEN 0.66 WHEN 'Tier3' THEN 0.33 ELSE 0 END)
        ::DOUBLE AS curated_tier_score,
    max(if(is_contradictory = 1, 1, 0)) AS curated_contradiction_flag,
    max(if(disease_stage = 'HCC', 1, 0)) AS curated_hcc_flag,
    max(if(disease_stage = 'MASLD', 1, 0)) AS curated_masld_flag,
    max(if(disease_stage = 'Fibrosis', 1, 0)) AS curated_fibrosis_flag,
    max(if(disease_stage = 'MASH', 1, 0)) AS curated_mash_flag, count(*) AS curated_record_count
FROM curated_targets WHERE {trim("symbol")} <> '' GROUP BY 1"""

PANCANCER_FEATURES = f"""
SELECT * EXCLUDE (row_id) FROM ({PANCANCER_RECORDS}) WHERE symbol IS NOT NULL
QUALIFY row_id = max(row_id) OVER (PARTITION BY symbol)"""

STUDY_QUALITY = f"""
SELECT pert_id, {clip("quality")} AS evidence_quality FROM (
    SELECT pert_id,
        0.20 * CASE perturbation_type WHEN 'ASO' THEN 1 WHEN 'siRNA' THEN 0.95 WHEN 'CRISPRi' THEN 0.95
            WHEN 'KO' THEN 0.9 WHEN 'CRISPRa' THEN 0.85 WHEN 'OE' THEN 0.8 ELSE 0.6 END
        + 0.20 * CASE WHEN cell_model IN ('primary_hepatocyte', 'primary_hsc', 'human_biopsy_derived')
            THEN 1 WHEN cell_model = 'organoid' THEN 0.95 WHEN cell_model = 'in_vivo_mouse' THEN 0.9
            WHEN cell_model = 'cell_line_liver' THEN 0.7 WHEN cell_model = 'non_liver_cell_line' THEN 0.35
            ELSE 0.5 END
        + 0.20 * on_target_confidence + 0.15 * (1 - off_target_risk) + 0.15 * liver_relevance
        + 0.10 * CASE WHEN replicate_count >= 0 THEN least(ln(1 + replicate_count) / ln(4), 1) END
            AS quality
    FROM perturbation_evidence)"""


def _parse_markers(column: str) -> str:
    markers = f"[lower({trim('m')}) FOR m IN string_split(coalesce({column}, ''), '|')]"
    return f"list_distinct(list_filter({markers}, lambda name: name <> ''))"


def _overlap_fraction(reference: str, observed: str, default: float) -> str:
    return f"if(len({reference}) = 0, {default}, len(list_intersect({reference}, {observed})) / len({reference}))"


_COHERENCE_SCORE = """(0.35 * expected_match_score + 0.30 * marker_coherence_score + 0.25 * evidence_quality
    - 0.20 * safety_penalty)"""
_SETTING_KEY = "ncrna_id, gene_symbol, disease_context, cell_context"

_SCORED_STUDIES = f"""
SELECT pert_id, {_SETTING_KEY},
    (0.4 * if(wanted IS NULL OR wanted IN ('either', 'unknown', done), 1, 0)
        + 0.6 * CASE WHEN hoped IS NULL OR effect IS NULL OR hoped IN ('unknown', 'mixed')
            OR effect IN ('unknown', 'mixed') THEN 0.5 WHEN hoped = effect THEN 1 ELSE 0 END)::DOUBLE
        AS expected_match_score,
    ({_overlap_fraction("up", "seen_up", 0.5)} + {_overlap_fraction("down", "seen_down", 0.5)}) / 2 AS marker_coherence_score,
    {_overlap_fraction("unsafe", "seen_up || seen_down", 0)} AS safety_penalty, evidence_quality,
    {clip(_COHERENCE_SCORE)} AS coherence_score, effect
FROM (
    SELECT p.*, evidence_quality, lower({trim("preferred_intervention")}) AS wanted,
        lower({trim("perturbation_direction")}) AS done,
        lower({trim("expected_phenotype_direction")}) AS hoped,
        lower({trim("observed_primary_effect")}) AS effect,
        {_parse_markers("expected_marker_positive")} AS up, {_parse_markers("expected_marker_negative")} AS down,
        {_parse_markers("observed_marker_positive")} AS seen_up,
        {_parse_markers("observed_marker_negative")} AS seen_down,
        {_parse_markers("safety_liability_marker")} AS unsafe
    FROM perturbation_evidence p JOIN ({STUDY_QUALITY}) USING (pert_id)
    LEFT JOIN expected_biology e ON p.ncrna_id IS NOT DISTINCT FROM e.target_id
        AND p.gene_symbol IS NOT DISTINCT FROM e.gene_symbol
        AND p.disease_context IS NOT DISTINCT FROM e.disease_context
        AND p.cell_context IS NOT DISTINCT FROM e.cell_context)"""

STUDY_COHERENCE = f"SELECT * EXCLUDE (effect) FROM ({_SCORED_STUDIES})"

_FINAL_SCORE = """(0.70 * biologic_coherence_score + 0.20 * best_biologic_evidence
    + 0.10 * least(ln(1 + n_studies) / ln(5), 1) - 0.35 * contradiction_penalty)"""
_GROUP_AGGREGATES = f"""
    count(*) AS n_studies, count(*) FILTER (effect IN ('beneficial', 'improve')) AS n_supportive,
    count(*) FILTER (effect IN ('harmful', 'worsen')) AS n_opposing,
    n_studies - n_supportive - n_opposing AS n_unclear,
    (n_supportive * n_opposing > 0)::INT AS contradiction_flag,
    least(n_supportive, n_opposing) / greatest(n_supportive + n_opposing, 1) AS contradiction_ratio,
    coalesce(avg(coherence_score) FILTER (effect IN ('beneficial', 'improve')), 0) AS mean_supportive_score,
    coalesce(avg(coherence_score) FILTER (effect IN ('harmful', 'worsen')), 0) AS mean_opposing_score,
    0.6 * contradiction_ratio + if(mean_opposing_score > mean_supportive_score, 0.4, 0)
        AS contradiction_penalty,
    avg(coherence_score) AS biologic_coherence_score, max(coherence_score) AS best_biologic_evidence,
    avg(evidence_quality) AS mean_evidence_quality, avg(safety_penalty) AS mean_safety_penalty,
    count(*) AS perturbation_study_count, {clip(_FINAL_SCORE)} AS final_perturbation_biology_score"""
_SETTING_SUMMARY = f"(SELECT {_SETTING_KEY}, {_GROUP_AGGREGATES} FROM ({_SCORED_STUDIES}) GROUP BY {_SETTING_KEY})"
_COHERENCE_FEATURES = [
    "biologic_coherence_score",
    "best_biologic_evidence",
    "mean_evidence_quality",
    "mean_safety_penalty",
    "perturbation_study_count",
    "contradiction_flag",
    "contradiction_penalty",
    "final_perturbation_biology_score",
]

STUDY_CONTRADICTIONS = f"""
SELECT {_SETTING_KEY}, n_studies, n_supportive, n_opposing, n_unclear, contradiction_flag,
    contradiction_ratio, mean_supportive_score, mean_opposing_score, contradiction_penalty
FROM {_SETTING_SUMMARY}"""

TARGET_COHERENCE = (
    f"SELECT {_SETTING_KEY}, {', '.join(_COHERENCE_FEATURES)} FROM {_SETTING_SUMMARY}"
)


def _distinct_scopes(evidence_table: str) -> str:
    return f"""(SELECT DISTINCT disease_id, context_id FROM {evidence_table}
        WHERE disease_id IS NOT NULL AND context_id IS NOT NULL)"""


def _scope_coherence(evidence_table: str) -> str:
    return f"""
SELECT ncrna_id, disease_id, context_id, {", ".join(f"coalesce({c}, 0) AS {c}" for c in _COHERENCE_FEATURES)}
FROM (
    SELECT ncrna_id, disease_id, context_id, {_GROUP_AGGREGATES}
    FROM ({_SCORED_STUDIES}) JOIN {_distinct_scopes(evidence_table)} ON contains(lower(disease_context), lower(disease_id))
        AND contains(lower(cell_context), lower(context_id))
    WHERE ncrna_id IS NOT NULL GROUP BY 1, 2, 3)"""


SCOPE_COHERENCE = _scope_coherence("expression_evidence")


def feature_matrix(master_table: str, evidence_table: str) -> str:
    """Return the feature matrix query for the given master and expression evidence relations."""
    return f"""
WITH joined AS (
    SELECT * FROM (
        SELECT ncrna_id, {trim("symbol")} AS symbol, biotype, conservation_score, transcript_count,
            disease_id, context_id
        FROM {master_table}, {_distinct_scopes(evidence_table)})
    LEFT JOIN ({_expression_features(evidence_table)}) USING (ncrna_id, disease_id, context_id)
    LEFT JOIN ({_scope_coherence(evidence_table)}) USING (ncrna_id, disease_id, context_id)
    LEFT JOIN ({TRACTABILITY_FEATURES}) USING (ncrna_id)
    LEFT JOIN ({PERTURBATION_FEATURES}) USING (ncrna_id)
    LEFT JOIN ({CLINICAL_FEATURES}) USING (ncrna_id) LEFT JOIN ({PATHWAY_FEATURES}) USING (ncrna_id)
    LEFT JOIN ({LITERATURE_FEATURES}) USING (ncrna_id) LEFT JOIN ({EFFECT_FEATURES}) USING (ncrna_id)
    LEFT JOIN (SELECT * EXCLUDE (binding_id, parpi_model_version, ideepb_model_version, has_signal)
        FROM ({BINDING_FEATURES})) USING (ncrna_id)
    LEFT JOIN ({CURATED_FEATURES}) USING (symbol) LEFT JOIN ({PANCANCER_FEATURES}) USING (symbol)),
filled AS (
    SELECT ncrna_id, disease_id, context_id, symbol, biotype, coalesce(min_padj, 1) AS min_padj,
        coalesce(COLUMNS(* EXCLUDE (ncrna_id, disease_id, context_id, symbol, biotype, min_padj)), 0)
    FROM joined)
SELECT *, (curated_record_count > 0)::INT AS curated_exists, (mean_tau < 0.4)::INT AS risk_ubiquitous,
    (10 * n_contradictory > 3 * greatest(n_lit_statements, 1))::INT AS risk_contradictory_lit,
    (isoform_count > 5)::INT AS risk_high_isoforms
FROM filled"""


FEATURE_MATRIX = feature_matrix("ncrna_master", "expression_evidence")
