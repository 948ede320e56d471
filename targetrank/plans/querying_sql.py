"""DuckDB SQL equivalents of the store-wide jobs."""

from targetrank.plans.uploads_sql import APPENDED_EFFECTS, BINDING_FEATURES

TRACED_SCORES = f"""
WITH evidence AS (
    SELECT ncrna_id, disease_id, context_id, 'expression_evidence' AS source, evidence_id AS record_id,
        dataset_id AS subject, log2fc AS value, NULL::VARCHAR AS pubmed_id FROM expression_evidence
    UNION ALL SELECT ncrna_id, NULL, NULL, 'perturbation_evidence', pert_id, target_gene_effect, effect_size,
        pubmed_id FROM perturbation_evidence
    UNION ALL SELECT ncrna_id, NULL, NULL, 'clinical_links', clin_id, clinical_metric, correlation_r, pubmed_id
        FROM clinical_links
    UNION ALL SELECT ncrna_id, NULL, NULL, 'pathway_links', link_id, pathway_id, pearson_r, NULL FROM pathway_links
    UNION ALL SELECT ncrna_id, NULL, NULL, 'literature_evidence', lit_id, statement, confidence_score, pubmed_id
        FROM literature_evidence
    UNION ALL SELECT ncrna_id, NULL, NULL, 'downstream_effects', effect_id, target_gene, evidence_score, pubmed_id
        FROM (FROM downstream_effects UNION ALL BY NAME {APPENDED_EFFECTS})
    UNION ALL SELECT ncrna_id, NULL, NULL, 'binding_features', binding_id, NULL, binding_targetability_score, NULL
        FROM ({BINDING_FEATURES}))
SELECT score_id, s.ncrna_id, s.disease_id, s.context_id, symbol, source, record_id, subject, value, pubmed_id
FROM prior_scores s
LEFT JOIN ncrna_master m ON m.ncrna_id = s.ncrna_id
LEFT JOIN evidence e ON e.ncrna_id = s.ncrna_id
    AND (source <> 'expression_evidence' OR e.disease_id = s.disease_id AND e.context_id = s.context_id)"""

PARTITION_COUNTS = """
SELECT 'expression_evidence' AS table_name, count(*) AS n_rows, count(DISTINCT [dataset_id]) AS n_folders
FROM expression_evidence
UNION ALL SELECT 'prior_scores', count(*), count(DISTINCT [disease_id, context_id]) FROM prior_scores"""
