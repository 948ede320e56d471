"""DuckDB reference queries for the audit jobs, assuming all tables and columns are present."""

from targetrank.plans.cohorts_sql import SAMPLE_METADATA
from targetrank.plans.text_sql import trim

_EVIDENCE = [
    "expression_evidence",
    "perturbation_evidence",
    "clinical_links",
    "pathway_links",
    "literature_evidence",
    "downstream_effects",
]

HEALTH_CHECKS = f"""
SELECT check_name, n::BIGINT AS n, if(n = 0, at_zero, 'OK') AS status FROM (VALUES
    ('missing_tables', 0, 'OK'), ('missing_score_columns', 0, 'OK'), ('missing_pancan_columns', 0, 'OK'),
    ('missing_curated_columns', 0, 'OK'), ('score_rows', (SELECT count(*) FROM prior_scores), 'FAIL'),
    ('master_rows', (SELECT count(*) FROM ncrna_master), 'FAIL'),
    ('curated_rows', (SELECT count(*) FROM curated_targets), 'WARN'),
    ('distinct_diseases', (SELECT count(DISTINCT disease_id) FROM prior_scores), 'OK'),
    ('distinct_contexts', (SELECT count(DISTINCT context_id) FROM prior_scores), 'OK'),
    ('scores_with_pancan', (SELECT count(expr_mean_tcga_pancan) FROM prior_scores), 'WARN'),
    ('curated_with_symbol', (SELECT count(*) FROM curated_targets WHERE {trim("symbol")} <> ''), 'OK')
) checks(check_name, n, at_zero)"""

_RANGE_CHECK_COLUMNS = "COLUMNS('^(translational|relevance|specificity|mechanism|tractability|human_evidence|risk)_score')"


def _per_column_check(check_name: str, aggregates: str) -> str:
    return f"""SELECT '{check_name}' AS check_name, * FROM (SELECT {aggregates} FROM prior_scores)
        UNPIVOT INCLUDE NULLS (value FOR subject IN (COLUMNS(*)))"""


SCORE_AUDIT = f"""
WITH named AS (SELECT symbol FROM prior_scores LEFT JOIN ncrna_master USING (ncrna_id)),
symbols AS (SELECT symbol, count(*) AS n FROM curated_targets WHERE symbol IS NOT NULL GROUP BY 1),
unscored AS (SELECT * FROM symbols ANTI JOIN named USING (symbol))
{_per_column_check("nulls", "count(*) - count(COLUMNS(*))")}
UNION ALL {_per_column_check("min", f"min({_RANGE_CHECK_COLUMNS})")}
UNION ALL {_per_column_check("max", f"max({_RANGE_CHECK_COLUMNS})")}
UNION ALL SELECT 'rows', 'prior_scores', count(*) FROM prior_scores
UNION ALL SELECT 'duplicate_keys', 'prior_scores',
    count(*) - count(DISTINCT [ncrna_id, disease_id, context_id]) FROM prior_scores
UNION ALL SELECT 'no_master_symbol', 'prior_scores', count(*) FROM named WHERE symbol IS NULL
UNION ALL SELECT 'rows', 'curated_targets', count(*) FROM curated_targets
UNION ALL SELECT 'contradictory', 'curated_targets', coalesce(sum(is_contradictory), 0) FROM curated_targets
UNION ALL SELECT 'unscored_symbols', 'curated_targets', count(*) FROM unscored
UNION ALL (SELECT 'unscored_symbol', * FROM unscored ORDER BY symbol LIMIT 20)
UNION ALL (SELECT 'top_symbol', * FROM symbols ORDER BY n DESC, symbol LIMIT 10)"""

UNSCORED_SYMBOLS = f"""
WITH targets AS MATERIALIZED (SELECT *, upper({trim("symbol")}) AS folded FROM ncrna_master),
unscored AS (
    SELECT upper({trim("symbol")}) AS wanted FROM curated_targets WHERE wanted <> ''
    EXCEPT SELECT folded FROM targets SEMI JOIN prior_scores USING (ncrna_id))
SELECT wanted AS symbol,
    if(wanted IN (SELECT folded FROM targets), 'in_master_unscored', 'not_in_master') AS status,
    ncrna_id AS candidate_id, targets.symbol AS candidate_symbol, biotype AS candidate_biotype
FROM unscored LEFT JOIN targets ON contains(folded, wanted)"""

UNKNOWN_TARGETS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, ncrna_id, count(*) AS n_rows,
        (SELECT min(m.ncrna_id) FROM ncrna_master m WHERE m.ensembl_id = t.ncrna_id) AS suggested_id
    FROM {table} t ANTI JOIN ncrna_master USING (ncrna_id) GROUP BY t.ncrna_id"""
    for table in [*_EVIDENCE, "prior_scores"]
)

FREQUENCIES = f"""
SELECT *, count(*) AS n FROM (
    SELECT 'effects' AS report, symbol AS value, phenotype_category, phenotype_direction
    FROM downstream_effects LEFT JOIN ncrna_master USING (ncrna_id)
    UNION ALL SELECT 'curated_tier', evidence_tier, NULL, NULL FROM curated_targets
    UNION ALL SELECT 'curated_stage', disease_stage, NULL, NULL FROM curated_targets
    UNION ALL SELECT 'sample_label', disease_label, NULL, NULL FROM ({SAMPLE_METADATA}))
GROUP BY ALL"""
