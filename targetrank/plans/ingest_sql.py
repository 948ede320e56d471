"""DuckDB SQL equivalents of the ingest jobs."""

from targetrank.plans.cohorts_sql import LABELLED_EXPRESSION_CTES
from targetrank.plans.text_sql import select_sheet_records, trim


def _incomplete_beta(x: str, one_minus_x: str, a: str, b: str) -> str:
    """Return SQL that evaluates the regularised incomplete beta function as a power series."""
    return f"""list_sum(list_transform(range((200 + 15 * df)::INT), lambda k: exp(
        ({a} + k) * ln({x}) + {b} * ln({one_minus_x}) + lgamma({a} + {b} + k) - lgamma({a} + 1 + k)
        - lgamma({b}))))"""


# Two-tailed t-test p-value. Requires ``df``, the squared statistic ``t2``, ``x`` = df / (df + t2) and ``rest`` = 1 - x.
T_TEST_PVALUE = f"""if(t2 > 3, {_incomplete_beta("x", "rest", "df / 2", "0.5")}, 1 - {_incomplete_beta("rest", "x", "0.5", "df / 2")})"""


def _moments(i: int, label: str) -> str:
    y = f"if(label = '{label}', log2(x + 0.5), NULL)"
    return f"""count({y}) AS n{i}, count(*) FILTER (expressed AND label = '{label}') AS e{i},
        avg(x) FILTER (label = '{label}') AS level{i},
        if(min({y}) = max({y}), min({y}), avg({y})) AS m{i},
        if(min({y}) = max({y}), 0, var_samp({y})) AS v{i}"""


_DIFFEXP_CTES = f"""{LABELLED_EXPRESSION_CTES},
moments AS (
    SELECT dataset_id, count_format, gene_id, count_format = 'tsv' AS welch,
        {_moments(1, "disease")}, {_moments(2, "healthy")}
    FROM levels GROUP BY 1, 2, 3
    HAVING n1 > 0 AND n2 > 0 AND if(count_format = 'tsv', greatest(e1, e2), e1 + e2) >= 3),
statistics AS MATERIALIZED (
    SELECT *, if(welch, log2((level1 + 0.5) / (level2 + 0.5)), m1 - m2) AS log2fc,
        if(welch, v1 / n1 + v2 / n2,
            ((n1 - 1) * v1 + (n2 - 1) * v2) / (n1 + n2 - 2) * (1 / n1 + 1 / n2)) AS spread,
        if(welch, spread ** 2 / ((v1 / n1) ** 2 / (n1 - 1) + (v2 / n2) ** 2 / (n2 - 1)),
            n1 + n2 - 2) AS df,
        (m1 - m2) ** 2 / spread AS t2, df / (df + t2) AS x, t2 / (df + t2) AS rest
    FROM moments),
ranked AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY dataset_id, count_format ORDER BY pvalue) AS place,
        count(*) OVER (PARTITION BY dataset_id, count_format) AS n_tests
    FROM (SELECT *, CASE WHEN (welch AND least(n1, n2) < 2) OR m1 = m2 THEN 1 WHEN spread = 0 THEN 0
        ELSE {T_TEST_PVALUE} END AS pvalue FROM statistics)),
tested AS MATERIALIZED (
    SELECT dataset_id, count_format, gene_id, log2fc, pvalue,
        least(1, min(pvalue * n_tests / place)
            OVER (PARTITION BY dataset_id, count_format ORDER BY place DESC)) AS padj,
        if(welch, (level1 + level2) / 2 + 0.5, 0) AS basemean, if(welch, level1, 0) AS tpm_disease,
        if(welch, level2, 0) AS tpm_healthy, if(log2fc > 1e-12, 'up', 'down') AS direction
    FROM ranked)"""


def _diffexp_query(count_format: str, extra_columns: str = "") -> str:
    return f"""WITH {_DIFFEXP_CTES} SELECT dataset_id, gene_id, log2fc, pvalue, padj, {extra_columns} direction
        FROM tested WHERE count_format = '{count_format}'"""


TSV_TESTS = _diffexp_query("tsv", "basemean, tpm_disease, tpm_healthy,")
CSV_TESTS = _diffexp_query("csv")
GCT_TESTS = _diffexp_query("gct")
HTSEQ_TESTS = _diffexp_query("htseq")

_INGEST_CTES = f"""{_DIFFEXP_CTES},
entries AS (
    SELECT dataset_id, count_format, coalesce(disease_id, 'DIS_001') AS disease_id,
        coalesce(context_id, 'CTX_001') AS context_id
    FROM {select_sheet_records("manifest", "dataset_id", "count_format", "disease_id", "context_id")}
    WHERE dataset_id IS NOT NULL QUALIFY row_id = max(row_id) OVER (PARTITION BY dataset_id)),
checked AS MATERIALIZED (
    SELECT *, CASE WHEN n1 IS NULL OR dataset_id NOT IN (SELECT dataset_id FROM described) THEN 'skipped'
        WHEN n1 * n2 = 0 THEN 'failed' ELSE 'ingested' END AS status
    FROM entries LEFT JOIN (
        SELECT dataset_id, count_format, count(*) FILTER (label = 'disease') AS n1,
            count(*) FILTER (label = 'healthy') AS n2
        FROM aligned GROUP BY ALL) USING (dataset_id, count_format)),
mapped AS MATERIALIZED (
    SELECT tested.*, disease_id, context_id, symbol, known_id
    FROM tested JOIN checked USING (dataset_id, count_format)
    JOIN {select_sheet_records("symbol_map", "ensembl_id", "symbol")} ON ensembl_id = gene_id
    LEFT JOIN (SELECT {trim("symbol")} AS symbol, max(ncrna_id) AS known_id FROM ncrna_master GROUP BY 1)
        USING (symbol)
    WHERE status = 'ingested' AND symbol IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dataset_id, symbol ORDER BY pvalue, gene_id) = 1),
registered AS MATERIALIZED (
    SELECT concat_ws('_', 'EXP', dataset_id, ncrna_id, disease_id, context_id) AS evidence_id, ncrna_id,
        disease_id, context_id, log2fc, pvalue, padj, basemean, tpm_disease, tpm_healthy,
        0::DOUBLE AS specificity_tau, direction, dataset_id, symbol, gene_id,
        known_id IS NULL AS is_new_target
    FROM (SELECT *, coalesce(known_id, printf('LNCRNA_%04d',
            dense_rank() OVER (PARTITION BY known_id IS NULL ORDER BY symbol)
            + (SELECT coalesce(max(ncrna_id[8:]::BIGINT), 0) FROM ncrna_master
                WHERE regexp_full_match(ncrna_id, 'LNCRNA_[0-9]+')))) AS ncrna_id
        FROM mapped))"""

MANIFEST_STATUS = f"""
WITH {_INGEST_CTES}
SELECT dataset_id, count_format, disease_id, context_id, status, n1 AS n_disease, n2 AS n_healthy,
    count(gene_id) AS n_genes_ingested, count(*) FILTER (padj < 0.05 AND abs(log2fc) > 1) AS n_sig_genes,
    count(*) FILTER (direction = 'up') AS n_up, count(*) FILTER (direction = 'down') AS n_down
FROM checked LEFT JOIN tested USING (dataset_id, count_format) WHERE status = 'ingested' GROUP BY ALL
UNION ALL BY NAME SELECT * EXCLUDE (n1, n2) FROM checked WHERE status <> 'ingested'"""

REGISTERED_EVIDENCE = f"WITH {_INGEST_CTES} SELECT * FROM registered"

# CTEs for the state of the evidence and master tables after ingestion: ``evidence_after`` and ``master_after``.
AFTER_LOAD_CTES = f"""{_INGEST_CTES},
evidence_after AS MATERIALIZED (
    SELECT * EXCLUDE (symbol, gene_id, is_new_target) FROM registered
    UNION ALL SELECT * EXCLUDE (added_date) FROM expression_evidence
    ANTI JOIN (SELECT dataset_id FROM checked WHERE status = 'ingested') USING (dataset_id)),
master_after AS MATERIALIZED (
    SELECT *, false AS is_new_target FROM ncrna_master
    UNION ALL BY NAME
    SELECT DISTINCT ncrna_id, symbol, is_new_target FROM registered WHERE is_new_target)"""

EVIDENCE_AFTER_LOAD = f"WITH {AFTER_LOAD_CTES} SELECT * FROM evidence_after"

# CTEs for the scopes affected by removing invalid cohorts (``touched``) and their remaining evidence (``evidence_left``).
AFTER_WITHDRAWAL_CTES = f"""{_INGEST_CTES},
invalid AS (SELECT dataset_id FROM checked WHERE status <> 'ingested'),
touched AS MATERIALIZED (
    SELECT disease_id, context_id, count(*) AS n_withdrawn
    FROM expression_evidence SEMI JOIN invalid USING (dataset_id) GROUP BY ALL),
evidence_left AS MATERIALIZED (
    FROM expression_evidence ANTI JOIN invalid USING (dataset_id) SEMI JOIN touched USING (disease_id, context_id))"""
