"""DuckDB reference query for correlations between target expression and patient traits."""

from targetrank.functions.stats import PERFECT_FIT
from targetrank.plans.cohorts_sql import LABELLED_EXPRESSION_CTES, SAMPLE_TRAITS
from targetrank.plans.ingest_sql import T_TEST_PVALUE
from targetrank.plans.text_sql import select_sheet_records, trim

_FROM_DATASET_SAMPLES = "FROM described d WHERE d.dataset_id = s.dataset_id"

TRAIT_CORRELATIONS = f"""
WITH {LABELLED_EXPRESSION_CTES},
matched AS MATERIALIZED (
    SELECT dataset_id, count_format, sample_pos, CASE count_format
        WHEN 'htseq' THEN (SELECT min(d.sample_pos) {_FROM_DATASET_SAMPLES} AND d.accession = s.sample_id)
        WHEN 'gct' THEN coalesce(
            (SELECT max(d.sample_pos) {_FROM_DATASET_SAMPLES} AND d.accession = s.sample_id),
            (SELECT max(d.sample_pos) {_FROM_DATASET_SAMPLES} AND d.source_name = s.sample_id), sample_pos)
        ELSE sample_pos END AS described_pos
    FROM aligned s),
traits AS MATERIALIZED (
    SELECT dataset_id, sample_pos AS described_pos, attribute AS clinical_metric, numeric_value AS measure
    FROM ({SAMPLE_TRAITS}) WHERE numeric_value IS NOT NULL),
correlated AS MATERIALIZED (
    SELECT dataset_id, count_format, gene_id, clinical_metric, count(*) AS n_samples, corr(y, measure) AS r
    FROM (SELECT *, log2(greatest(x, 0) + 0.5) AS y FROM levels)
    JOIN matched USING (dataset_id, count_format, sample_pos) JOIN traits USING (dataset_id, described_pos)
    GROUP BY ALL HAVING n_samples >= 3 AND max(y) - min(y) > 1e-9 AND max(measure) - min(measure) > 1e-9),
targets AS (
    SELECT DISTINCT ensembl_id AS gene_id, ncrna_id FROM {select_sheet_records("symbol_map", "ensembl_id", "symbol")}
    JOIN (SELECT {trim("symbol")} AS symbol, max(ncrna_id) AS ncrna_id FROM ncrna_master GROUP BY 1) USING (symbol))
SELECT dataset_id, count_format, gene_id, ncrna_id, clinical_metric, n_samples, r AS correlation_r,
    CASE WHEN x <= {PERFECT_FIT} THEN 0 WHEN rest = 0 THEN 1 ELSE {T_TEST_PVALUE} END AS pvalue
FROM (SELECT *, n_samples - 2 AS df, r * r AS rest, 1 - rest AS x, df * rest / x AS t2 FROM correlated)
JOIN targets USING (gene_id)"""
