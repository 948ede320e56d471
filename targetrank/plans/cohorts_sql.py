"""DuckDB SQL equivalents of the cohort jobs."""

from targetrank.plans.text_sql import (
    WHITESPACE_PATTERN,
    parse_integer,
    number,
    select_sheet_records,
    trim,
)

_DISTINCT_LINES = (
    "(SELECT DISTINCT dataset_id, file_name, line_no, line FROM cohort_lines)"
)
_UNQUOTED_CELL = f"trim({trim('cell')}, '\"')"

COUNT_MATRIX_CELLS = f"""
WITH latest AS (
    SELECT *, file_name[-6:-4] AS count_format FROM {_DISTINCT_LINES}
    WHERE file_name LIKE '%.tsv.gz' OR file_name LIKE '%.csv.gz'
    QUALIFY file_name = max(file_name) OVER (PARTITION BY dataset_id, count_format)),
split AS (
    SELECT dataset_id, count_format,
        row_number() OVER (PARTITION BY dataset_id, count_format ORDER BY line_no) AS n,
        list_transform(string_split(line, if(count_format = 'csv', ',', chr(9))),
            lambda cell: {_UNQUOTED_CELL}) AS cells
    FROM latest WHERE {trim("line")} <> ''),
samples AS (
    SELECT dataset_id, count_format, unnest(range(1, len(cells)))::INT AS sample_pos,
        unnest(cells[2:]) AS sample_id
    FROM split WHERE n = 1),
genes AS (
    SELECT *, cells[1] AS gene_id FROM split WHERE n > 1 AND cells[1] <> ''
    QUALIFY n = min(n) OVER (PARTITION BY dataset_id, count_format, gene_id)),
long AS (
    SELECT *, {trim("cells[sample_pos + 1]")} AS cell
    FROM genes JOIN samples USING (dataset_id, count_format))
SELECT dataset_id, count_format, gene_id, sample_pos, sample_id, coalesce({number("cell")}, 0) AS value
FROM long"""

GCT_CELLS = f"""
WITH latest AS (
    SELECT *, {trim("line")} AS text FROM {_DISTINCT_LINES} WHERE file_name LIKE '%.gct.gz'
    QUALIFY file_name = max(file_name) OVER (PARTITION BY dataset_id)),
split AS (
    SELECT dataset_id, line_no,
        list_transform(string_split(line, chr(9)), lambda cell: {trim("cell")}) AS cells,
        min(if(regexp_matches(text, '^[#0-9]'), NULL, line_no)) OVER (PARTITION BY dataset_id) AS head
    FROM latest WHERE text <> ''),
samples AS (
    SELECT *, row_number() OVER (PARTITION BY dataset_id ORDER BY place)::INT AS sample_pos
    FROM (SELECT dataset_id, unnest(range(2, len(cells) + 1)) AS place, unnest(cells[2:]) AS sample_id
        FROM split WHERE line_no = head)
    WHERE sample_id NOT IN ('Description', 'description', 'gene_id', 'Name')),
genes AS (
    SELECT *, cells[1] AS gene_id FROM split WHERE line_no > head AND cells[1] <> ''
    QUALIFY line_no = min(line_no) OVER (PARTITION BY dataset_id, gene_id))
SELECT dataset_id, gene_id, sample_pos, sample_id, coalesce({number("cells[place]")}, 0) AS value
FROM genes JOIN samples USING (dataset_id)"""

_LAST_COUNTS = f"""
SELECT dataset_id, file_name, cells[1] AS gene_id, arg_max(n, line_no) AS n
FROM (
    SELECT *, list_transform(string_split({trim("line")}, chr(9)), lambda cell: {trim("cell")}) AS cells,
        {parse_integer("cells[2]")} AS n
    FROM cohort_lines WHERE file_name LIKE '%.counts.txt.gz')
WHERE n IS NOT NULL AND cells[1] NOT IN
    ('__no_feature', '__ambiguous', '__too_low_aQual', '__not_aligned', '__alignment_not_unique')
GROUP BY 1, 2, 3"""

HTSEQ_CELLS = f"""
WITH samples AS (
    SELECT *, row_number() OVER (PARTITION BY dataset_id ORDER BY sample_id)::INT AS sample_pos
    FROM (SELECT dataset_id, split_part(file_name, '_', 1) AS sample_id, max(file_name) AS file_name
        FROM cohort_lines WHERE file_name LIKE '%.counts.txt.gz' GROUP BY 1, 2)),
counted AS (
    SELECT dataset_id, sample_pos, gene_id, n
    FROM ({_LAST_COUNTS}) JOIN samples USING (dataset_id, file_name))
SELECT dataset_id, gene_id, sample_pos, sample_id, coalesce(n, 0)::DOUBLE AS value
FROM (SELECT DISTINCT dataset_id, gene_id FROM counted)
JOIN samples USING (dataset_id) LEFT JOIN counted USING (dataset_id, sample_pos, gene_id)"""

SAMPLE_TOTALS = f"""
SELECT dataset_id, file_name, count(*) AS n_genes, count(*) FILTER (n > 0) AS n_detected,
    sum(n)::BIGINT AS total_count
FROM ({_LAST_COUNTS}) GROUP BY ALL"""

DESCRIBED_SAMPLES = f"""
WITH split AS (
    SELECT dataset_id, file_name, line_no, string_split({trim("line")}, chr(9)) AS cells, cells[1] AS key,
        list_transform(cells[2:], lambda cell: {_UNQUOTED_CELL}) AS items
    FROM {_DISTINCT_LINES} WHERE ends_with(file_name, 'series_matrix.txt.gz')),
files AS (
    SELECT dataset_id, file_name,
        arg_max(items, line_no) FILTER (key = '!Sample_geo_accession') AS accessions,
        arg_max(items, line_no) FILTER (key = '!Sample_title') AS titles,
        arg_max(items, line_no) FILTER (key = '!Sample_source_name_ch1') AS sources,
        list(items ORDER BY line_no) FILTER (key = '!Sample_characteristics_ch1') AS traits
    FROM split GROUP BY ALL)
SELECT dataset_id, row_number() OVER (PARTITION BY dataset_id ORDER BY file_name, place)::INT AS sample_pos,
    accessions[place] AS accession, titles[place] AS title, sources[place] AS source_name,
    coalesce([items[place] FOR items IN traits IF len(items) >= place], []) AS characteristics
FROM (SELECT *, unnest(range(1, len(accessions) + 1)) AS place FROM files)"""


def _last_score(score_name: str) -> str:
    pattern = f"'{score_name}[: ]+([0-9]+)'"
    matches = f"[regexp_extract(t, {pattern}, 1) FOR t IN texts IF regexp_matches(t, {pattern})]"
    return f"TRY_CAST(({matches})[-1] AS BIGINT)"


_LABELLED_SAMPLES = f"""
SELECT dataset_id, sample_pos, accession, source_name,
    {_last_score("nafld activity score")} AS nas_score, {_last_score("fibrosis stage")} AS fibrosis_stage,
    CASE WHEN title LIKE 'NAFL%' OR title LIKE 'NASH%' THEN 'disease'
        WHEN title LIKE 'Normal-weight%' OR title LIKE 'Obese%' THEN 'healthy' END AS by_prefix,
    list_any_value([CASE WHEN regexp_matches(t, 'nas score: 0|nas:0') THEN 'healthy'
        WHEN regexp_matches(t, 'nas score:|nas:') THEN 'disease'
        WHEN regexp_matches(t, 'healthy|normal|control') THEN 'healthy'
        WHEN regexp_matches(t, 'nash|nafld|masld|steatosis|fibrosis|cirrhosis') THEN 'disease' END
        FOR t IN texts]) AS by_first_match,
    CASE coalesce(nas_score > 1, fibrosis_stage > 0)
        WHEN true THEN 'disease' WHEN false THEN 'healthy' END AS by_activity,
    CASE coalesce(fibrosis_stage > 0, nas_score > 1)
        WHEN true THEN 'disease' WHEN false THEN 'healthy' END AS by_fibrosis
FROM (SELECT *, [lower(t) FOR t IN characteristics] AS texts FROM ({DESCRIBED_SAMPLES}))"""

SAMPLE_LABELS = f"SELECT * EXCLUDE (source_name) FROM ({_LABELLED_SAMPLES})"

_ALL_CELLS = f"""
SELECT * FROM ({COUNT_MATRIX_CELLS})
UNION ALL BY NAME SELECT *, 'gct' AS count_format FROM ({GCT_CELLS})
UNION ALL BY NAME SELECT *, 'htseq' AS count_format FROM ({HTSEQ_CELLS})"""

_FROM_DATASET_SAMPLES = "FROM described d WHERE d.dataset_id = s.dataset_id"

# Shared CTEs: ``aligned`` labels each matrix sample, and ``levels`` holds the labelled expression values.
LABELLED_EXPRESSION_CTES = f"""
every_cell AS MATERIALIZED ({_ALL_CELLS}),
described AS MATERIALIZED ({_LABELLED_SAMPLES}),
aligned AS MATERIALIZED (
    SELECT s.*, CASE count_format WHEN 'tsv' THEN p.by_prefix WHEN 'csv' THEN p.by_activity
        WHEN 'htseq' THEN
            (SELECT arg_min(d.by_first_match, d.sample_pos) {_FROM_DATASET_SAMPLES} AND d.accession = s.sample_id)
        ELSE coalesce(
            (SELECT arg_max(d.by_fibrosis, d.sample_pos) {_FROM_DATASET_SAMPLES} AND d.accession = s.sample_id),
            (SELECT arg_max(d.by_fibrosis, d.sample_pos) {_FROM_DATASET_SAMPLES} AND d.source_name = s.sample_id),
            p.by_fibrosis) END AS label
    FROM (SELECT DISTINCT dataset_id, count_format, sample_pos, sample_id FROM every_cell) s
    LEFT JOIN described p USING (dataset_id, sample_pos)),
levels AS (
    SELECT *, sum(value) OVER (PARTITION BY dataset_id, count_format, sample_pos) AS total,
        if(count_format = 'gct', greatest(value, 0), value / if(total = 0, 1, total) * 1e6) AS x,
        x >= if(count_format = 'gct', 1, 0.5) AS expressed
    FROM every_cell JOIN aligned USING (dataset_id, count_format, sample_pos, sample_id))"""

ALIGNED_SAMPLES = f"WITH {LABELLED_EXPRESSION_CTES} SELECT * FROM aligned"

COUNTS_PER_MILLION = f"""
SELECT dataset_id, count_format, gene_id, sample_pos,
    value / coalesce(nullif(sum(value) OVER (PARTITION BY dataset_id, count_format, sample_pos), 0), 1)
        * 1e6 AS cpm
FROM ({_ALL_CELLS}) WHERE count_format <> 'gct'"""

EXPRESSION_FILTER = f"""
WITH {LABELLED_EXPRESSION_CTES}
SELECT dataset_id, count_format, gene_id,
    count(*) FILTER (expressed AND label = 'disease') AS n_disease_expressed,
    count(*) FILTER (expressed AND label = 'healthy') AS n_healthy_expressed,
    n_disease_expressed >= 3 OR n_healthy_expressed >= 3 AS keep_either_group,
    n_disease_expressed + n_healthy_expressed >= 3 AS keep_pooled
FROM levels GROUP BY 1, 2, 3"""

_DISEASE_STAGE = "if(disease_label IN ('Obese', 'Healthy'), 'Control', disease_label) AS disease_stage"

SAMPLE_METADATA = f"""
SELECT dataset_id, sample_pos, title AS sample_id,
    CASE WHEN trait ILIKE '%nash%' THEN 'NASH' WHEN trait ILIKE '%nafl%' THEN 'NAFL'
        WHEN trait ILIKE '%obese%' THEN 'Obese'
        WHEN trait ILIKE '%healthy%' OR trait ILIKE '%normal weight%' OR trait ILIKE '%control%'
        THEN 'Healthy' ELSE 'REVIEW' END AS disease_label,
    {_DISEASE_STAGE}, trait AS characteristic
FROM (SELECT *, characteristics[-1] AS trait FROM ({DESCRIBED_SAMPLES}))"""

SAMPLE_SHEET = f"""
SELECT dataset_id, count_format, sample_pos, sample_id,
    CASE WHEN s LIKE '%NASH%' THEN 'NASH' WHEN s LIKE '%NAFL%' THEN 'NAFL'
        WHEN s LIKE '%OBESE%' OR starts_with(s, 'OB_') THEN 'Obese'
        WHEN s LIKE '%HEALTHY%' OR s LIKE '%CTRL%' OR s LIKE '%CONTROL%' OR starts_with(s, 'H_')
        THEN 'Healthy' ELSE 'REVIEW' END AS disease_label, {_DISEASE_STAGE}
FROM (SELECT DISTINCT * EXCLUDE (gene_id, value), upper({trim("sample_id")}) AS s
    FROM ({COUNT_MATRIX_CELLS}))"""

EXPRESSION_SUMMARY = f"""
SELECT dataset_id, count_format, gene_id, avg(value) AS expr_mean, stddev_samp(value) AS expr_std,
    median(value) AS expr_median, max(value) AS expr_max,
    avg((value > 0)::INT) AS expr_nonzero_fraction, if(expr_mean > 0, expr_std / expr_mean, 0) AS expr_cv,
    ln(if(expr_mean > -1, 1 + expr_mean, NULL)) AS expr_log1p_mean,
    ln(if(expr_max > -1, 1 + expr_max, NULL)) AS expr_log1p_max
FROM ({COUNT_MATRIX_CELLS}) GROUP BY 1, 2, 3"""

FALSE_DISCOVERY_RATES = """
SELECT evidence_id, ncrna_id, dataset_id, pvalue, n_tests,
    least(1, min(pvalue * n_tests / place) OVER (PARTITION BY dataset_id ORDER BY place DESC)) AS padj
FROM (
    SELECT *, count(*) OVER (PARTITION BY dataset_id) AS n_tests,
        row_number() OVER (PARTITION BY dataset_id ORDER BY pvalue) AS place
    FROM expression_evidence WHERE dataset_id IS NOT NULL AND pvalue BETWEEN 0 AND 1)"""

SUMMARY_BY_SYMBOL = f"""
SELECT coalesce(symbol, gene_id) AS symbol, count(*) OVER named AS n_summaries, s.*
FROM ({EXPRESSION_SUMMARY}) s
LEFT JOIN (SELECT DISTINCT ensembl_id AS gene_id, symbol FROM {select_sheet_records("symbol_map", "ensembl_id", "symbol")}
    WHERE symbol IS NOT NULL) USING (gene_id)
WINDOW named AS (PARTITION BY coalesce(symbol, gene_id))
QUALIFY row_number() OVER (named ORDER BY dataset_id, count_format, gene_id) = 1"""

SAMPLE_TRAITS = f"""
WITH parts AS (
    SELECT dataset_id, sample_pos, accession, title, string_split(unnest(characteristics), ':') AS part,
        generate_subscripts(characteristics, 1) AS place
    FROM ({DESCRIBED_SAMPLES})),
traits AS (
    SELECT *, regexp_replace(lower({trim("part[1]")}), '{WHITESPACE_PATTERN}+', '_', 'g') AS attribute,
        nullif({trim("array_to_string(part[2:], ':')")}, '') AS value
    FROM parts WHERE len(part) > 1)
SELECT * EXCLUDE (part, place), {number("value")} AS numeric_value
FROM traits WHERE attribute <> ''
QUALIFY place = max(place) OVER (PARTITION BY dataset_id, sample_pos, attribute)"""
