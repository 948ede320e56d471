"""DuckDB SQL equivalents of the upload jobs."""

from targetrank.operators.uploads import (
    BINDING_SIGNALS,
    BINDING_VERSIONS,
    CURATION_TEXT_COLUMNS,
    EFFECT_FIELDS,
    PANCANCER_COLUMNS,
    PANCANCER_STATISTICS,
)
from targetrank.plans.text_sql import parse_integer, number, select_sheet_records, trim

NUMBERED_CURATION = f"""
SELECT printf('CUR_%03d', n) AS curated_id, printf('LIT2_%03d', n) AS lit_id,
    {", ".join(f"coalesce({name}, '') AS {name}" for name in CURATION_TEXT_COLUMNS[:-1])},
    coalesce(is_contradictory, 0) AS is_contradictory, coalesce(curator_note, '') AS curator_note
FROM (SELECT *, row_number() OVER (ORDER BY row_id) AS n FROM curated_targets)"""

LATEST_BINDINGS = f"""
SELECT *, greatest({", ".join(f"abs({name})" for name in BINDING_SIGNALS)}) > 0 AS has_signal
FROM (
    SELECT ncrna_id, 'BND_' || ncrna_id AS binding_id, row_id,
        {", ".join(f"coalesce({number(name)}, 0) AS {name}" for name in BINDING_SIGNALS)},
        {", ".join(BINDING_VERSIONS)}
    FROM {select_sheet_records("binding", "ncrna_id", *BINDING_SIGNALS, *BINDING_VERSIONS)}
    WHERE ncrna_id IS NOT NULL QUALIFY row_id = max(row_id) OVER (PARTITION BY ncrna_id))"""

BINDING_FEATURES = f"SELECT * EXCLUDE (row_id) FROM ({LATEST_BINDINGS})"

VALIDATED_EFFECTS = f"""
WITH cleaned AS (
    SELECT * REPLACE (
        lower(coalesce(effect_direction, 'unknown')) AS effect_direction,
        lower(coalesce(effect_type, 'unknown')) AS effect_type,
        lower(coalesce(phenotype_category, 'unknown')) AS phenotype_category,
        lower(coalesce(phenotype_direction, 'neutral')) AS phenotype_direction,
        coalesce(evidence_type, 'unknown') AS evidence_type,
        lower(coalesce(evidence_source, 'internal')) AS evidence_source,
        least(1, greatest(0, {number("evidence_score")})) AS evidence_score)
    FROM {select_sheet_records("effects", "symbol", *EFFECT_FIELDS)})
SELECT *, flatten([
    if(effect_direction IN ('up', 'down', 'mixed', 'neutral'), [], ['effect_direction']),
    if(effect_type IN ('expression', 'splicing', 'epigenetic', 'protein_stability', 'translation',
        'localization', 'unknown'), [], ['effect_type']),
    if(phenotype_direction IN ('improves', 'worsens', 'neutral', 'mixed'), [], ['phenotype_direction']),
    if(evidence_source IN ('literature', 'perturbation_dataset', 'inferred', 'internal'),
        [], ['evidence_source']),
    if(evidence_type IN ('ASO', 'siRNA', 'CRISPRi', 'CRISPRa', 'overexpression', 'correlation',
        'knockdown', 'knockout', 'unknown'), [], ['evidence_type'])]) AS violations,
    CASE WHEN len(violations) > 0 THEN 'invalid'
        WHEN symbol IS NULL OR target_gene IS NULL THEN 'incomplete' ELSE 'accepted' END AS status
FROM cleaned"""

APPENDED_EFFECTS = f"""
SELECT printf('EFF_%03d', row_number() OVER (ORDER BY row_id, ncrna_id)
        + (SELECT coalesce(max(effect_id[5:]::BIGINT), 0) FROM downstream_effects
            WHERE regexp_full_match(effect_id, 'EFF_[0-9]+'))) AS effect_id,
    ncrna_id, row_id, {", ".join(EFFECT_FIELDS)}
FROM ({VALIDATED_EFFECTS}) e JOIN ncrna_master m ON e.symbol = {trim("m.symbol")}
WHERE status = 'accepted'"""

_MASTER_COLUMNS = [
    "ncrna_id",
    "symbol",
    "aliases",
    "biotype",
    "chrom",
    "start_pos",
    "end_pos",
    "strand",
    "transcript_count",
    "conservation_score",
    "ensembl_id",
]

PATCHED_MASTER = f"""
WITH first_of_symbol AS (
    SELECT * FROM {select_sheet_records("master_patch", *_MASTER_COLUMNS)} p
    WHERE ncrna_id IS NOT NULL AND symbol IS NOT NULL AND NOT EXISTS (
        FROM ncrna_master m WHERE m.ncrna_id = p.ncrna_id OR upper(m.symbol) = upper(p.symbol))
    QUALIFY row_id = min(row_id) OVER (PARTITION BY upper(symbol)))
SELECT {", ".join(_MASTER_COLUMNS)}, false AS inserted FROM ncrna_master
UNION ALL
SELECT ncrna_id, symbol, aliases, biotype, chrom, {parse_integer("start_pos")}, {parse_integer("end_pos")}, strand,
    {parse_integer("transcript_count")}, {number("conservation_score")}, ensembl_id, true
FROM first_of_symbol QUALIFY row_id = min(row_id) OVER (PARTITION BY ncrna_id)"""

PANCANCER_RECORDS = f"""
SELECT row_id, coalesce(symbol, gene_symbol, genesymbol) AS symbol,
    {", ".join(f"{number(name)} AS {name}" for name in PANCANCER_STATISTICS)},
    CASE {number("in_tcga_pancan_expr")} WHEN 0 THEN 0 WHEN 1 THEN 1 END AS in_tcga_pancan_expr
FROM {select_sheet_records("pancancer", "symbol", "gene_symbol", "genesymbol", *PANCANCER_COLUMNS)}"""

ANNOTATED_GENES = f"""
SELECT ensembl_id, symbol, {", ".join(PANCANCER_COLUMNS)}
FROM {select_sheet_records("symbol_map", "ensembl_id", "symbol")} LEFT JOIN ({PANCANCER_RECORDS}) USING (symbol)"""
