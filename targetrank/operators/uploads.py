"""Clean and validate uploads from curators and collaborators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from targetrank.functions.formulas import clip
from targetrank.functions.lists import non_null_array
from targetrank.functions.text import max_serial_number, format_serial_id, trim
from targetrank.operators.joins import lookup, tiled_join
from targetrank.operators.ordering import first_per_key, add_row_numbers
from targetrank.runtime import run_concurrently, materialize_as_parquet
from targetrank.schemas import require_columns
from targetrank.sources.sheets import parse_records

# Required text columns in the curation file.
CURATION_TEXT_COLUMNS = [
    "symbol",
    "aliases",
    "disease_stage",
    "disease_label",
    "evidence_tier",
    "direction",
    "mechanism_note",
    "modality_bias",
    "cell_context",
    "source_type",
    "source_ref",
    "pmid",
    "curator_note",
]
# Cast via double: spreadsheets export the flag as 1.0 when its column has missing values.
CONTRADICTION_FLAG_EXPR = (
    "coalesce(try_cast(try_cast(is_contradictory AS double) AS int), 0)"
)

# Numeric and model version columns of a binding record.
BINDING_SIGNALS = [
    "n_high_conf_rbps",
    "max_rbp_score",
    "mean_top5_rbp_score",
    "liver_rbp_score",
    "max_peak_score",
    "peak_density",
    "n_binding_hotspots",
    "hotspot_5prime_fraction",
    "hotspot_3prime_fraction",
    "binding_mechanism_score",
    "binding_targetability_score",
    "binding_risk_score",
]
BINDING_VERSIONS = ["parpi_model_version", "ideepb_model_version"]

# Fields that follow the symbol in an effect record.
EFFECT_FIELDS = [
    "target_gene",
    "target_ensembl_id",
    "effect_direction",
    "effect_type",
    "phenotype_category",
    "phenotype_direction",
    "evidence_type",
    "evidence_source",
    "evidence_score",
    "pubmed_id",
    "dataset_id",
    "notes",
]
# Defaults for missing categorical fields of an effect record.
EFFECT_DEFAULTS = {
    "effect_direction": "unknown",
    "effect_type": "unknown",
    "phenotype_category": "unknown",
    "phenotype_direction": "neutral",
    "evidence_type": "unknown",
    "evidence_source": "internal",
}
# Allowed values for the categorical fields of an effect record.
EFFECT_VOCABULARIES = {
    "effect_direction": ["up", "down", "mixed", "neutral"],
    "effect_type": [
        "expression",
        "splicing",
        "epigenetic",
        "protein_stability",
        "translation",
        "localization",
        "unknown",
    ],
    "phenotype_direction": ["improves", "worsens", "neutral", "mixed"],
    "evidence_source": ["literature", "perturbation_dataset", "inferred", "internal"],
    "evidence_type": [
        "ASO",
        "siRNA",
        "CRISPRi",
        "CRISPRa",
        "overexpression",
        "correlation",
        "knockdown",
        "knockout",
        "unknown",
    ],
}

PANCANCER_STATISTICS = [
    f"expr_{name}_tcga_pancan"
    for name in ("mean", "median", "std", "min", "max", "q1", "q3", "iqr", "prevalence")
]
PANCANCER_FLAG = "in_tcga_pancan_expr"
PANCANCER_COLUMNS = [*PANCANCER_STATISTICS, PANCANCER_FLAG]


def assign_curation_ids(curation: DataFrame) -> DataFrame:
    """Assign ids to curation rows in file order. Text is preserved, with nulls replaced by empty strings."""
    require_columns(
        curation, [*CURATION_TEXT_COLUMNS, "is_contradictory"], "the curation"
    )
    *text_exprs, note_expr = [
        f"coalesce(CAST({name} AS string), '') AS {name}"
        for name in CURATION_TEXT_COLUMNS
    ]
    flag_expr = f"{CONTRADICTION_FLAG_EXPR} AS is_contradictory"
    return add_row_numbers(curation, [], ["row_id"]).select(
        format_serial_id("CUR_", F.col("position"), 3).alias("curated_id"),
        format_serial_id("LIT2_", F.col("position"), 3).alias("lit_id"),
        *map(F.expr, [*text_exprs, flag_expr, note_expr]),
    )


def get_latest_bindings(sheet_rows: DataFrame) -> DataFrame:
    """Return each target's latest binding record in full; missing or invalid numbers default to 0."""
    bindings = parse_records(
        sheet_rows, "binding", ["ncrna_id", *BINDING_VERSIONS], BINDING_SIGNALS
    )
    return (
        first_per_key(
            bindings.filter("ncrna_id IS NOT NULL"), ["ncrna_id"], [F.desc("row_id")]
        )
        .fillna(0.0, BINDING_SIGNALS)
        .selectExpr(
            "ncrna_id",
            "concat('BND_', ncrna_id) AS binding_id",
            "row_id",
            *BINDING_SIGNALS,
            *BINDING_VERSIONS,
            " OR ".join(f"{name} != 0" for name in BINDING_SIGNALS) + " AS has_signal",
        )
    )


def validate_effects(sheet_rows: DataFrame) -> DataFrame:
    """Clean effect records and add their vocabulary ``violations`` and validation ``status``."""
    text_columns = [
        "symbol",
        *(name for name in EFFECT_FIELDS if name != "evidence_score"),
    ]
    violations = [
        F.when(~F.col(name).isin(allowed_values), name)
        for name, allowed_values in EFFECT_VOCABULARIES.items()
    ]
    status_expr = """CASE WHEN size(violations) > 0 THEN 'invalid'
        WHEN symbol IS NULL OR target_gene IS NULL THEN 'incomplete' ELSE 'accepted' END"""
    return (
        parse_records(sheet_rows, "effects", text_columns, ["evidence_score"])
        .fillna(EFFECT_DEFAULTS | {"evidence_score": 0.0})
        .withColumns(
            {name: F.lower(name) for name in EFFECT_DEFAULTS if name != "evidence_type"}
        )
        .withColumn("evidence_score", F.expr(clip("evidence_score")))
        .select(
            "row_id",
            "symbol",
            *EFFECT_FIELDS,
            non_null_array(*violations).alias("violations"),
        )
        .withColumn("status", F.expr(status_expr))
    )


def get_rejected_effects(validated: DataFrame) -> DataFrame:
    """Return the rejected records with human-readable ``reasons``."""
    missing_field_reasons = [
        F.when(F.col(name).isNull(), f"no {name}") for name in ("symbol", "target_gene")
    ]
    violation_reasons = F.expr(
        "transform(violations, name -> concat('unknown ', name))"
    )
    return validated.filter("status != 'accepted'").withColumn(
        "reasons", F.concat(violation_reasons, non_null_array(*missing_field_reasons))
    )


def bad_effect_values(validated: DataFrame) -> DataFrame:
    """Count the occurrences of each out-of-vocabulary value per column."""
    return (
        validated.unpivot(
            "violations", list(EFFECT_VOCABULARIES), "column_name", "value"
        )
        .filter("array_contains(violations, column_name)")
        .groupBy("column_name", "value")
        .count()
    )


def resolve_effects(
    accepted: DataFrame, master: DataFrame, existing: DataFrame
) -> DataFrame:
    """Join accepted records to targets on symbol and assign effect ids after the highest in ``existing``."""
    resolved = tiled_join(accepted, _trimmed_symbols(master), ["symbol"])
    max_serial = existing.agg(max_serial_number("effect_id", "EFF_")).scalar()
    return add_row_numbers(resolved, [], ["row_id", "ncrna_id"]).select(
        format_serial_id("EFF_", max_serial + F.col("position"), 3).alias("effect_id"),
        "ncrna_id",
        "row_id",
        "symbol",
        *EFFECT_FIELDS,
    )


def unmatched_effects(accepted: DataFrame, master: DataFrame) -> DataFrame:
    """Return the distinct effects whose symbol has no match in the master table."""
    distinct_effects = accepted.select(
        "symbol", "target_gene", "phenotype_category"
    ).distinct()
    return lookup(distinct_effects, _trimmed_symbols(master), ["symbol"], "left_anti")


def parse_proposed_targets(sheet_rows: DataFrame) -> DataFrame:
    """Parse the proposed master rows into typed columns."""
    return parse_records(
        sheet_rows,
        "master_patch",
        text=[
            "ncrna_id",
            "symbol",
            "aliases",
            "biotype",
            "chrom",
            "strand",
            "ensembl_id",
        ],
        numbers=["conservation_score"],
        integers=["start_pos", "end_pos", "transcript_count"],
    )


def validate_proposals(proposals: DataFrame, master: DataFrame) -> DataFrame:
    """Validate proposals against the master table, adding a rejection ``reason`` that is null if valid."""
    require_columns(master, ["ncrna_id", "symbol"], "the master")
    existing_ids = master.selectExpr("ncrna_id", "true AS id_taken")
    existing_symbols = master.selectExpr(
        "upper(symbol) AS folded", "true AS symbol_taken"
    ).distinct()
    flagged = lookup(
        proposals.withColumn("folded", F.upper("symbol")), existing_ids, ["ncrna_id"]
    )
    return lookup(flagged, existing_symbols, ["folded"]).selectExpr(
        *proposals.columns,
        """CASE WHEN ncrna_id IS NULL OR symbol IS NULL THEN 'no id or no symbol'
            WHEN symbol_taken THEN 'symbol is in the master'
            WHEN id_taken THEN 'id is in the master' END AS reason""",
    )


def deduplicate_proposals(validated: DataFrame) -> DataFrame:
    """Deduplicate valid proposals by symbol and then by id, keeping the earliest row each time."""
    first_per_symbol = first_per_key(
        validated.filter("reason IS NULL"), [F.upper("symbol")], ["row_id"]
    )
    return first_per_key(first_per_symbol, ["ncrna_id"], ["row_id"]).drop("reason")


def parse_pancancer_records(sheet_rows: DataFrame) -> DataFrame:
    """Parse the pan-cancer expression summaries, coalescing the alternative symbol columns."""
    symbol_columns = ["symbol", "gene_symbol", "genesymbol"]
    return parse_records(
        sheet_rows, "pancancer", symbol_columns, PANCANCER_COLUMNS
    ).selectExpr(
        "row_id",
        f"coalesce({', '.join(symbol_columns)}) AS symbol",
        *PANCANCER_STATISTICS,
        f"CASE {PANCANCER_FLAG} WHEN 0 THEN 0 WHEN 1 THEN 1 END AS {PANCANCER_FLAG}",
    )


def annotate_genes(sheet_rows: DataFrame) -> DataFrame:
    """Left join the symbol map records to the pan-cancer summaries on symbol."""
    genes = parse_records(sheet_rows, "symbol_map", ["ensembl_id", "symbol"]).drop(
        "row_id"
    )
    summaries = parse_pancancer_records(sheet_rows).drop("row_id")
    join_inputs = run_concurrently(
        genes.sparkSession,
        lambda: materialize_as_parquet(genes),
        lambda: materialize_as_parquet(summaries),
    )
    return tiled_join(*join_inputs, ["symbol"], "left")


def _trimmed_symbols(master: DataFrame) -> DataFrame:
    return master.select("ncrna_id", trim("symbol").alias("symbol"))
