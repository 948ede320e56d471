"""Derive cohort statuses, target ids, evidence and registry rows from differential expression results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from targetrank.functions.formulas import to_aliased_columns
from targetrank.functions.text import max_serial_number, format_serial_id, trim
from targetrank.operators.diffexp import STATISTIC_COLUMNS, Cohorts
from targetrank.operators.joins import lookup, tiled_join
from targetrank.operators.ordering import first_per_key, add_row_numbers
from targetrank.runtime import materialize
from targetrank.schemas import COHORT_KEY, DEFAULT_CONTEXT, DEFAULT_DISEASE, SCOPE_KEY
from targetrank.sources.sheets import parse_records

TARGET_PREFIX = "LNCRNA_"

EVIDENCE_COLUMNS = [
    "evidence_id",
    "ncrna_id",
    *SCOPE_KEY,
    "log2fc",
    "pvalue",
    "padj",
    "basemean",
    "tpm_disease",
    "tpm_healthy",
    "specificity_tau",
    "direction",
    "dataset_id",
]

GENE_COUNT_EXPRS = {
    "n_genes_ingested": "count(*)",
    "n_sig_genes": "count_if(padj < 0.05 AND abs(log2fc) > 1)",
    "n_up": "count_if(direction = 'up')",
    "n_down": "count_if(direction = 'down')",
}

_MISSING_GROUP_REASON = """CASE WHEN n_disease = 0 AND n_healthy = 0 THEN 'no labelled samples'
    WHEN n_disease = 0 THEN 'no disease samples' WHEN n_healthy = 0 THEN 'no healthy samples' END"""


def get_latest_manifest_entries(sheet_rows: DataFrame) -> DataFrame:
    """Return the latest manifest record for each dataset, filling missing scope fields with defaults."""
    fields = ["dataset_id", "description", "count_format", "platform", *SCOPE_KEY]
    entries = parse_records(sheet_rows, "manifest", fields).filter(
        "dataset_id IS NOT NULL"
    )
    return (
        first_per_key(entries, ["dataset_id"], [F.desc("row_id")])
        .fillna({"disease_id": DEFAULT_DISEASE, "context_id": DEFAULT_CONTEXT})
        .drop("row_id")
    )


def validate_entries(
    entries: DataFrame, group_sizes: DataFrame, sample_metadata: DataFrame
) -> DataFrame:
    """Add ``status`` and group sizes to each manifest entry, with a ``reason`` if it cannot be ingested.

    An entry is skipped if it has no count files or sample metadata, and fails if it lacks disease or healthy samples.
    """
    sample_metadata = (
        sample_metadata.select("dataset_id")
        .distinct()
        .selectExpr("*", "true AS described")
    )
    skip_reason = """CASE WHEN n_disease IS NULL THEN 'no count files in this format'
        WHEN described IS NULL THEN 'no sample metadata' END"""
    return (
        entries.join(group_sizes, COHORT_KEY, "left")
        .join(sample_metadata, "dataset_id", "left")
        .selectExpr(
            "*",
            f"coalesce({skip_reason}, {_MISSING_GROUP_REASON}) AS reason",
            f"""CASE WHEN {skip_reason} IS NOT NULL THEN 'skipped'
                WHEN reason IS NOT NULL THEN 'failed' ELSE 'ingested' END AS status""",
        )
        .drop("described")
    )


def build_entries_from_cohorts(
    cohorts: Cohorts, disease_id: str, context_id: str
) -> DataFrame:
    """Build validated entries for ingesting all input cohorts under one scope, without a manifest."""
    return (
        cohorts.group_sizes()
        .withColumns({"disease_id": F.lit(disease_id), "context_id": F.lit(context_id)})
        .selectExpr(
            "*",
            "CAST(NULL AS string) AS description",
            "CAST(NULL AS string) AS platform",
            f"{_MISSING_GROUP_REASON} AS reason",
            "if(reason IS NULL, 'ingested', 'failed') AS status",
        )
    )


def with_gene_counts(entries: DataFrame, genes: DataFrame) -> DataFrame:
    """Add the ``GENE_COUNT_EXPRS`` counts to validated entries. All counts are null unless the entry was ingested."""
    with_counts = entries.join(
        genes.groupBy(COHORT_KEY).agg(*to_aliased_columns(GENE_COUNT_EXPRS)),
        COHORT_KEY,
        "left",
    )
    return with_counts.withColumns(
        {
            name: F.expr(f"if(status = 'ingested', coalesce({name}, 0), NULL)")
            for name in ["n_disease", "n_healthy", *GENE_COUNT_EXPRS]
        }
    )


def build_registry_rows(entries: DataFrame) -> DataFrame:
    """Build a dataset registry row for each ingested entry."""
    return entries.filter("status = 'ingested'").selectExpr(
        *COHORT_KEY,
        *SCOPE_KEY,
        "description",
        "platform",
        "n_disease + n_healthy AS n_samples",
        "n_disease",
        "n_healthy",
        *GENE_COUNT_EXPRS,
        "current_date() AS added_date",
    )


def symbol_map(sheet_rows: DataFrame) -> DataFrame:
    """Return the distinct (``gene_id``, ``symbol``) pairs from the uploaded symbol maps."""
    pairs = parse_records(sheet_rows, "symbol_map", ["ensembl_id", "symbol"])
    return pairs.selectExpr("ensembl_id AS gene_id", "symbol").dropna().distinct()


def map_genes_to_targets(symbol_map: DataFrame, master: DataFrame) -> DataFrame:
    """Return the distinct (``gene_id``, ``ncrna_id``) pairs for symbols present in the master table."""
    mapped = lookup(symbol_map, _target_ids_by_symbol(master), ["symbol"], "inner")
    return mapped.selectExpr("gene_id", "known_id AS ncrna_id").distinct()


def register_targets(
    genes: DataFrame, symbol_map: DataFrame, master: DataFrame
) -> DataFrame:
    """Assign target ids to tested genes, keeping the most significant gene per dataset and symbol.

    Symbols missing from the master table become new targets. They get sequential ids in symbol order,
    starting after the highest existing id, so the assignment is deterministic.
    """
    top_genes = first_per_key(
        tiled_join(genes, symbol_map, ["gene_id"]),
        ["dataset_id", "symbol"],
        ["pvalue", "gene_id"],
    )
    top_genes = materialize(
        lookup(top_genes, _target_ids_by_symbol(master), ["symbol"])
    )
    new_symbols = top_genes.filter("known_id IS NULL").select("symbol").distinct()
    max_serial = master.agg(max_serial_number("ncrna_id", TARGET_PREFIX)).scalar()
    new_ids = add_row_numbers(new_symbols, [], ["symbol"]).select(
        "symbol",
        format_serial_id(TARGET_PREFIX, max_serial + F.col("position"), 4).alias(
            "new_id"
        ),
    )
    return (
        lookup(top_genes, new_ids, ["symbol"])
        .selectExpr(
            "*",
            "coalesce(known_id, new_id) AS ncrna_id",
            "known_id IS NULL AS is_new_target",
        )
        .drop("known_id", "new_id")
    )


def build_new_master_rows(registered: DataFrame) -> DataFrame:
    """Build a master row for each new target, defaulting to a long non-coding RNA with one transcript."""
    return (
        registered.filter("is_new_target")
        .select("ncrna_id", "symbol")
        .distinct()
        .selectExpr(
            "*",
            "'lncRNA' AS biotype",
            "0D AS conservation_score",
            "1L AS transcript_count",
            "current_timestamp() AS added_date",
        )
    )


def build_evidence_rows(genes: DataFrame, entries: DataFrame) -> DataFrame:
    """Add the cohort's scope and an ``evidence_id`` to tested genes that have an ``ncrna_id``.

    ``specificity_tau`` is set to 0 because a cohort has no data on other tissues.
    """
    scoped_genes = lookup(
        genes, entries.select(*COHORT_KEY, *SCOPE_KEY), COHORT_KEY, "inner"
    )
    extra_columns = [
        name
        for name in genes.columns
        if name not in [*COHORT_KEY, "ncrna_id", *STATISTIC_COLUMNS]
    ]
    return scoped_genes.selectExpr(
        "*",
        "concat_ws('_', 'EXP', dataset_id, ncrna_id, disease_id, context_id) AS evidence_id",
        "0D AS specificity_tau",
    ).select(*EVIDENCE_COLUMNS, *extra_columns)


def build_mapping_report(genes: DataFrame, symbol_map: DataFrame) -> DataFrame:
    """Count the tested genes with and without a symbol mapping in each dataset."""
    mapped = symbol_map.select("gene_id").distinct().selectExpr("*", "true AS mapped")
    return (
        lookup(genes, mapped, ["gene_id"])
        .groupBy("dataset_id")
        .agg(
            *to_aliased_columns(
                {"n_mapped": "count(mapped)", "n_unmapped": "count_if(mapped IS NULL)"}
            )
        )
    )


def _target_ids_by_symbol(master: DataFrame) -> DataFrame:
    return master.groupBy(trim("symbol").alias("symbol")).agg(
        F.expr("max(ncrna_id) AS known_id")
    )
