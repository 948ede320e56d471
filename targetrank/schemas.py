"""Declared schemas of the input tables, and key columns shared across modules."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from targetrank.errors import InvalidInput
from targetrank.functions.lists import struct_array_literal

SCOPE_KEY = ["disease_id", "context_id"]
TARGET_SCOPE_KEY = ["ncrna_id", *SCOPE_KEY]
COHORT_KEY = ["dataset_id", "count_format"]
FILE_KEY = ["dataset_id", "file_name"]

DEFAULT_DISEASE = "DIS_001"
DEFAULT_CONTEXT = "CTX_001"

TIERS = (
    "Tier 1 — High Confidence",
    "Tier 2 — Moderate Confidence",
    "Tier 3 — Exploratory",
)

INPUT_SCHEMAS = {
    "cohort_lines": """
        dataset_id string, file_name string, line_no bigint, line string, arrived_at timestamp""",
    "sheet_rows": """
        row_id bigint, sheet string, file_name string, header array<string>, cells array<string>,
        received_at timestamp""",
    "ncrna_master": """
        ncrna_id string, symbol string, aliases string, biotype string, chrom string,
        start_pos bigint, end_pos bigint, strand string, transcript_count bigint,
        conservation_score double, ensembl_id string,
        tractability struct<
            localization: string, isoform_count: bigint, gc_content: double,
            secondary_structure_score: double, aso_accessible: int, sirna_compatible: int,
            small_mol_bindable: int, crispr_feasible: int, best_modality: string>,
        added_date timestamp""",
    "disease_context": "disease_id string, disease_name string",
    "tissue_cell_context": "context_id string, cell_type string, cell_state string",
    "expression_evidence": """
        evidence_id string, ncrna_id string, disease_id string, context_id string, log2fc double,
        pvalue double, padj double, basemean double, tpm_disease double, tpm_healthy double,
        specificity_tau double, direction string, dataset_id string, added_date timestamp""",
    "perturbation_evidence": """
        pert_id string, ncrna_id string, perturbation_type string, target_gene_effect string,
        effect_size double, phenotype string, cell_model string, species string, pubmed_id string,
        confidence string, gene_symbol string, disease_context string, cell_context string,
        perturbation_direction string, observed_primary_effect string,
        observed_marker_positive string, observed_marker_negative string,
        on_target_confidence double, off_target_risk double, liver_relevance double,
        replicate_count bigint, added_date timestamp""",
    "clinical_links": """
        clin_id string, ncrna_id string, disease_id string, clinical_metric string,
        correlation_r double, pvalue double, biomarker_type string, sample_type string,
        cohort_id string, pubmed_id string, added_date timestamp""",
    "pathway_links": """
        link_id string, ncrna_id string, pathway_name string, pathway_db string, pathway_id string,
        enrichment_pval double, enrichment_fdr double, coexp_module string, hub_gene string,
        pearson_r double, added_date timestamp""",
    "literature_evidence": """
        lit_id string, ncrna_id string, disease_id string, statement string, direction string,
        confidence_score double, pubmed_id string, journal string, year bigint,
        is_contradictory int, added_date timestamp""",
    "downstream_effects": """
        effect_id string, ncrna_id string, target_gene string, target_ensembl_id string,
        effect_direction string, effect_type string, phenotype_category string,
        phenotype_direction string, evidence_type string, evidence_source string,
        evidence_score double, pubmed_id string, dataset_id string, notes string,
        added_date timestamp""",
    "expected_biology": """
        target_id string, gene_symbol string, disease_context string, cell_context string,
        baseline_direction string, preferred_intervention string,
        expected_phenotype_direction string, expected_marker_positive string,
        expected_marker_negative string, safety_liability_marker string""",
    "curated_targets": """
        row_id bigint, symbol string, aliases string, disease_stage string, disease_label string,
        evidence_tier string, direction string, mechanism_note string, modality_bias string,
        cell_context string, source_type string, source_ref string, pmid string,
        is_contradictory int, curator_note string""",
    "prior_scores": """
        score_id string, ncrna_id string, disease_id string, context_id string,
        relevance_score double, specificity_score double, mechanism_score double,
        tractability_score double, human_evidence_score double, risk_score double,
        translational_score double, confidence_tier string, top_evidence string, risk_flags string,
        recommended_experiments string, model_version string, scored_date timestamp,
        curated_score double, expr_mean_tcga_pancan double, expr_median_tcga_pancan double,
        expr_max_tcga_pancan double, expr_prevalence_tcga_pancan double, in_tcga_pancan_expr int,
        gf_geneformer_like_score double, gf_regulatory_centrality double,
        gf_perturbation_impact double, gf_disease_shift double, gf_context_support double,
        gf_risk_adjustment double, gf_model_version string, n_pathways double,
        max_hub_correlation double, mean_lit_confidence double, n_unique_papers double,
        conservation_score double, n_perturbation_studies double, n_high_conf_perts double,
        mean_pert_effect double, de_consistency double, mean_abs_log2fc double, sig_rate double,
        mean_clinical_r double, n_sig_clinical double, mean_tau double, log_tpm_disease double,
        risk_ubiquitous int, risk_contradictory_lit int, risk_high_isoforms int,
        curated_contradiction_flag int""",
}
# The input schemas, plus the evidence table that is only created by a load.
DECLARED_SCHEMAS = INPUT_SCHEMAS | {
    "binding_features": """
        ncrna_id string, binding_id string, row_id bigint, n_high_conf_rbps double,
        max_rbp_score double, mean_top5_rbp_score double, liver_rbp_score double,
        max_peak_score double, peak_density double, n_binding_hotspots double,
        hotspot_5prime_fraction double, hotspot_3prime_fraction double,
        binding_mechanism_score double, binding_targetability_score double,
        binding_risk_score double, parpi_model_version string, ideepb_model_version string,
        has_signal boolean, last_updated timestamp""",
}


def conform_to_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Cast ``df`` to ``schema``, dropping extra columns and filling missing ones with null."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    existing_columns = set(df.columns)
    return df.select(
        [
            (F.col(field.name) if field.name in existing_columns else F.lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in fields
        ]
    )


def empty_table(spark: SparkSession, table_name: str) -> DataFrame:
    """Return an empty DataFrame with the table's declared schema."""
    return conform_to_schema(spark.range(0), DECLARED_SCHEMAS[table_name])


def add_missing_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Add missing declared columns as nulls. A table without a declared schema is unchanged."""
    declared_fields = (
        StructType.fromDDL(DECLARED_SCHEMAS[table_name])
        if table_name in DECLARED_SCHEMAS
        else []
    )
    existing_columns = set(df.columns)
    return df.withColumns(
        {
            f.name: F.lit(None).cast(f.dataType)
            for f in declared_fields
            if f.name not in existing_columns
        }
    )


def constant_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame from literal rows. Unlike ``createDataFrame``, this starts no Python workers."""
    column_names = StructType.fromDDL(schema).names
    records = struct_array_literal(
        (dict(zip(column_names, row)) for row in rows), schema
    )
    return spark.range(0, 1, numPartitions=1).select(F.inline(records))


def require_columns(df: DataFrame, columns: Iterable[str], input_name: str) -> None:
    """Raise ``InvalidInput`` listing any required columns missing from ``df``."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise InvalidInput(f"{input_name} lacks required columns: {', '.join(missing)}")
