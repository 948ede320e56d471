"""Data quality jobs for the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from targetrank import schemas
from targetrank.operators import labels, quality
from targetrank.operators.joins import union_by_name
from targetrank.runtime import run_concurrently
from targetrank.sources.series import parse_numbered_samples
from targetrank.store import Store

EVIDENCE_TABLES = [
    "expression_evidence",
    "perturbation_evidence",
    "clinical_links",
    "pathway_links",
    "literature_evidence",
    "downstream_effects",
]


def health_check(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Check that the store has the tables, columns and rows that the reports need.

    On the command line, any check with status FAIL ends the job with exit code 1.
    """
    store = Store(spark, source, output)
    table_names = [name for name in quality.COVERAGE_CHECKS if store.has(name)]
    columns = run_concurrently(
        spark, *[lambda n=name: store.read_as_stored(n).columns for name in table_names]
    )
    tables = {name: store.read(name, optional=True) for name in quality.COVERAGE_CHECKS}
    return quality.run_health_checks(tables, dict(zip(table_names, columns)))


def validate_scores(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Audit the stored scores for nulls, value ranges, duplicate keys and referential integrity.

    Exports which of the three tables are present as ``table_presence``.
    """
    store = Store(spark, source, output)
    presence_rows = [
        (name, "present" if store.has(name) else "missing")
        for name in quality.COVERAGE_CHECKS
    ]

    def run_audit() -> DataFrame:
        scores = schemas.empty_table(spark, "prior_scores")
        columns = []
        if store.has("prior_scores"):
            stored_scores = store.read_as_stored("prior_scores")
            scores = stored_scores.unionByName(scores, allowMissingColumns=True)
            columns = stored_scores.columns
        master = store.read("ncrna_master", optional=True)
        return quality.audit_scores(
            scores, columns, master, store.read("curated_targets", optional=True)
        )

    presence_report = schemas.constant_table(
        spark, presence_rows, "table_name string, status string"
    )
    return run_concurrently(
        spark, run_audit, lambda: store.export_csv("table_presence", presence_report)
    )[0]


def reconcile_symbols(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """List the unscored curated symbols with the reason and candidate matches."""
    store = Store(spark, source, output)
    return quality.reconcile_symbols(
        *map(store.read, ["curated_targets", "ncrna_master", "prior_scores"])
    )


def audit_target_references(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """List the target ids referenced by evidence or scores but missing from the master table."""
    store = Store(spark, source, output)
    tables = {
        name: store.read(name, optional=True)
        for name in [*EVIDENCE_TABLES, "prior_scores"]
    }
    return quality.find_unknown_targets(tables, store.read("ncrna_master"))


def approx_evidence_coverage(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct target and paper counts per evidence type and overall."""
    store = Store(spark, source, output)
    return quality.estimate_evidence_coverage(
        {name: store.read(name, optional=True) for name in EVIDENCE_TABLES}
    )


def frequency_tables(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Count curated records by tier and stage, samples by label, and effects by symbol and phenotype."""
    store = Store(spark, source, output)
    return quality.count_frequencies(
        store.read("curated_targets"),
        labels.build_sheet_from_metadata(
            parse_numbered_samples(store.read("cohort_lines"))
        ),
        store.read("downstream_effects"),
        store.read("ncrna_master"),
    )


def profile_evidence(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Profile the evidence tables with null counts for all columns and ranges for numeric columns."""
    store = Store(spark, source, output)
    profiles = {
        name: quality.profile_columns(store.read(name, optional=True))
        for name in EVIDENCE_TABLES
    }
    return union_by_name(
        df.select(F.lit(name).alias("table_name"), "*") for name, df in profiles.items()
    )
