"""Jobs that ingest raw cohort lines into the expression evidence table.

The jobs are idempotent: every write either overwrites a whole dataset or inserts only missing rows, so a
rerun produces the same tables, even after an interruption. A cohort with a corrupt file keeps its existing evidence.

The htseq, csv and gct jobs key evidence by the gene ids in the files, so scoring only picks it up if
these are also target ids. With ``map_symbols`` they map each gene to a target id through its symbol,
as the tsv and manifest jobs always do.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from targetrank.operators import diffexp, labels, registration
from targetrank.operators.joins import filter_by_keys
from targetrank.operators.protocols import PROTOCOLS
from targetrank.plans.inputs import read_lines_and_rejected_cohorts
from targetrank.runtime import run_concurrently, materialize, materialize_as_parquet
from targetrank.schemas import COHORT_KEY, DEFAULT_CONTEXT, DEFAULT_DISEASE, SCOPE_KEY
from targetrank.sinks import merge
from targetrank.sources.counts import read_samples
from targetrank.sources.series import parse_numbered_samples
from targetrank.store import Store

_TEST_COLUMNS = ["dataset_id", "gene_id", "log2fc", "pvalue", "padj", "direction"]
_COHORT_COUNT_COLUMNS = ["n_disease", "n_healthy", *registration.GENE_COUNT_EXPRS]


class IngestBatch(NamedTuple):
    """A batch's validated ``entries`` and the per-gene test results (``genes``) of its ingested cohorts."""

    entries: DataFrame
    genes: DataFrame

    def summary(self) -> DataFrame:
        """Return the entries with their gene counts."""
        return registration.with_gene_counts(self.entries, self.genes)


def ingest_tsv_cohorts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    files: str | None = None,
    disease_id: str = DEFAULT_DISEASE,
    context_id: str = DEFAULT_CONTEXT,
) -> DataFrame:
    """Ingest all TSV count matrices, labelling samples by title prefix and applying Welch's t-test.

    Genes are mapped to targets by symbol, and unknown symbols are inserted into the master table.
    """
    store = Store(spark, source, output)
    batch = _load_format(store, files, "tsv", disease_id, context_id)
    _store_evidence(store, batch, map_symbols=True)
    return batch.genes.select("dataset_id", "gene_id", *diffexp.STATISTIC_COLUMNS)


def ingest_htseq_cohorts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    files: str | None = None,
    disease_id: str = DEFAULT_DISEASE,
    context_id: str = DEFAULT_CONTEXT,
    map_symbols: bool = False,
) -> DataFrame:
    """Ingest all per-sample count files, labelling samples by accession and applying a pooled-variance t-test."""
    store = Store(spark, source, output)
    batch = _load_format(store, files, "htseq", disease_id, context_id)
    _store_evidence(store, batch, map_symbols)
    return batch.genes.select(_TEST_COLUMNS)


def ingest_csv_cohorts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    files: str | None = None,
    disease_id: str = DEFAULT_DISEASE,
    context_id: str = DEFAULT_CONTEXT,
    map_symbols: bool = False,
) -> DataFrame:
    """Ingest all CSV count matrices, labelling samples by activity score and applying a pooled-variance t-test.

    For existing dataset registry rows, only the sample and gene counts are updated.
    """
    store = Store(spark, source, output)
    batch = _load_format(store, files, "csv", disease_id, context_id)

    def update_registry() -> None:
        registry_rows = registration.build_registry_rows(batch.summary())
        if store.has("dataset_registry"):
            existing = store.read("dataset_registry").join(
                registry_rows, "dataset_id", "left_semi"
            )
            counts = registry_rows.select(
                "dataset_id", "n_samples", *_COHORT_COUNT_COLUMNS
            )
            updated = merge.upsert_columns(
                existing, counts, ["dataset_id"], insert=False
            )
            registry_rows = merge.upsert(registry_rows, updated, ["dataset_id"])
        store.upsert("dataset_registry", registry_rows)

    run_concurrently(
        spark, lambda: _store_evidence(store, batch, map_symbols), update_registry
    )
    return batch.genes.select(_TEST_COLUMNS)


def ingest_gct_cohorts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    files: str | None = None,
    disease_id: str = DEFAULT_DISEASE,
    context_id: str = DEFAULT_CONTEXT,
    map_symbols: bool = False,
) -> DataFrame:
    """Ingest all normalised GCT matrices, labelling samples by fibrosis stage and applying a pooled-variance t-test.

    Each cohort's row is upserted into the dataset registry.
    """
    store = Store(spark, source, output)
    batch = _load_format(store, files, "gct", disease_id, context_id)
    run_concurrently(
        spark,
        lambda: _store_evidence(store, batch, map_symbols),
        lambda: store.upsert(
            "dataset_registry", registration.build_registry_rows(batch.summary())
        ),
    )
    return batch.genes.select(_TEST_COLUMNS)


def ingest_manifest(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    files: str | None = None,
) -> DataFrame:
    """Ingest each cohort in the manifest with its own format and scope, and return its status.

    Writes the master, evidence and dataset registry tables. Entries that cannot be loaded do not
    fail the job; they are exported to ``cohorts_not_loaded`` with the rejection reason.
    """
    store = Store(spark, source, output)
    summary, registered = prepare_manifest(store, files)
    store_manifest(store, summary, registered)
    return summary.select(*COHORT_KEY, *SCOPE_KEY, "status", *_COHORT_COUNT_COLUMNS)


def register_targets(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    files: str | None = None,
) -> DataFrame:
    """Build evidence rows from the manifest's tested genes and insert new symbols into the master table."""
    store = Store(spark, source, output)
    _, registered = prepare_manifest(store, files)
    _insert_new_targets(store, registered)
    return registered.select(
        *registration.EVIDENCE_COLUMNS, "symbol", "gene_id", "is_new_target"
    )


def replace_cohort_evidence(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    files: str | None = None,
) -> DataFrame:
    """Overwrite the evidence of every dataset ingested from the manifest and return the full table."""
    store = Store(spark, source, output)
    store_registered(store, *prepare_manifest(store, files))
    return store.read("expression_evidence").select(registration.EVIDENCE_COLUMNS)


def validate_manifest(store: Store) -> DataFrame:
    """Return the manifest entries with the ``status`` and ``reason`` ingestion would assign, as a dry run."""
    entries = materialize_as_parquet(
        registration.get_latest_manifest_entries(store.read("sheet_rows"))
    )
    lines, _ = read_lines_and_rejected_cohorts(store, None, entries)
    samples, sample_labels = run_concurrently(
        store.spark,
        lambda: read_samples(lines),
        lambda: materialize_as_parquet(
            labels.label_samples(parse_numbered_samples(lines))
        ),
    )
    return registration.validate_entries(
        entries,
        diffexp.group_sizes(labels.align_samples(samples, sample_labels)),
        sample_labels,
    )


def prepare_manifest(store: Store, files: str | None) -> tuple[DataFrame, DataFrame]:
    """Test the manifest's cohorts for differential expression; return the entries with counts and the evidence rows."""

    def read_manifest_cohorts() -> tuple[DataFrame, diffexp.Cohorts, DataFrame]:
        entries = materialize_as_parquet(
            registration.get_latest_manifest_entries(store.read("sheet_rows"))
        )
        lines, rejected_cohorts = read_lines_and_rejected_cohorts(store, files, entries)
        return entries, diffexp.read_cohorts(lines), rejected_cohorts

    (entries, cohorts, rejected_cohorts), symbols = run_concurrently(
        store.spark, read_manifest_cohorts, lambda: _load_symbol_map(store)
    )
    validated_entries = registration.validate_entries(
        entries, cohorts.group_sizes(), cohorts.described
    )
    batch = IngestBatch(
        *run_concurrently(
            store.spark,
            lambda: _flag_and_export_rejected_entries(
                store, validated_entries, rejected_cohorts
            ),
            lambda: materialize(diffexp.compare_groups(cohorts, only=entries)),
        )
    )
    summary, registered = run_concurrently(
        store.spark,
        lambda: materialize_as_parquet(batch.summary()),
        lambda: _register_batch_targets(store, batch, symbols),
    )
    return summary, registered


def store_manifest(store: Store, summary: DataFrame, registered: DataFrame) -> None:
    """Write the output of :func:`prepare_manifest` to the master, evidence and registry tables."""
    run_concurrently(
        store.spark,
        lambda: store_registered(store, summary, registered),
        lambda: store.upsert(
            "dataset_registry", registration.build_registry_rows(summary)
        ),
    )


def store_registered(store: Store, entries: DataFrame, registered: DataFrame) -> None:
    """Write new targets to the master table before their evidence, to preserve referential integrity."""
    _insert_new_targets(store, registered)
    _replace_evidence(store, entries, registered)


def _load_format(
    store: Store, files: str | None, count_format: str, disease_id: str, context_id: str
) -> IngestBatch:
    protocols = {count_format: PROTOCOLS[count_format]}
    lines, rejected_cohorts = read_lines_and_rejected_cohorts(store, files)
    cohorts = diffexp.read_cohorts(lines, protocols)
    entries = registration.build_entries_from_cohorts(cohorts, disease_id, context_id)
    entries = entries.unionByName(
        rejected_cohorts.select("dataset_id"), allowMissingColumns=True
    )
    return IngestBatch(
        *run_concurrently(
            store.spark,
            lambda: _flag_and_export_rejected_entries(store, entries, rejected_cohorts),
            lambda: materialize(diffexp.compare_groups(cohorts)),
        )
    )


def _load_symbol_map(store: Store) -> DataFrame:
    return materialize_as_parquet(registration.symbol_map(store.read("sheet_rows")))


def _register_batch_targets(
    store: Store, batch: IngestBatch, symbols: DataFrame
) -> DataFrame:
    def build_evidence() -> DataFrame:
        master = store.read("ncrna_master", optional=True)
        targets = registration.register_targets(batch.genes, symbols, master)
        return materialize(registration.build_evidence_rows(targets, batch.entries))

    report = registration.build_mapping_report(batch.genes, symbols)
    return run_concurrently(
        store.spark, build_evidence, lambda: store.export_csv("gene_mapping", report)
    )[0]


def _insert_new_targets(store: Store, registered: DataFrame) -> None:
    table = "ncrna_master"
    master = (
        store.read_as_stored(table)
        if store.has(table)
        else store.read(table, optional=True)
    )
    new_targets = registration.build_new_master_rows(registered)
    if not (store.has_written(table) and new_targets.isEmpty()):
        store.replace(table, merge.insert_missing(master, new_targets, ["ncrna_id"]))


def _store_evidence(store: Store, batch: IngestBatch, map_symbols: bool) -> None:
    if map_symbols:
        store_registered(
            store,
            batch.entries,
            _register_batch_targets(store, batch, _load_symbol_map(store)),
        )
    else:
        targets = batch.genes.withColumn("ncrna_id", F.col("gene_id"))
        _replace_evidence(
            store,
            batch.entries,
            registration.build_evidence_rows(targets, batch.entries),
        )


def _replace_evidence(store: Store, entries: DataFrame, rows: DataFrame) -> None:
    """Overwrite the evidence of all ingested datasets, even those with no rows, then reconcile the stored row counts."""
    ingested_ids = entries.filter("status = 'ingested'").select("dataset_id")
    timestamped_rows = rows.selectExpr(
        *registration.EVIDENCE_COLUMNS, "current_timestamp() AS added_date"
    )
    store.upsert("expression_evidence", timestamped_rows, cleared=ingested_ids)
    count_diff = (
        filter_by_keys(store.read("expression_evidence"), ingested_ids, "dataset_id")
        .selectExpr("dataset_id", "1 AS surplus")
        .union(rows.selectExpr("dataset_id", "-1"))
        .groupBy("dataset_id")
        .agg(F.expr("sum(surplus) AS surplus"))
        .filter("surplus != 0")
    )
    if mismatches := count_diff.take(5):
        raise RuntimeError(
            f"the stored evidence does not hold the loaded rows: {mismatches}"
        )


def _flag_and_export_rejected_entries(
    store: Store, entries: DataFrame, rejected_cohorts: DataFrame
) -> DataFrame:
    """Mark the entries of rejected cohorts as failed, export those not ingested, and return all entries."""
    entries = materialize_as_parquet(
        entries.join(
            rejected_cohorts.toDF("dataset_id", "damage"), "dataset_id", "left"
        )
        .withColumn("status", F.expr("if(damage IS NULL, status, 'failed')"))
        .withColumn("reason", F.coalesce("damage", "reason"))
        .drop("damage")
    )
    rejected_entries = entries.filter("status != 'ingested'").select(
        *COHORT_KEY, "status", "reason"
    )
    store.export_csv("cohorts_not_loaded", rejected_entries)
    return entries
