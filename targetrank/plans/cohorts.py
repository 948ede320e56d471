"""Jobs that read, label and summarise RNA-seq cohorts.

They read the ``cohort_lines`` table or, if ``files`` is set, a directory laid out as ``<dataset_id>/<file>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from targetrank.operators import diffexp, expression, labels
from targetrank.plans.inputs import cohort_lines
from targetrank.runtime import run_concurrently, materialize, materialize_as_parquet
from targetrank.schemas import COHORT_KEY
from targetrank.sources import counts, series
from targetrank.sources.matrices import Matrices
from targetrank.store import Store


def read_count_matrix(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    files: str | None = None,
) -> DataFrame:
    """Read TSV and CSV gene-by-sample matrices into one long-format table."""
    lines = cohort_lines(Store(spark, source, output), files)
    return Matrices(lines).cells()


def read_gct(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    files: str | None = None,
) -> DataFrame:
    """Read normalized GCT matrices into one long-format table."""
    lines = cohort_lines(Store(spark, source, output), files)
    return Matrices(lines, ["gct"]).cells().drop("count_format")


def read_htseq_counts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    files: str | None = None,
) -> DataFrame:
    """Combine per-sample count files into a dense gene-by-sample table for each cohort."""
    lines = cohort_lines(Store(spark, source, output), files)
    cells = counts.read_counts(lines, ["htseq"]).dense_cells("sample_pos", "sample_id")
    return cells.drop("count_format")


def read_series_matrix(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    files: str | None = None,
) -> DataFrame:
    """Parse series metadata files into one record per sample."""
    return series.parse_numbered_samples(
        cohort_lines(Store(spark, source, output), files)
    )


def tabulate_sample_traits(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    files: str | None = None,
) -> DataFrame:
    """Parse free-text sample characteristics into named attributes, such as the fibrosis stage.

    Exports ``sample_traits`` with one row per sample and one column per attribute.
    """
    store = Store(spark, source, output)
    samples = materialize(
        series.with_traits(series.parse_numbered_samples(cohort_lines(store, files)))
    )
    store.export_csv("sample_traits", series.pivot_traits(samples))
    return series.explode_traits(samples)


def label_samples(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    files: str | None = None,
) -> DataFrame:
    """Label every sample in the series metadata as disease or healthy under each of the four rules."""
    sample_metadata = read_series_matrix(spark, source, output, files=files)
    return labels.label_samples(sample_metadata).drop(
        "title", "source_name", "characteristics"
    )


def align_samples(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    files: str | None = None,
) -> DataFrame:
    """Join labels to the samples of every count file by accession, source name or position."""
    lines = cohort_lines(Store(spark, source, output), files)
    samples, sample_labels = run_concurrently(
        spark,
        lambda: counts.read_samples(lines),
        lambda: materialize_as_parquet(
            labels.label_samples(series.parse_numbered_samples(lines))
        ),
    )
    aligned = labels.align_samples(samples, sample_labels)
    return aligned.select(*COHORT_KEY, "sample_pos", "sample_id", "label")


def build_sample_metadata(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    files: str | None = None,
) -> DataFrame:
    """Build the metadata sheet of every cohort, with a diagnosis and stage per sample.

    Exports the sheet, its counts per label and the series files that lack titles or characteristics.
    """
    store = Store(spark, source, output)
    lines = cohort_lines(store, files)
    sheet, _ = run_concurrently(
        spark,
        lambda: materialize(
            labels.build_sheet_from_metadata(series.parse_numbered_samples(lines))
        ),
        lambda: store.export_csv(
            "incomplete_series_files", series.find_incomplete_files(lines)
        ),
    )
    run_concurrently(
        spark,
        lambda: store.export_csv("sample_metadata", sheet),
        lambda: store.export_csv(
            "sample_label_counts", sheet.groupBy("disease_label").count()
        ),
    )
    return sheet


def fill_sample_sheet(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    files: str | None = None,
) -> DataFrame:
    """Infer diagnosis and stage from the sample names of every count matrix.

    Exports a blank template, the filled sheet and the samples that need manual labelling.
    """
    store = Store(spark, source, output)
    samples = counts.read_samples(cohort_lines(store, files), ["tsv", "csv"])
    sheet = materialize(labels.build_sheet_from_names(samples))
    samples_to_review = sheet.filter(sheet.disease_label == labels.REVIEW)
    run_concurrently(
        spark,
        lambda: store.export_csv(
            "sample_sheet_template", labels.build_sheet_template(sheet)
        ),
        lambda: store.export_csv("sample_sheet", sheet),
        lambda: store.export_csv("samples_to_review", samples_to_review),
    )
    return sheet


def normalize_cpm(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    files: str | None = None,
) -> DataFrame:
    """Normalize the raw counts of every sample to counts per million (CPM)."""
    lines = cohort_lines(Store(spark, source, output), files)
    return expression.counts_per_million(
        counts.read_counts(lines, counts.RAW_COUNT_FORMATS)
    )


def filter_low_expression(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    files: str | None = None,
) -> DataFrame:
    """Flag the genes that meet the expression threshold for testing under the per-group and pooled rules."""
    lines = cohort_lines(Store(spark, source, output), files)
    return diffexp.flag_expressed_genes(diffexp.read_cohorts(lines))


def build_expression_summary(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    files: str | None = None,
) -> DataFrame:
    """Summarise each gene of each count matrix across its samples.

    Exports the summary and the matrices that have no sample columns.
    """
    store = Store(spark, source, output)
    matrices = Matrices(cohort_lines(store, files))
    summary, _ = run_concurrently(
        spark,
        lambda: materialize(expression.summarise_genes(matrices.rows())),
        lambda: store.export_csv(
            "matrices_without_samples", matrices.without_samples()
        ),
    )
    store.export_csv("expression_summary", summary)
    return summary


def approx_expression_quantiles(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    files: str | None = None,
) -> DataFrame:
    """Profile every gene over the samples of all cohorts, with approximate quartiles."""
    return expression.compute_gene_profiles(
        normalize_cpm(spark, source, output, files=files)
    )


def adjust_fdr(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Recompute the false discovery rates of the stored expression evidence per dataset."""
    test_results = (
        Store(spark, source, output)
        .read("expression_evidence")
        .filter("dataset_id IS NOT NULL AND pvalue BETWEEN 0 AND 1")
        .select("evidence_id", "ncrna_id", "dataset_id", "pvalue")
    )
    return diffexp.adjust_fdr(test_results, ["dataset_id"])
