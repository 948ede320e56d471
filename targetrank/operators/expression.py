"""Normalisation and descriptive statistics of expression values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from targetrank.functions.formulas import to_aliased_columns
from targetrank.operators.joins import lookup
from targetrank.schemas import COHORT_KEY
from targetrank.sources.counts import Counts

CPM_EXPR = "value / if(total != 0, total, 1D) * 1e6"

SUMMARY_COLUMNS = [
    "expr_mean",
    "expr_std",
    "expr_median",
    "expr_max",
    "expr_nonzero_fraction",
    "expr_cv",
    "expr_log1p_mean",
    "expr_log1p_max",
]


def counts_per_million(counts: Counts) -> DataFrame:
    """Compute ``cpm`` for every gene in every sample of its cohort. Samples with no reads get zero."""
    cells = counts.with_totals().dense_cells("sample_pos", "total")
    return cells.selectExpr(*COHORT_KEY, "gene_id", "sample_pos", f"{CPM_EXPR} AS cpm")


def summarise_genes(matrix_rows: DataFrame) -> DataFrame:
    """Compute summary statistics for each gene across the samples of its matrix.

    A matrix row holds all of a gene's values, so even the exact median needs no shuffle.
    """
    return (
        matrix_rows.selectExpr(*COHORT_KEY, "gene_id", "sort_array(values) AS xs")
        .select(
            *COHORT_KEY,
            "gene_id",
            *to_aliased_columns(
                {
                    "n": "size(xs)",
                    "expr_mean": "aggregate(xs, 0D, (sum, x) -> sum + x) / n",
                    "expr_median": "(xs[int((n - 1) / 2)] + xs[int(n / 2)]) / 2",
                    "expr_max": "xs[n - 1]",
                    "expr_nonzero_fraction": "size(filter(xs, x -> x > 0)) / n",
                    "squares": "aggregate(xs, 0D, (sum, x) -> sum + pow(x - expr_mean, 2))",
                    "expr_std": "sqrt(try_divide(if(xs[0] = expr_max, 0D, squares), n - 1))",
                    "expr_cv": "if(expr_mean > 0, expr_std / expr_mean, 0D)",
                    "expr_log1p_mean": "log1p(expr_mean)",
                    "expr_log1p_max": "log1p(expr_max)",
                }
            ),
        )
        .select(*COHORT_KEY, "gene_id", *SUMMARY_COLUMNS)
    )


def summarise_by_symbol(summaries: DataFrame, symbols: DataFrame) -> DataFrame:
    """Return the first gene summary and the summary count per ``symbol``; raw counts are never pooled.

    Genes without a symbol fall back to their id. Summaries are aggregated per gene before the symbol
    join to avoid fan-out when a gene has many cohorts or symbols.
    """
    summary = F.struct(*COHORT_KEY, "gene_id", *SUMMARY_COLUMNS)
    genes = summaries.groupBy("gene_id").agg(
        F.count("*").alias("n"), F.min(summary).alias("first")
    )
    return (
        lookup(genes, symbols, ["gene_id"])
        .groupBy(F.coalesce("symbol", "gene_id").alias("symbol"))
        .agg(F.sum("n").alias("n_summaries"), F.min("first").alias("first"))
        .select("symbol", "n_summaries", "first.*")
    )


def compute_gene_profiles(cpm: DataFrame, relative_error: float = 0.002) -> DataFrame:
    """Summarise each gene's ``cpm`` across all cohorts, with approximate quartiles from a mergeable sketch."""
    return (
        cpm.groupBy("gene_id")
        .agg(
            *to_aliased_columns(
                {
                    "n_samples": "count(*)",
                    "cpm_mean": "avg(cpm)",
                    "cpm_min": "min(cpm)",
                    "cpm_max": "max(cpm)",
                    "prevalence": "count_if(cpm > 0) / count(*)",
                }
            ),
            F.percentile_approx(
                "cpm", [0.25, 0.5, 0.75], int(1 / relative_error)
            ).alias("quartiles"),
        )
        .selectExpr(
            "gene_id",
            "n_samples",
            "cpm_mean",
            "cpm_min",
            "quartiles[0] AS cpm_q1",
            "quartiles[1] AS cpm_median",
            "quartiles[2] AS cpm_q3",
            "cpm_max",
            "prevalence",
        )
    )


def sample_totals(htseq_counts: DataFrame) -> DataFrame:
    """Compute the gene count, detected gene count and library size of each per-sample count file."""
    return htseq_counts.groupBy("dataset_id", "file_name").agg(
        *to_aliased_columns(
            {
                "n_genes": "count(*)",
                "n_detected": "count_if(count > 0)",
                "total_count": "sum(count)",
            }
        )
    )
