"""Differential expression between disease and healthy samples, for any number of cohorts at once.

A single partial aggregation reduces the count matrix cells to a few moments per gene, so neither a
large cohort nor a gene with many samples is ever collected into one partition. Zeros omitted from
per-sample files are added to those moments arithmetically instead of being materialized as rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from targetrank.functions.formulas import to_aliased_columns
from targetrank.functions.stats import Summary, student_pvalue, welch_pvalue
from targetrank.operators import labels, ordering
from targetrank.operators.expression import CPM_EXPR
from targetrank.operators.joins import lookup
from targetrank.operators.protocols import PROTOCOLS, Protocols, by_format
from targetrank.runtime import run_concurrently, materialize_as_parquet
from targetrank.schemas import COHORT_KEY
from targetrank.sources.counts import Counts, read_counts, read_sample_headers
from targetrank.sources.series import parse_numbered_samples

GROUPS = (labels.DISEASE, labels.HEALTHY)
MIN_SAMPLES = 3
PSEUDOCOUNT = 0.5
# Fold changes below this are floating-point noise from the summation order of two equal means.
NO_CHANGE_TOLERANCE = 1e-12

STATISTIC_COLUMNS = [
    "log2fc",
    "pvalue",
    "padj",
    "basemean",
    "tpm_disease",
    "tpm_healthy",
    "direction",
]

_GROUP_SIZE_EXPRS = {f"n_{group}": f"count_if(label = '{group}')" for group in GROUPS}


@dataclass(frozen=True)
class Cohorts:
    """Parsed cohorts.

    ``counts.samples`` includes each sample's ``total`` and ``label``; ``described`` holds the labelled
    sample metadata that the labels came from.
    """

    counts: Counts
    described: DataFrame
    protocols: Protocols

    def group_sizes(self) -> DataFrame:
        """Return ``n_disease`` and ``n_healthy`` for each cohort with at least one gene."""
        sizes = self.counts.samples.groupBy(COHORT_KEY).agg(
            *to_aliased_columns(_GROUP_SIZE_EXPRS | {"filled": "count(total)"})
        )
        return sizes.filter("filled > 0").drop("filled")


def read_cohorts(lines: DataFrame, protocols: Protocols = PROTOCOLS) -> Cohorts:
    """Parse and label all cohorts whose count format has a protocol."""
    sample_headers = read_sample_headers(lines, list(protocols))
    counts, sample_metadata = run_concurrently(
        lines.sparkSession,
        lambda: read_counts(lines, list(protocols), sample_headers).with_totals(),
        lambda: materialize_as_parquet(
            labels.label_samples(parse_numbered_samples(sample_headers))
        ),
    )
    samples = materialize_as_parquet(
        labels.align_samples(counts.samples, sample_metadata, protocols)
    )
    return Cohorts(replace(counts, samples=samples), sample_metadata, protocols)


def group_sizes(
    samples: DataFrame, cohort_key: Sequence[str] = tuple(COHORT_KEY)
) -> DataFrame:
    """Count the labelled samples in each cohort as ``n_disease`` and ``n_healthy``."""
    return samples.groupBy(*cohort_key).agg(*to_aliased_columns(_GROUP_SIZE_EXPRS))


def flag_expressed_genes(cohorts: Cohorts) -> DataFrame:
    """Count the samples expressing each gene per group and flag genes that pass the expression filters."""
    return _gene_moments(cohorts.counts, cohorts.protocols).select(
        *COHORT_KEY,
        "gene_id",
        *[f"n_{group}_expressed" for group in GROUPS],
        "keep_either_group",
        "keep_pooled",
    )


def compare_groups(cohorts: Cohorts, only: DataFrame | None = None) -> DataFrame:
    """Compute ``STATISTIC_COLUMNS`` for the expressed genes of every cohort that has both groups.

    ``only`` restricts the comparison to the cohorts it lists. The three expression level columns are 0 unless
    the protocol uses Welch's t-test. A gene with a value too negative to log-transform gets a p-value of 1.
    """
    protocols = cohorts.protocols
    sizes = cohorts.group_sizes().filter("n_disease > 0 AND n_healthy > 0")
    if only is not None:
        sizes = sizes.join(only, COHORT_KEY, "left_semi")
    samples = cohorts.counts.samples.filter("label IS NOT NULL")
    moments = _gene_moments(replace(cohorts.counts, samples=samples), protocols).filter(
        by_format(
            protocols,
            lambda p: F.col("keep_either_group" if p.per_group else "keep_pooled"),
        )
    )
    summaries = lookup(moments, sizes, COHORT_KEY, "inner").select(
        "*",
        *to_aliased_columns(
            _zero_filled_moments(labels.DISEASE) | _zero_filled_moments(labels.HEALTHY)
        ),
    )
    disease, healthy = (
        Summary(F.col(f"n_{group}"), F.col(f"mean_{group}"), F.col(f"squares_{group}"))
        for group in GROUPS
    )
    log2_ratio = F.expr(
        f"log2(try_divide(tpm_disease + {PSEUDOCOUNT}D, tpm_healthy + {PSEUDOCOUNT}D))"
    )
    expression_levels = {
        "basemean": F.expr(f"(tpm_disease + tpm_healthy) / 2 + {PSEUDOCOUNT}D"),
        "tpm_disease": F.col("tpm_disease"),
        "tpm_healthy": F.col("tpm_healthy"),
    }
    is_welch = by_format(protocols, lambda p: p.welch)
    test_results = summaries.select(
        *COHORT_KEY,
        "gene_id",
        F.when(is_welch, log2_ratio)
        .otherwise(disease.mean - healthy.mean)
        .alias("log2fc"),
        F.when(is_welch, welch_pvalue(disease, healthy))
        .otherwise(student_pvalue(disease, healthy))
        .alias("pvalue"),
        *[
            F.when(is_welch, level).otherwise(0.0).alias(name)
            for name, level in expression_levels.items()
        ],
    )
    return with_padj_and_direction(test_results, COHORT_KEY).select(
        *COHORT_KEY, "gene_id", *STATISTIC_COLUMNS
    )


def with_padj_and_direction(
    test_results: DataFrame, cohort_key: Sequence[str]
) -> DataFrame:
    """Add ``padj`` and ``direction``, derived from the ``pvalue`` and ``log2fc`` of each cohort's genes."""
    return (
        adjust_fdr(test_results, cohort_key)
        .withColumn(
            "log2fc", F.expr(f"if(abs(log2fc) < {NO_CHANGE_TOLERANCE}, 0D, log2fc)")
        )
        .withColumn("direction", F.expr("if(log2fc > 0, 'up', 'down')"))
        .drop("n_tests")
    )


def adjust_fdr(test_results: DataFrame, family_key: Sequence[str]) -> DataFrame:
    """Add ``n_tests`` and ``padj``, the Benjamini-Hochberg adjusted ``pvalue``, within each test family."""
    ranked = ordering.add_sliced_row_numbers(test_results, family_key, ["pvalue"])
    scaled_pvalue = F.expr(
        f"least(1D, pvalue * ({ordering.GROUP_SIZE_COLUMN} / position))"
    )
    return (
        ordering.add_reverse_cumulative_min(ranked, family_key, scaled_pvalue, "padj")
        .withColumnRenamed(ordering.GROUP_SIZE_COLUMN, "n_tests")
        .drop(ordering.SLICE_COLUMN, "position")
    )


def _gene_moments(counts: Counts, protocols: Protocols) -> DataFrame:
    """Compute moments of the observed expression levels ``x`` and their logarithms ``y`` per gene and group."""
    sample_columns = {
        "min_level": by_format(protocols, lambda p: p.min_level),
        "normalise": by_format(protocols, lambda p: p.normalise),
        **{f"is_{group}": F.col("label").eqNullSafe(group) for group in GROUPS},
    }
    cells = (
        replace(counts, samples=counts.samples.withColumns(sample_columns))
        .cells("total", *sample_columns)
        .withColumn("x", F.expr(f"if(normalise, {CPM_EXPR}, greatest(value, 0D))"))
    )
    moment_exprs = {"n_undefined": "count_if(y IS NULL)"}
    for group in GROUPS:
        group_filter = f"FILTER (WHERE is_{group})"
        moment_exprs |= {
            f"n_{group}_expressed": f"count_if(x >= min_level) {group_filter}",
            f"seen_{group}": f"count(*) {group_filter}",
            f"sum_x_{group}": f"sum(x) {group_filter}",
            f"sum_y_{group}": f"sum(y) {group_filter}",
            f"var_y_{group}": f"var_pop(y) {group_filter}",
            f"min_y_{group}": f"min(y) {group_filter}",
            f"max_y_{group}": f"max(y) {group_filter}",
        }
    return (
        cells.withColumn("y", F.expr(f"log2(x + {PSEUDOCOUNT}D)"))
        .groupBy(*COHORT_KEY, "gene_id")
        .agg(*to_aliased_columns(moment_exprs))
        .selectExpr(
            "*",
            f"greatest(n_disease_expressed, n_healthy_expressed) >= {MIN_SAMPLES} AS keep_either_group",
            f"n_disease_expressed + n_healthy_expressed >= {MIN_SAMPLES} AS keep_pooled",
        )
    )


def _zero_filled_moments(group: str) -> dict[str, str]:
    """Build SQL expressions for a group's mean expression, mean ``y`` and sum of squared deviations.

    Samples with no row for a gene are treated as zeros. The sums of squares of the observed and zero-filled
    values are combined as in Chan, Golub and LeVeque (1979). Constant groups are special-cased to get an
    exact mean and zero variance, which floating-point sums would not guarantee.
    """
    n = f"n_{group}"
    n_observed = f"seen_{group}"
    n_missing = f"(n_{group} - seen_{group})"
    log_pseudocount = f"log2({PSEUDOCOUNT}D)"
    min_y = f"least(min_y_{group}, if({n_missing} > 0, {log_pseudocount}, NULL))"
    max_y = f"greatest(max_y_{group}, if({n_missing} > 0, {log_pseudocount}, NULL))"
    between_sum_squares = f"{n_observed} * {n_missing} / {n} * pow(sum_y_{group} / {n_observed} - {log_pseudocount}, 2)"
    return {
        f"tpm_{group}": f"coalesce(sum_x_{group}, 0D) / {n}",
        f"mean_{group}": f"""CASE WHEN n_undefined > 0 THEN NULL WHEN {min_y} = {max_y} THEN {min_y}
            ELSE (sum_y_{group} + {n_missing} * {log_pseudocount}) / {n} END""",
        f"squares_{group}": f"if({min_y} = {max_y}, 0D, {n_observed} * var_y_{group} + {between_sum_squares})",
    }
