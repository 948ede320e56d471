"""Incrementally maintained per-gene sufficient statistics for the pooled-variance t-test.

A sample is added with ``sign`` 1 and retracted with -1. Floating-point sums would accumulate rounding error from
retracted samples, enough to give a constant gene a nonzero variance. Log expression levels are therefore quantized
to multiples of 2^-44 and summed as decimals, which is exact and order-independent. Levels are relative to that of
a zero count, so a gene that is missing from a file needs no row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from targetrank.functions.formulas import to_aliased_columns
from targetrank.functions.stats import Summary, student_pvalue
from targetrank.operators.diffexp import (
    GROUPS,
    MIN_SAMPLES,
    PSEUDOCOUNT,
    with_padj_and_direction,
)
from targetrank.operators.expression import CPM_EXPR
from targetrank.operators.joins import lookup
from targetrank.schemas import FILE_KEY

MOMENT_KEY = ["dataset_id", "gene_id", "label"]
SUM_COLUMNS = ["n_expressed", "n_undefined", "steps", "squared_steps"]
QUANTIZATION_STEP = f"{2.0**-44}D"


def compute_gene_moments(counts: DataFrame, min_cpm: float) -> DataFrame:
    """Compute ``SUM_COLUMNS`` per ``MOMENT_KEY`` from complete files of ``(dataset_id, file_name, sign, label, gene_id, count)`` rows."""
    library_sizes = counts.groupBy(*FILE_KEY, "sign").agg(
        F.expr("double(sum(CAST(count AS decimal(19)))) AS total")
    )
    formulas = {
        "value": "double(count)",
        "level": CPM_EXPR,
        "height": f"CAST(bigint(rint(log2(level / {PSEUDOCOUNT}D + 1) / {QUANTIZATION_STEP})) AS decimal(18))",
        "n_expressed": f"sign * int(level >= {min_cpm}D)",
        "n_undefined": "sign * int(height IS NULL)",
        "steps": "CAST(sign * coalesce(height, 0) AS decimal(38))",
        "squared_steps": "steps * coalesce(height, 0)",
    }
    return merge_moments(
        lookup(counts, library_sizes, [*FILE_KEY, "sign"], "inner").select(
            *MOMENT_KEY, *to_aliased_columns(formulas)
        )
    )


def merge_moments(moments: DataFrame) -> DataFrame:
    """Sum the moments per ``MOMENT_KEY``, so that retracted samples cancel out."""
    return moments.groupBy(MOMENT_KEY).agg(
        *to_aliased_columns({name: f"sum({name})" for name in SUM_COLUMNS})
    )


def compare_groups(moments: DataFrame, group_sizes: DataFrame) -> DataFrame:
    """Compute ``log2fc``, ``pvalue``, ``padj`` and ``direction`` for the expressed genes of each dataset in ``group_sizes``.

    ``group_sizes`` holds each dataset's ``n_disease`` and ``n_healthy``. Datasets missing either group produce no rows.
    """
    sums = {name: f"sum({name})" for name in SUM_COLUMNS[:2]}
    formulas = {}
    for group in GROUPS:
        n = f"n_{group}"
        steps = f"steps_{group}"
        squared_steps = f"squared_steps_{group}"
        sums |= {
            f"{name}_{group}": f"sum(if(label = '{group}', {name}, 0))"
            for name in SUM_COLUMNS[2:]
        }
        # Centre the sum of squares on the integer part of the mean first, where the arithmetic is exact.
        quotient = f"({steps} div {n})"
        remainder = f"bigint({steps} % {n})"
        formulas |= {
            f"mean_{group}": f"if(n_undefined = 0, ({quotient} + {remainder} / {n}) * {QUANTIZATION_STEP}, NULL)",
            f"squares_{group}": f"(double({squared_steps} - {quotient} * ({steps} + {remainder})) - {remainder} * {remainder} / {n})"
            f" * {QUANTIZATION_STEP} * {QUANTIZATION_STEP}",
        }
    genes = (
        moments.groupBy("dataset_id", "gene_id")
        .agg(*to_aliased_columns(sums))
        .filter(F.col("n_expressed") >= MIN_SAMPLES)
    )
    genes_with_sizes = lookup(
        genes,
        group_sizes.filter("n_disease > 0 AND n_healthy > 0"),
        ["dataset_id"],
        "inner",
    )
    disease, healthy = (
        Summary(*(F.col(f"{field}_{group}") for field in Summary._fields))
        for group in GROUPS
    )
    results = genes_with_sizes.select("*", *to_aliased_columns(formulas)).select(
        "dataset_id",
        "gene_id",
        (disease.mean - healthy.mean).alias("log2fc"),
        student_pvalue(disease, healthy).alias("pvalue"),
    )
    return with_padj_and_direction(results, ["dataset_id"])
