"""Parse expression values from the lines of count matrices, GCT files and per-sample count files.

All layouts are normalized to one row per file and gene, with the file's values in an array. The
schema is therefore independent of a cohort's sample count, and the arrays are only exploded in the
stage that aggregates or returns their cells.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from targetrank.operators.joins import lookup, union_by_name, tiled_join
from targetrank.runtime import run_concurrently, get_parallelism, materialize_as_parquet
from targetrank.schemas import COHORT_KEY, FILE_KEY
from targetrank.sources import htseq, series
from targetrank.sources.matrices import Matrices, header_lines

FORMATS = ("tsv", "csv", "gct", "htseq")
RAW_COUNT_FORMATS = ("tsv", "csv", "htseq")

SAMPLE_KEY = [*FILE_KEY, "column"]
LANE_CELLS = 200_000
COLUMNS_PER_GROUP = 16

Layout = Matrices | htseq.SampleFiles


@dataclass(frozen=True)
class Counts:
    """Expression values for multiple cohorts.

    ``rows`` has ``dataset_id``, ``file_name``, ``gene_id`` and ``values``. ``samples`` has one row
    for each included ``column`` of a file, with its ``count_format``, ``sample_pos`` and
    ``sample_id``. Filtering ``samples`` also filters the cells. ``totals``, if given, has the ``total``
    of each sample column in ``rows``.
    """

    rows: DataFrame
    samples: DataFrame
    totals: DataFrame | None = None

    def with_totals(self) -> Counts:
        """Add each sample's ``total`` across all genes, or null if the sample has no values."""
        totals = _column_totals(self.rows) if self.totals is None else self.totals
        return replace(self, samples=self.samples.join(totals, SAMPLE_KEY, "left"))

    def cells(self, *sample_columns: str) -> DataFrame:
        """Unpivot to one row per cohort, gene and reported ``value``, with the requested ``sample_columns``.

        Samples are joined at the file level, before the rows are exploded. Per-sample files may
        omit genes.
        """
        sample_structs = F.collect_list(F.struct("column", *sample_columns)).alias(
            "columns"
        )
        samples_by_file = self.samples.groupBy(*FILE_KEY, "count_format").agg(
            sample_structs
        )
        return (
            lookup(self.rows, samples_by_file, FILE_KEY, "inner")
            .select(*COHORT_KEY, "gene_id", "values", F.inline("columns"))
            .selectExpr(
                *COHORT_KEY, "gene_id", *sample_columns, "values[column] AS value"
            )
        )

    def cells_in_lanes(self, *sample_columns: str) -> DataFrame:
        """Like :meth:`cells`, but partitioned by ``dataset_id`` and ``lane`` so grouping by them adds no shuffle.

        A dataset's genes are hashed into buckets (``lane``) of about ``LANE_CELLS`` cells, and its samples are
        replicated to every bucket. A window function attaches the samples to their file's rows, since a join
        would shuffle a gene's files into different partitions again.
        """
        bucket_counts = self.rows.groupBy("dataset_id").agg(
            F.expr(f"ceil(sum(size(values)) / {LANE_CELLS}) AS lanes")
        )
        large_datasets = materialize_as_parquet(bucket_counts.filter("lanes > 1"))
        sample_structs = F.collect_list(
            F.struct("count_format", "column", *sample_columns)
        ).alias("columns")
        replicated_samples = lookup(
            self.samples.dropna(subset=FILE_KEY).groupBy(FILE_KEY).agg(sample_structs),
            large_datasets,
            ["dataset_id"],
        ).selectExpr(
            *FILE_KEY, "columns", "explode(sequence(0, coalesce(lanes, 1) - 1)) AS lane"
        )
        bucketed_genes = lookup(self.rows, large_datasets, ["dataset_id"]).selectExpr(
            *FILE_KEY,
            "gene_id",
            "values",
            "pmod(xxhash64(gene_id), coalesce(lanes, 1)) AS lane",
        )
        file_samples_expr = """first(columns) OVER (
            PARTITION BY dataset_id, lane, file_name ORDER BY columns IS NULL ROWS UNBOUNDED PRECEDING)"""
        return (
            union_by_name([replicated_samples, bucketed_genes])
            .repartition(
                get_parallelism(bucketed_genes.sparkSession), "dataset_id", "lane"
            )
            .withColumn("of_file", F.expr(file_samples_expr))
            .filter("columns IS NULL")
            .select("dataset_id", "lane", "gene_id", "values", F.inline("of_file"))
            .selectExpr(
                *COHORT_KEY,
                "lane",
                "gene_id",
                *sample_columns,
                "values[column] AS value",
            )
        )

    def dense_cells(self, *sample_columns: str) -> DataFrame:
        """Like :meth:`cells`, but zero-fill genes that are present in a cohort and missing from a sample.

        To avoid a cross join of all genes and samples, samples are grouped into blocks of 64, and
        one bitmask per gene and block records which samples contain the gene.
        """
        block_key = [*COHORT_KEY, "block"]
        gene_key = [*COHORT_KEY, "gene_id"]

        def assign_blocks(samples: DataFrame) -> DataFrame:
            return samples.filter("count_format = 'htseq'").selectExpr(
                "*",
                "sample_pos DIV 64 AS block",
                "shiftleft(1L, sample_pos % 64) AS bit",
            )

        htseq_rows = self.rows.filter(F.col("file_name").endswith(htseq.SUFFIX))
        masks = (
            Counts(htseq_rows, assign_blocks(self.samples))
            .cells("block", "bit")
            .groupBy(*gene_key, "block")
            .agg(F.expr("bit_or(bit) AS delivered"))
        )
        samples, presence_masks = run_concurrently(
            masks.sparkSession,
            lambda: materialize_as_parquet(self.samples),
            lambda: materialize_as_parquet(masks),
        )
        sample_structs = F.collect_list(F.struct("bit", *sample_columns)).alias(
            "members"
        )
        blocks = (
            assign_blocks(samples)
            .groupBy(block_key)
            .agg(F.expr("bit_or(bit) AS expected"), sample_structs)
        )
        zero_cells = (
            tiled_join(
                presence_masks.select(gene_key).distinct(),
                blocks.drop("members"),
                COHORT_KEY,
            )
            .join(presence_masks, [*gene_key, "block"], "left")
            .withColumn("gaps", F.expr("expected ^ coalesce(delivered, 0)"))
            .filter("gaps != 0")
            .transform(lookup, blocks.drop("expected"), block_key, "inner")
            .select(*gene_key, "gaps", F.inline("members"))
            .filter("gaps & bit != 0")
            .selectExpr(*gene_key, *sample_columns, "0D AS value")
        )
        return Counts(self.rows, samples).cells(*sample_columns).union(zero_cells)


def read_counts(
    lines: DataFrame,
    formats: Sequence[str] = FORMATS,
    sample_headers: DataFrame | None = None,
) -> Counts:
    """Parse count files of the given formats and materialize their values for reuse.

    Passing ``sample_headers`` from :func:`read_sample_headers` avoids an extra scan to find the matrix headers.
    """

    def read_layout(layout: Layout) -> list[DataFrame]:
        if isinstance(layout, Matrices):
            rows = materialize_as_parquet(
                layout.rows().select(*FILE_KEY, "gene_id", "values")
            )
            return [rows, layout.samples(), _column_totals(rows)]
        # Keep invalid lines so that every file appears in the totals, which can then be used to list the samples.
        rows = materialize_as_parquet(layout.rows(keep_invalid=True))
        totals = materialize_as_parquet(
            rows.groupBy(FILE_KEY).agg(
                F.expr("0 AS column"), F.expr("sum(values[0]) AS total")
            )
        )
        return [
            rows.filter("gene_id IS NOT NULL"),
            htseq.SampleFiles(totals).samples(),
            totals,
        ]

    return Counts(*_read(lines, formats, read_layout, sample_headers))


def read_sample_headers(
    lines: DataFrame, formats: Sequence[str] = FORMATS
) -> DataFrame:
    """Extract the sample metadata lines (matrix headers and series attributes) in a single scan.

    If no matrix format is requested, there is no scan to share and ``lines`` is returned unchanged.
    """
    matrix_formats = [name for name in formats if name != "htseq"]
    return (
        materialize_as_parquet(
            header_lines(lines, matrix_formats, series.is_attribute())
        )
        if matrix_formats
        else lines
    )


def read_samples(lines: DataFrame, formats: Sequence[str] = FORMATS) -> DataFrame:
    """Return the samples of cohorts with at least one gene, without shuffling the gene lines."""

    def read_layout(layout: Layout) -> list[DataFrame]:
        return run_concurrently(
            lines.sparkSession,
            lambda: materialize_as_parquet(layout.files_with_genes()),
            layout.samples,
        )

    files_with_genes, samples = _read(lines, formats, read_layout)
    nonempty_cohorts = (
        lookup(samples, files_with_genes, FILE_KEY, "left_semi")
        .select(COHORT_KEY)
        .distinct()
    )
    return lookup(samples, nonempty_cohorts, COHORT_KEY, "left_semi")


def _read(
    lines: DataFrame,
    formats: Sequence[str],
    read_layout: Callable[[Layout], list[DataFrame]],
    sample_headers: DataFrame | None = None,
) -> list[DataFrame]:
    """Apply ``read_layout`` to each requested layout and union the corresponding DataFrames."""
    actions = []
    if matrix_formats := [name for name in formats if name != "htseq"]:
        actions.append(
            lambda: read_layout(Matrices(lines, matrix_formats, sample_headers))
        )
    if "htseq" in formats:
        actions.append(lambda: read_layout(htseq.SampleFiles(lines)))
    return [
        union_by_name(dfs)
        for dfs in zip(*run_concurrently(lines.sparkSession, *actions))
    ]


def _column_totals(rows: DataFrame) -> DataFrame:
    """Compute the ``total`` per file and ``column``, omitting columns with no values.

    A group lookup costs much more than an addition, so each aggregation group sums ``COLUMNS_PER_GROUP`` columns.
    """
    start_expr = f"explode(sequence(0, greatest(size(values) - 1, 0), {COLUMNS_PER_GROUP})) AS start"
    sums = [
        F.expr(f"sum(get(values, start + {offset}))")
        for offset in range(COLUMNS_PER_GROUP)
    ]
    return (
        rows.selectExpr(*FILE_KEY, "values", start_expr)
        .groupBy(*FILE_KEY, "start")
        .agg(F.array(sums).alias("sums"))
        .select(*FILE_KEY, "start", F.posexplode("sums").alias("place", "total"))
        .filter("total IS NOT NULL")
        .selectExpr(*FILE_KEY, "start + place AS column", "total")
    )
