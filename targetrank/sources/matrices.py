"""Parse gene-by-sample matrices: TSV or CSV counts, and normalised GCT files."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from targetrank.functions.text import to_number, trim, unquote
from targetrank.operators.joins import lookup
from targetrank.operators.ordering import first_per_key
from targetrank.runtime import materialize_as_parquet
from targetrank.schemas import COHORT_KEY, FILE_KEY

SUFFIXES = {"tsv": ".tsv.gz", "csv": ".csv.gz", "gct": ".gct.gz"}
# GCT columns that hold gene annotations rather than samples.
GCT_ANNOTATIONS = ("Description", "description", "gene_id", "Name")
# Matches numbers that a plain cast parses correctly and that are too short to overflow.
_BARE = r"-?+[0-9]{1,99}+(?:\.[0-9]++)?+"


class Matrices:
    """Parser for the matrices in ``cohort_lines``, using the last file by name per dataset and format.

    Headers are read once, at construction: from ``header_source`` (the output of
    :func:`header_lines`) if given, otherwise from all lines.
    """

    def __init__(
        self,
        lines: DataFrame,
        formats: Sequence[str] = ("tsv", "csv"),
        header_source: DataFrame | None = None,
    ):
        self._lines = _matrix_lines(lines, formats)
        self._headers = materialize_as_parquet(
            _headers(
                self._lines
                if header_source is None
                else _matrix_lines(header_source, formats)
            )
        )

    def samples(self) -> DataFrame:
        """Return one row per sample column of each matrix."""
        columns = F.posexplode("sample_ids").alias("column", "sample_id")
        return self._headers.select(*COHORT_KEY, "file_name", columns).selectExpr(
            "*", "column + 1 AS sample_pos"
        )

    def without_samples(self) -> DataFrame:
        """Return the matrices with no sample columns."""
        return self._headers.filter("size(sample_ids) = 0").select(
            *COHORT_KEY, "file_name"
        )

    def files_with_genes(self) -> DataFrame:
        """Return the matrices with at least one gene row."""
        return self._gene_lines().select(FILE_KEY).distinct()

    def rows(self) -> DataFrame:
        """Parse the first line for each gene into ``sample_ids`` and ``values``.

        Missing or non-numeric cells default to 0, and cells beyond the header are ignored.
        """

        def parse_values(quoted: bool) -> Column:
            return F.transform(
                "sample_cells",
                lambda i: F.coalesce(to_number(F.get("cells", i), quoted), F.lit(0.0)),
            )

        # Fast path: nearly all lines end in one plain number per sample, and skip the much slower per-cell parsing.
        samples_are_trailing = "size(cells) - size(sample_cells) = sample_cells[0] AND array_max(sample_cells) = size(cells) - 1"
        sample_text = F.expr("substring_index(line, separator, -size(sample_cells))")
        all_numeric = [
            sample_text.rlike(rf"^{_BARE}(?:{separator}{_BARE})*+\z")
            for separator in ",\t"
        ]
        use_fast_path = F.expr(samples_are_trailing) & F.when(
            F.col("separator") == ",", all_numeric[0]
        ).otherwise(all_numeric[1])
        fast_values = F.expr(
            "CAST(slice(cells, -size(sample_cells), size(sample_cells)) AS array<double>)"
        )
        parsed = (
            F.when(use_fast_path, fast_values)
            .when(_is_gct(), parse_values(quoted=False))
            .otherwise(parse_values(quoted=True))
        )
        # Join the header arrays after the shuffle, since they are as large as the line itself.
        first_lines = first_per_key(
            self._gene_lines(), [*FILE_KEY, "gene_id"], ["line_no"]
        )
        return (
            lookup(
                first_lines,
                self._headers.select(*FILE_KEY, "sample_cells", "sample_ids"),
                FILE_KEY,
                "inner",
            )
            .withColumn("cells", _split_line())
            .select(
                *COHORT_KEY,
                "file_name",
                "gene_id",
                "sample_ids",
                parsed.alias("values"),
            )
        )

    def cells(self) -> DataFrame:
        """Return the matrices in long format, with one row per gene and sample."""
        # The arrays are never empty. A non-outer explode would check for that, parsing every row two more times.
        exploded = F.posexplode_outer("values").alias("column", "value")
        return (
            self.rows()
            .select(*COHORT_KEY, "gene_id", "sample_ids", exploded)
            .selectExpr(
                *COHORT_KEY,
                "gene_id",
                "column + 1 AS sample_pos",
                "sample_ids[column] AS sample_id",
                "value",
            )
        )

    def _gene_lines(self) -> DataFrame:
        headers = self._headers.filter("size(sample_cells) > 0").select(
            *FILE_KEY, "header_no"
        )
        return (
            lookup(self._lines, headers, FILE_KEY, "inner")
            .withColumn(
                "gene_id", _clean_cell(F.expr("substring_index(line, separator, 1)"))
            )
            .filter("line_no > header_no AND gene_id != ''")
        )


def header_lines(
    lines: DataFrame, formats: Sequence[str], non_matrix_filter: Column
) -> DataFrame:
    """Return each matrix's header (or first line if none), plus other files' lines matching ``non_matrix_filter``."""
    is_matrix = F.col("count_format").isNotNull()
    line_no = F.col("line_no")
    # Each non-matrix line gets its own window partition, where it ties with any duplicates for rank 1.
    header_window = Window.partitionBy(*FILE_KEY, F.when(~is_matrix, line_no)).orderBy(
        F.when(is_matrix, _header_line_no()).asc_nulls_last(), line_no
    )
    return (
        lines.filter(_is_matrix(formats) | non_matrix_filter)
        .withColumn("count_format", _count_format(formats))
        .withColumn("rank", F.rank().over(header_window))
        .filter("rank = 1")
        .select(*FILE_KEY, "line_no", "line")
    )


def _matrix_lines(lines: DataFrame, formats: Sequence[str]) -> DataFrame:
    return (
        lines.filter(_is_matrix(formats))
        .select(
            *FILE_KEY, _count_format(formats).alias("count_format"), "line_no", "line"
        )
        .withColumn("separator", F.expr(r"if(count_format = 'csv', ',', '\t')"))
    )


def _headers(lines: DataFrame) -> DataFrame:
    """Return each cohort's file name, header line number, sample column indices and sample IDs."""
    candidates = lines.withColumn("header_no", _header_line_no())
    # The latest file supersedes earlier ones even if it has no header, in which case it has no samples.
    header = first_per_key(
        candidates, COHORT_KEY, [F.desc("file_name"), F.asc_nulls_last("header_no")]
    )

    def get_sample_index(name: Column, index: Column) -> Column:
        is_annotation = _is_gct() & name.isin(*GCT_ANNOTATIONS)
        return F.when(
            F.col("header_no").isNotNull() & (index > 0) & ~is_annotation, index
        )

    return (
        header.withColumn("names", F.transform(_split_line(), _clean_cell))
        .withColumn(
            "sample_cells", F.array_compact(F.transform("names", get_sample_index))
        )
        .withColumn("sample_ids", F.expr("transform(sample_cells, i -> names[i])"))
        .select(*COHORT_KEY, "file_name", "header_no", "sample_cells", "sample_ids")
    )


def _header_line_no() -> Column:
    """Return the line number if the line is a header candidate, otherwise null."""
    line = F.col("line")
    is_header_candidate = F.when(_is_gct(), line.rlike(r"(?U)^\s*+[^#0-9]")).otherwise(
        line.rlike(r"(?U)\S")
    )
    return F.when(is_header_candidate, F.col("line_no"))


def _is_matrix(formats: Sequence[str]) -> Column:
    return reduce(
        or_, [F.col("file_name").endswith(SUFFIXES[name]) for name in formats]
    )


def _count_format(formats: Sequence[str]) -> Column:
    return F.coalesce(*[F.when(_is_matrix([name]), name) for name in formats])


def _is_gct() -> Column:
    return F.expr("count_format = 'gct'")


def _split_line() -> Column:
    return F.expr("split(coalesce(line, ''), separator)")


def _clean_cell(cell: Column) -> Column:
    return F.when(_is_gct(), trim(cell)).otherwise(unquote(cell))
