"""Parse per-sample HTSeq count files, which have a tab-separated gene ID and count on each line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from targetrank.functions.text import to_integer, trim
from targetrank.operators.ordering import first_per_key, add_row_numbers
from targetrank.runtime import materialize_as_parquet
from targetrank.schemas import FILE_KEY

SUFFIX = ".counts.txt.gz"
# The summary lines that HTSeq appends to a count file.
SUMMARY_COUNTERS = (
    "__no_feature",
    "__ambiguous",
    "__too_low_aQual",
    "__not_aligned",
    "__alignment_not_unique",
)


def sample_name() -> Column:
    """Extract the sample name from ``file_name``."""
    return F.substring_index("file_name", "_", 1)


class SampleFiles:
    """Parser for the per-sample count files in ``cohort_lines``. Each file is a single-column matrix."""

    def __init__(self, lines: DataFrame):
        self._lines = lines.filter(F.col("file_name").endswith(SUFFIX))

    def samples(self) -> DataFrame:
        """Return each sample's last file by name. Sample IDs come from file names and are numbered in sort order."""
        latest_files = (
            self._lines.select(FILE_KEY)
            .distinct()
            .withColumn("sample_id", sample_name())
            .transform(
                first_per_key, ["dataset_id", "sample_id"], [F.desc("file_name")]
            )
        )
        return materialize_as_parquet(
            add_row_numbers(latest_files, ["dataset_id"], ["sample_id"]).selectExpr(
                *FILE_KEY,
                "'htseq' AS count_format",
                "0 AS column",
                "sample_id",
                "int(position) AS sample_pos",
            )
        )

    def files_with_genes(self) -> DataFrame:
        """Return the files with at least one valid gene count."""
        return (
            self._parsed()
            .groupBy(FILE_KEY)
            .agg(F.expr("count(count) AS n"))
            .filter("n > 0")
            .drop("n")
        )

    def counts(self, *group_columns: str) -> DataFrame:
        """Return the last valid ``count`` per file, ``group_columns`` and gene, including superseded files."""
        return _get_last_valid_counts(
            self._parsed(*group_columns), *group_columns
        ).filter("count IS NOT NULL")

    def rows(self, keep_invalid: bool = False) -> DataFrame:
        """Return :meth:`counts` with each count wrapped in a single-element ``values`` array.

        Rows are partitioned by dataset and gene, so later per-gene sums benefit from partial aggregation.
        With ``keep_invalid``, lines that yield no gene count are kept as rows with a null gene and value.
        """
        counts = _get_last_valid_counts(
            self._parsed().repartition("dataset_id", "gene_id")
        )
        rows = counts.selectExpr(
            *FILE_KEY,
            "if(count IS NULL, NULL, gene_id) AS gene_id",
            "array(double(count)) AS values",
        )
        return rows if keep_invalid else rows.filter("gene_id IS NOT NULL")

    def _parsed(self, *extra_columns: str) -> DataFrame:
        """Parse every line, leaving ``count`` null unless the line is a valid gene count."""
        cells = F.split(trim("line"), "\t", 3)
        # Fast path: nearly all lines are just a gene ID, a tab and digits, and skip the much slower general parser.
        use_fast_path = F.col("is_bare")
        gene_id = F.when(use_fast_path, F.substring_index("line", "\t", 1)).otherwise(
            trim(F.get(cells, 0))
        )
        fast_count = F.substring_index("line", "\t", -1).try_cast("bigint")
        count = F.when(use_fast_path, fast_count).otherwise(to_integer(F.get(cells, 1)))
        return (
            self._lines.withColumn(
                "is_bare", F.col("line").rlike(r"^[!-~]++\t[0-9]{1,18}\z")
            )
            .select(
                *FILE_KEY,
                *extra_columns,
                "line_no",
                gene_id.alias("gene_id"),
                count.alias("count"),
            )
            .withColumn(
                "count",
                F.when(~F.col("gene_id").isin(*SUMMARY_COUNTERS), F.col("count")),
            )
        )


def _get_last_valid_counts(parsed: DataFrame, *group_columns: str) -> DataFrame:
    last_valid_count = F.expr(
        "max_by(count, if(count IS NULL, NULL, line_no)) AS count"
    )
    return parsed.groupBy(*FILE_KEY, *group_columns, "gene_id").agg(last_valid_count)
