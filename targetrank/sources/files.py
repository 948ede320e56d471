"""Read input files into the ``cohort_lines`` and ``sheet_rows`` table schemas."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from targetrank.operators.joins import broadcast_if_small, build_isin_filter, lookup
from targetrank.operators.ordering import first_per_key, add_row_numbers
from targetrank.runtime import materialize, materialize_as_parquet
from targetrank.schemas import FILE_KEY
from targetrank.sinks.exports import CSV_DIALECT
from targetrank.sources import cohort_files

# Spark's default for maxColumns. The CSV parser preallocates a slot for every possible column.
_MAX_CSV_COLUMNS = 20_480
# Even a large IN filter is much cheaper than decompressing one unneeded cohort.
MAX_PUSHED_COHORTS = 50_000


class CohortReadResult(NamedTuple):
    """Lines read from a cohort folder, along with any unreadable files and archive members."""

    lines: DataFrame
    unreadable: DataFrame

    def withheld(self) -> DataFrame:
        """Return the cohorts excluded because of a corrupt standalone file, with the ``reason``."""
        corrupt_files = self.unreadable.filter("NOT archived").groupBy("dataset_id")
        return corrupt_files.agg(
            F.expr("min('damaged file ' || file_name || ': ' || error) AS reason")
        )


def read_cohort_folder(
    spark: SparkSession, folder: str, datasets: DataFrame | None = None
) -> CohortReadResult:
    """Read ``<folder>/<dataset_id>/*.gz`` and the ``.gz`` members of any ``*.tar`` in the same directory.

    If ``datasets`` is given, only their files are opened. Gzip is not splittable, so each file or member is
    streamed once into Parquet, which is. Unreadable parts of an archive are skipped. A corrupt ``.gz`` file
    excludes its entire cohort, since an older matrix or a subset of the samples could be mistaken for the cohort.
    """
    dataset_filter = (
        F.lit(True)
        if datasets is None
        else build_isin_filter(datasets, "dataset_id", MAX_PUSHED_COHORTS)
    )
    if dataset_filter is None:
        raw_lines = lookup(
            cohort_files.load(spark, folder),
            datasets.select("dataset_id"),
            ["dataset_id"],
            "left_semi",
        )
    else:
        raw_lines = cohort_files.load(spark, folder, dataset_filter)
    staged_lines = materialize_as_parquet(
        raw_lines.withColumn("arrived_at", F.current_timestamp())
    )
    unreadable = materialize_as_parquet(
        staged_lines.filter("error IS NOT NULL").select(*FILE_KEY, "archived", "error")
    )
    corrupt_files = broadcast_if_small(unreadable.select(*FILE_KEY, "archived")).alias(
        "damaged"
    )
    is_affected = F.expr(
        """lines.dataset_id = damaged.dataset_id
        AND (lines.file_name = damaged.file_name AND lines.archived OR NOT damaged.archived)"""
    )
    lines = staged_lines.alias("lines").join(corrupt_files, is_affected, "left_anti")
    return CohortReadResult(lines.drop("archived", "error"), unreadable)


def read_uploads(spark: SparkSession, path: str, sheet: str) -> DataFrame:
    """Read CSV files as ``sheet_rows``. Each file has its own header, with any number of columns.

    ``row_id`` is ordered by file path, then by position within the file.
    """
    first_lines = first_per_key(
        spark.read.text(path).select("value", *_file_position_columns()),
        ["_path"],
        ["_place"],
    )
    max_commas = first_lines.agg(
        F.expr("max(length(value) - length(replace(value, ',')))")
    ).first()[0]
    # Add a spare column to detect truncation. A header only fills it if it contains a quoted line break.
    num_columns = (max_commas or 0) + 2
    while True:
        columns = [f"_c{index}" for index in range(num_columns)]
        parsed = materialize(
            spark.read.schema(", ".join(f"{name} string" for name in columns))
            .options(
                multiLine=True, maxColumns=num_columns + _MAX_CSV_COLUMNS, **CSV_DIALECT
            )
            .csv(path)
            .select(
                *_file_position_columns(),
                _path_segment(-1).alias("file_name"),
                F.array(columns).alias("cells"),
            )
        )
        headers = first_per_key(parsed, ["_path"], ["_place"]).selectExpr(
            "_path",
            "_place AS header_place",
            "cells AS header",
            "array_max(transform(cells, (name, i) -> if(name IS NULL, 0, i + 1))) AS width",
        )
        if headers.filter(F.col("width") == num_columns).isEmpty():
            break
        num_columns *= 4
    data_rows = lookup(parsed, headers, ["_path"], "inner").filter(
        "_place > header_place"
    )
    return add_row_numbers(data_rows, [], ["_path", "_place"], "row_id").select(
        "row_id",
        F.lit(sheet).alias("sheet"),
        "file_name",
        *(F.slice(name, 1, F.col("width")).alias(name) for name in ("header", "cells")),
        F.current_timestamp().alias("received_at"),
    )


def read_curation(spark: SparkSession, path: str) -> DataFrame:
    """Read the curation CSV, or a directory of part files, as ``curated_targets``, leaving the text unchanged.

    ``row_id`` is ordered by file path, then by position within the file.
    """
    rows = spark.read.options(header=True, multiLine=True, **CSV_DIALECT).csv(path)
    rows_with_position = materialize(
        rows.select("*", *_file_position_columns()).drop("row_id")
    )
    return add_row_numbers(rows_with_position, [], ["_path", "_place"], "row_id").drop(
        "_path", "_place"
    )


def _file_position_columns() -> list[Column]:
    """Return columns for a row's source file path and its sort key within that file."""
    position = F.struct("_metadata.file_block_start", F.monotonically_increasing_id())
    return [F.col("_metadata.file_path").alias("_path"), position.alias("_place")]


def _path_segment(index: int) -> Column:
    """Extract and decode a segment of the source file path, which Spark reports percent-encoded."""
    return F.expr(
        f"url_decode(replace(split_part(_metadata.file_path, '/', {index}), '+', '%2B'))"
    )
