"""Jobs that ingest raw files into the two input tables read by downstream jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from targetrank.plans.inputs import cohort_lines
from targetrank.sources.files import read_uploads
from targetrank.store import Store


def import_cohort_files(
    spark: SparkSession, source: str, output: str | None = None, *, files: str
) -> DataFrame:
    """Upsert a directory of ``<dataset_id>/<file>`` into ``cohort_lines`` and return line counts per file.

    Re-importing a file replaces its existing rows.
    """
    store = Store(spark, source, output)
    lines_df = cohort_lines(store, files)
    store.upsert("cohort_lines", lines_df)
    return lines_df.groupBy("dataset_id", "file_name").agg(
        F.expr("count(line) AS n_lines")
    )


def import_sheets(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    sheet: str,
    files: str,
) -> DataFrame:
    """Append CSV files of one sheet type, such as a manifest or a symbol map, to ``sheet_rows``.

    New row IDs are offset by the current maximum, so the new records take precedence wherever
    deduplication keeps the latest record.
    """
    store = Store(spark, source, output)
    max_row_id = (
        store.read("sheet_rows", optional=True)
        .agg(F.expr("coalesce(max(row_id), 0)"))
        .first()[0]
    )
    records_df = read_uploads(spark, files, sheet).withColumn(
        "row_id", F.col("row_id") + max_row_id
    )
    store.upsert("sheet_rows", records_df)
    return records_df.groupBy("file_name").agg(F.expr("count(*) AS n_records"))
