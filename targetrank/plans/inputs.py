"""Readers for job inputs that come from either a stored table or raw files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from targetrank.operators.joins import filter_by_keys
from targetrank.schemas import conform_to_schema
from targetrank.sources.files import read_cohort_folder, read_uploads
from targetrank.store import Store


def cohort_lines(store: Store, files: str | None) -> DataFrame:
    """Read cohort lines from the ``files`` directory if given, otherwise from the ``cohort_lines`` table."""
    return read_lines_and_rejected_cohorts(store, files)[0]


def read_lines_and_rejected_cohorts(
    store: Store, files: str | None, datasets: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the lines of :func:`cohort_lines` and the cohorts rejected for a corrupt file, with the ``reason``.

    If ``datasets`` is given, only those datasets are read. Unreadable files and archive members are
    exported as ``unreadable_members``.
    """
    if files is None:
        empty_rejected = conform_to_schema(
            store.spark.range(1).limit(0), "dataset_id string, reason string"
        )
        lines = store.read("cohort_lines")
        return (
            lines if datasets is None else filter_by_keys(lines, datasets, "dataset_id")
        ), empty_rejected
    read_result = read_cohort_folder(store.spark, files, datasets)
    store.export_csv("unreadable_members", read_result.unreadable)
    return read_result.lines, read_result.withheld()


def sheet_rows(store: Store, sheet: str, files: str | None) -> DataFrame:
    """Read the CSV ``files`` as records of ``sheet`` if given, otherwise read the ``sheet_rows`` table."""
    return (
        store.read("sheet_rows")
        if files is None
        else read_uploads(store.spark, files, sheet)
    )
