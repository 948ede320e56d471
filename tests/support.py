"""Test helpers for building small input tables and comparing results regardless of row order."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from targetrank.schemas import INPUT_SCHEMAS
from targetrank.sinks.exports import CSV_DIALECT
from targetrank.store import Store

Record = Mapping[str, object]


def write_source(folder: Path, **tables: Iterable[Record]) -> str:
    """Write the input tables as Parquet and return the folder. Omitted tables are empty; omitted columns are null."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, ddl in INPUT_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        arrow_table = pa.Table.from_pylist(list(tables.get(name, [])), schema)
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def read_table(source: str, name: str) -> list[dict]:
    """Read all rows of an input table as dicts."""
    return pq.read_table(f"{source}/{name}.parquet").to_pylist()


def make_cohort_lines(
    dataset_id: str, file_name: str, *lines: str | None
) -> list[Record]:
    """Build ``cohort_lines`` table rows from the lines of a file."""
    return [
        {
            "dataset_id": dataset_id,
            "file_name": file_name,
            "line_no": line_no,
            "line": line,
        }
        for line_no, line in enumerate(lines, start=1)
    ]


def make_series_lines(dataset_id: str, **attributes: Sequence[str]) -> list[Record]:
    """Build the rows of a series matrix file; for example, ``title=[...]`` becomes its ``!Sample_title`` line."""
    lines = [
        "\t".join([f"!Sample_{key}", *(f'"{v}"' for v in values)])
        for key, values in attributes.items()
    ]
    return make_cohort_lines(dataset_id, f"{dataset_id}_series_matrix.txt.gz", *lines)


def make_sheet_rows(
    sheet: str, header: str, *rows: str, first_id: int = 1
) -> list[Record]:
    """Build ``sheet_rows`` table rows from comma-separated lines."""
    common_fields = {
        "sheet": sheet,
        "file_name": f"{sheet}_{first_id}.csv",
        "header": header.split(","),
    }
    return [
        {**common_fields, "row_id": i, "cells": row.split(",")}
        for i, row in enumerate(rows, first_id)
    ]


def query_duckdb(source: str, sql: str) -> list[dict]:
    """Run a DuckDB query over the tables in a source folder and return the rows as dicts."""
    with duckdb.connect() as connection:
        for path in Path(source).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        cursor = connection.execute(sql)
        column_names = [column[0] for column in cursor.description]
        return [dict(zip(column_names, row)) for row in cursor.fetchall()]


def as_records(rows: DataFrame | Sequence[Record]) -> list[dict]:
    return (
        [row.asDict() for row in rows.collect()]
        if isinstance(rows, DataFrame)
        else list(rows)
    )


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted by ``repr`` to handle nulls."""
    return sorted(map(tuple, df.collect()), key=repr)


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the physical plan of every query run in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark._jsc.sc().listenerBus()

    def get_last_execution_id() -> int:
        listener_bus.waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    spark.range(1).count()
    baseline_id, plans = get_last_execution_id(), []
    yield plans
    executions = map(
        status_store.execution, range(baseline_id + 1, get_last_execution_id() + 1)
    )
    plans += [
        execution.get().physicalPlanDescription() or ""
        for execution in executions
        if execution.isDefined()
    ]


def read_csv_export(store: Store, name: str) -> list[dict]:
    """Read the latest CSV export with the given name, with all values as strings."""
    reader = store.spark.read.options(header=True, multiLine=True, **CSV_DIALECT)
    return as_records(reader.csv(store.export_path(name)))


def assert_same_rows(actual, expected, tolerance: float = 1e-8) -> None:
    """Assert that the rows match regardless of order, comparing floats within a relative tolerance."""
    actual = as_records(actual)
    expected = as_records(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert actual_row.keys() == expected_row.keys(), (
            actual_row.keys() ^ expected_row.keys()
        )
        mismatches = {
            name: (actual_row[name], value)
            for name, value in expected_row.items()
            if not _values_match(actual_row[name], value, tolerance)
        }
        assert not mismatches, f"(found, expected) {mismatches} in {expected_row}"


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=1e-11)
    return actual == expected


def _sort_key(record: Record) -> tuple:
    values = [record[name] for name in sorted(record)]
    exact_values = ["" if isinstance(value, float) else repr(value) for value in values]
    return exact_values, [
        round(value, 7) for value in values if isinstance(value, float)
    ]
