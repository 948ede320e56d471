"""Parse typed records from uploaded sheets, whose columns and column order vary by file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from targetrank.functions.text import to_integer, to_number, trim, trim_to_null

# Above this limit, numeric fields are parsed in a loop. Inlining them generates a method too large for the JVM to compile.
MAX_INLINED_NUMBERS = 4


def parse_records(
    sheet_rows: DataFrame,
    sheet: str,
    text: Sequence[str] = (),
    numbers: Sequence[str] = (),
    integers: Sequence[str] = (),
) -> DataFrame:
    """Return ``row_id`` and the requested fields for one sheet type.

    Each field is the trimmed cell under the first matching header, ignoring the header's case and surrounding
    whitespace. It is null if the header or cell is missing, or if the cell is blank or of the wrong type.
    """

    def get_cell(name: str) -> Column:
        return F.expr(f"get(cells, CAST(array_position(names, '{name}') AS int) - 1)")

    # Filters on the fields cannot be pushed down past the explode, so the header is normalized only once.
    rows = sheet_rows.filter(F.col("sheet") == sheet)
    rows = rows.select(
        "row_id", "cells", F.explode(F.array(_normalized_header())).alias("names")
    )
    numeric_columns = [to_number(get_cell(name)) for name in numbers]
    if len(numbers) > MAX_INLINED_NUMBERS:
        rows = rows.withColumn(
            "numbers",
            F.transform(F.array(*map(get_cell, numbers)), lambda cell: to_number(cell)),
        )
        numeric_columns = [F.col("numbers")[index] for index in range(len(numbers))]
    return rows.select(
        "row_id",
        *[trim_to_null(get_cell(name)).alias(name) for name in text],
        *[column.alias(name) for column, name in zip(numeric_columns, numbers)],
        *[to_integer(get_cell(name)).alias(name) for name in integers],
    )


def find_files_missing_column(
    sheet_rows: DataFrame, sheet: str, column_name: str
) -> DataFrame:
    """Return the files of one sheet type that lack the given column, with their record counts."""
    return (
        sheet_rows.filter(
            (F.col("sheet") == sheet)
            & (F.array_position(_normalized_header(), column_name) == 0)
        )
        .groupBy("file_name")
        .agg(F.expr("count(*) AS n_records"))
    )


def _normalized_header() -> Column:
    """Trim and lowercase the header. A cheap check skips this for most records, whose headers are already normalized."""
    is_normalized = F.expr(r"array_join(header, '') RLIKE r'^[a-z0-9_]*+\z'")
    normalized = F.transform("header", lambda name: F.lower(trim(name)))
    return F.when(is_normalized, F.col("header")).otherwise(normalized)
