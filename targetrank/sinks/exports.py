"""CSV and JSON exports for users and downstream tools."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

# RFC 4180: escape quotes by doubling them, and preserve leading and trailing whitespace.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write CSV with a header in every file, serializing array, map and struct columns as JSON."""
    json_columns = {
        field.name: F.to_json(field.name)
        for field in df.schema
        if isinstance(field.dataType, (ArrayType, MapType, StructType))
    }
    writer = df.withColumns(json_columns).write.partitionBy(*partition_by)
    writer.options(header=True, **CSV_DIALECT).csv(path)


def write_json(df: DataFrame, path: str) -> None:
    """Write JSON Lines, including null fields."""
    df.write.json(path, ignoreNullFields=False)
