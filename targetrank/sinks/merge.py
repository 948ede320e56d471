"""Merge new rows into a table by key. Each function returns the merged DataFrame without writing it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from targetrank.operators.joins import lookup
from targetrank.schemas import conform_to_schema


def upsert(
    existing: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    cleared: DataFrame | None = None,
) -> DataFrame:
    """Replace all rows for each key in ``incoming``, and delete existing rows for each key in ``cleared``.

    The result has the columns of both inputs, so an older table's schema evolves to include new columns.
    """
    keys_to_remove = incoming.select(*key)
    if cleared is not None:
        keys_to_remove = keys_to_remove.union(cleared.select(*key))
    unchanged = lookup(
        existing, keys_to_remove.distinct(), key, "left_anti", match_nulls=True
    )
    return unchanged.unionByName(incoming, allowMissingColumns=True)


def upsert_columns(
    existing: DataFrame, incoming: DataFrame, key: Sequence[str], insert: bool = True
) -> DataFrame:
    """Update the columns present in ``incoming``, leaving the others unchanged.

    ``incoming`` must have one row per key. Keys missing from ``existing`` are inserted unless ``insert`` is false.
    """
    update_columns = [name for name in incoming.columns if name not in key]
    widened = existing.unionByName(incoming.limit(0), allowMissingColumns=True)
    updates = incoming.select(*key, F.struct(*update_columns).alias("_new"))
    update_exprs = {
        name: F.expr(f"if(_new IS NULL, `{name}`, _new.`{name}`)")
        for name in update_columns
    }
    merged = widened.join(updates, list(key), "full" if insert else "left")
    return merged.withColumns(update_exprs).select(widened.columns)


def insert_missing(
    existing: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Append the ``incoming`` rows whose key is not in ``existing``, conformed to the existing schema."""
    return existing.unionByName(
        conform_to_schema(
            incoming.join(existing, list(key), "left_anti"), existing.schema
        )
    )
