"""Helpers for array columns used as lists and sets."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from targetrank.functions.text import concat_text, trim

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def coalesce_to_empty_array(items: Column | str) -> Column:
    """Replace a null string array with an empty array."""
    return F.coalesce(items, F.expr("CAST(array() AS array<string>)"))


def non_null_array(*items: Column) -> Column:
    """Build an array of the non-null ``items``."""
    return F.array_compact(F.array(*items))


def struct_array_literal(
    records: Iterable[Mapping[str, Any]], schema_ddl: str
) -> Column:
    """Build a constant array of structs from a small set of records, with fields defined by ``schema_ddl``."""
    return F.from_json(F.lit(json.dumps(list(records))), f"array<struct<{schema_ddl}>>")


def json_list(text: Column) -> Column:
    """Parse a JSON array into an array of strings, returning an empty array for any other input.

    Spark's parser ignores trailing content after the first value, so the input is wrapped in an
    object with a final sentinel field that is only reached if the input ends cleanly.
    """
    wrapped = concat_text('[{"items":', text, ',"complete":true}]')
    parsed = F.from_json(
        wrapped, "array<struct<items array<string>, complete boolean>>", _STRICT_JSON
    )
    return coalesce_to_empty_array(
        F.get(F.filter(parsed, lambda entry: entry["complete"]), 0)["items"]
    )


def parse_marker_set(text: Column | str) -> Column:
    """Parse a ``|``-delimited string into distinct lowercase names, dropping blanks."""
    # Spark recompiles the split pattern for every row unless it is a single character.
    names = F.split(
        F.regexp_replace(F.lower(trim(text)), r"(?U)\s*+\|\s*+", "|"), r"\|"
    )
    return coalesce_to_empty_array(F.array_distinct(F.array_remove(names, "")))


def distinct_ignoring_case(items: Column) -> Column:
    """Deduplicate ``items`` case-insensitively, keeping first occurrences in their original order.

    Duplicates are found by sorting, which avoids a quadratic pairwise comparison on long arrays.
    """
    keyed_entries = F.transform(
        items,
        lambda item, i: F.struct(
            F.lower(item).alias("key"), i.alias("at"), item.alias("item")
        ),
    )

    def keep_first_per_key(entries: Column) -> Column:
        return F.filter(
            entries,
            lambda entry, i: ~entry["key"].eqNullSafe(F.get(entries, i - 1)["key"]),
        )

    # The single-element array binds the sorted entries to a lambda variable, so the sort runs only once.
    unique_entries = F.transform(
        F.array(F.sort_array(keyed_entries)), keep_first_per_key
    )[0]
    return F.sort_array(
        F.transform(unique_entries, lambda entry: entry.dropFields("key"))
    )["item"]


def append_missing_items(base_col: str, extra_col: str) -> Column:
    """Append the ``extra_col`` items missing from ``base_col``, ignoring case. Null arrays are treated as empty."""
    common_keys = F.array_intersect(
        *(
            F.transform(coalesce_to_empty_array(items), F.lower)
            for items in (base_col, extra_col)
        )
    )

    def filter_new_items(existing_keys: Column) -> Column:
        return F.filter(
            coalesce_to_empty_array(extra_col),
            lambda item: ~F.array_contains(existing_keys, F.lower(item)),
        )

    return F.concat(
        coalesce_to_empty_array(base_col),
        F.transform(F.array(common_keys), filter_new_items)[0],
    )


def collect_ordered_list(item: Column, *order_by: Column | str) -> Column:
    """Aggregate non-null ``item`` values into an array sorted by ``order_by`` (ascending, nulls first)."""
    entry = F.when(item.isNotNull(), F.struct(*order_by, item.alias("item")))
    return F.sort_array(F.collect_list(entry))["item"]
