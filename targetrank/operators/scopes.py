"""The (disease, context) pairs that a run covers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from targetrank.functions.lists import struct_array_literal
from targetrank.operators.joins import substring_join, lookup, tiled_join
from targetrank.runtime import materialize
from targetrank.schemas import SCOPE_KEY

MAX_INLINE_SCOPES = 256


class Scopes:
    """The distinct scopes in a table, excluding those with a null disease or context id.

    There are usually only a few, so up to ``max_inline`` scopes are inlined as a literal in the query
    plan to avoid a shuffle. Larger sets are materialized as a table and joined.
    """

    def __init__(self, rows: DataFrame, max_inline: int = MAX_INLINE_SCOPES):
        distinct_scopes = rows.select(SCOPE_KEY).dropna().distinct()
        collected_scopes = distinct_scopes.take(max_inline + 1)
        self._table = (
            materialize(distinct_scopes) if len(collected_scopes) > max_inline else None
        )
        self._inline = struct_array_literal(
            (scope.asDict() for scope in collected_scopes),
            "disease_id string, context_id string",
        )

    def repeat(self, rows: DataFrame) -> DataFrame:
        """Cross join ``rows`` with the scopes."""
        if self._table is None:
            return rows.select("*", F.inline(self._inline))
        left, right = (df.withColumn("_grid", F.lit(0)) for df in (rows, self._table))
        return tiled_join(left, right, ["_grid"]).drop("_grid")

    def mentioned_in(
        self, rows: DataFrame, disease_column: str, context_column: str
    ) -> DataFrame:
        """Join each row to the scopes whose ids are both substrings of their text columns, ignoring case."""

        def matches_scope(scope: Column) -> Column:
            matches_disease = F.lower(disease_column).contains(
                F.lower(scope["disease_id"])
            )
            return matches_disease & F.lower(context_column).contains(
                F.lower(scope["context_id"])
            )

        if self._table is None:
            return rows.select("*", F.inline(F.filter(self._inline, matches_scope)))

        def find_matching_ids(text_column: str, id_column: str) -> DataFrame:
            texts = (
                rows.select(text_column)
                .distinct()
                .withColumn("_text", F.lower(text_column))
            )
            ids = (
                self._table.select(id_column)
                .distinct()
                .withColumn("_id", F.lower(id_column))
            )
            return substring_join(texts, "_text", ids, "_id").select(
                text_column, id_column
            )

        matched = lookup(
            rows,
            find_matching_ids(disease_column, "disease_id"),
            [disease_column],
            "inner",
        )
        matched = lookup(
            matched,
            find_matching_ids(context_column, "context_id"),
            [context_column],
            "inner",
        )
        return lookup(matched, self._table, SCOPE_KEY, "left_semi")
