"""Join helpers that handle skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from targetrank.runtime import materialize, get_parallelism, materialize_as_parquet

TILE_SIDE = 1000
MAX_BROADCAST_ROWS = 500_000
MAX_PUSHED_KEYS = 1000
QGRAM_LENGTHS = (0, 1, 2, 4, 8, 16)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def broadcast_if_small(table: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Count a narrow table and add a broadcast hint if it is small enough; a larger one is shuffled."""
    return (
        F.broadcast(table)
        if table.count() <= (max_rows or MAX_BROADCAST_ROWS)
        else table
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``rows``, which may have skewed keys, to a lookup ``table`` with few rows per key.

    Adaptive query execution (AQE) broadcasts ``table`` if it is small and otherwise splits the skewed
    partitions of ``rows``. It can only split a join whose sides both come directly from a shuffle, which
    is not the case when ``table`` was just aggregated by the same key. Null-safe equality partitions by
    derived keys, which forces a separate shuffle on each side.
    """
    if not match_nulls:
        table = table.dropna(subset=list(on))
    key_aliases = {name: f"_their_{name}" for name in on}
    condition = F.expr(
        " AND ".join(
            f"`{left_key}` <=> `{right_key}`"
            for left_key, right_key in key_aliases.items()
        )
    )
    return rows.join(table.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def build_isin_filter(keys_df: DataFrame, key: str, max_keys: int) -> Column | None:
    """Build an ``isin`` predicate on ``key`` from ``keys_df``, or return None if it exceeds ``max_keys`` rows."""
    keys = keys_df.select(key).take(max_keys + 1)
    return (
        None if len(keys) > max_keys else F.col(key).isin([value for (value,) in keys])
    )


def filter_by_keys(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose ``key`` is in ``keys_df``. Small key sets use a filter to allow predicate pushdown."""
    predicate = build_isin_filter(keys_df, key, MAX_PUSHED_KEYS)
    return (
        lookup(rows, keys_df.select(key), [key], "left_semi")
        if predicate is None
        else rows.filter(predicate)
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Perform a many-to-many inner or left join, salting the keys that produce many rows.

    A key can have a small input and a huge output, which AQE does not detect as skew. Rows are
    therefore counted per key first, and the output of each skewed key is split into tiles of
    about ``tile_side`` by ``tile_side`` rows that are distributed across tasks.
    """
    if not match_nulls:
        right = right.dropna(subset=list(on))
    key = F.struct(*on).alias("_key")
    skewed_keys = (
        left.select(key, F.lit(True).alias("is_left"))
        .union(right.select(key, F.lit(False)))
        .groupBy("_key")
        .agg(
            F.expr(f"count_if(is_left) / {tile_side} AS height"),
            F.expr(f"count_if(NOT is_left) / {tile_side} AS width"),
        )
        .filter("height * width > 1")
        .selectExpr("_key", "ceil(height) AS _rows", "ceil(width) AS _columns")
    )
    if skewed_keys.isEmpty():
        return lookup(left, right, on, how, match_nulls=True)
    skewed_keys = materialize_as_parquet(skewed_keys)

    def assign_tiles(
        side: DataFrame, salt_column: str, replica_column: str
    ) -> DataFrame:
        # Salting by row id also spreads duplicate rows; the checkpoint keeps the ids stable across retries.
        with_ids = materialize(
            side.select("*", key, F.monotonically_increasing_id().alias("_id"))
        )
        return (
            with_ids.join(skewed_keys, "_key", "left")
            .withColumn(
                salt_column, F.expr(f"pmod(xxhash64(_id), coalesce({salt_column}s, 1))")
            )
            .withColumn(
                replica_column,
                F.expr(f"explode(sequence(0, coalesce({replica_column}s, 1) - 1))"),
            )
            .drop("_id", "_columns")
            .repartition(get_parallelism(side.sparkSession), "_key", "_row", "_column")
        )

    tiled_right = (
        assign_tiles(right, "_column", "_row")
        .drop(*on)
        .withColumnRenamed("_rows", "_partner")
    )
    return (
        assign_tiles(left, "_row", "_column")
        .join(tiled_right, ["_key", "_row", "_column"], how)
        # A tiled key always has matches, so a tile with no right-side rows must not emit unmatched rows.
        .filter("_rows IS NULL OR _partner IS NOT NULL")
        .drop("_key", "_row", "_column", "_rows", "_partner")
    )


def substring_join(
    rows: DataFrame, text_column: str, patterns: DataFrame, pattern_column: str
) -> DataFrame:
    """Join ``rows`` to ``patterns`` where ``pattern_column`` is a literal substring of ``text_column``.

    Patterns are indexed by q-grams (Ukkonen, 1992), where q is the largest value in ``QGRAM_LENGTHS`` that fits the
    pattern. A text that contains a pattern contains all its q-grams, so each pattern is indexed only by the q-gram
    that is rarest among the texts, and only texts with that q-gram are checked. Texts are therefore tokenised at a
    few fixed lengths, regardless of how many distinct lengths the patterns have.
    """
    qgram_lengths = F.expr(f"array({', '.join(map(str, QGRAM_LENGTHS))})")

    def explode_qgrams(table: DataFrame, column: str, length: Column) -> DataFrame:
        starts = f"sequence(1, length(`{column}`) - _q + 1)"
        qgrams = F.expr(
            f"array_distinct(transform({starts}, start -> substr(`{column}`, start, _q)))"
        )
        eligible_rows = table.withColumn("_q", length).filter(
            F.length(column) >= F.col("_q")
        )
        return eligible_rows.withColumn("_gram", F.explode(qgrams))

    pattern_q = F.array_max(
        F.filter(qgram_lengths, lambda q: q <= F.length(pattern_column))
    )
    pattern_qgrams = explode_qgrams(
        patterns.select(pattern_column).distinct(), pattern_column, pattern_q
    )
    used_lengths = patterns.agg(F.collect_set(pattern_q)).first()[0]
    text_qgrams = explode_qgrams(
        rows,
        text_column,
        F.explode(F.filter(qgram_lengths, lambda q: q.isin(used_lengths))),
    )
    rarest_qgram = F.min(F.struct("count", "_gram"))["_gram"].alias("_gram")
    index = (
        lookup(pattern_qgrams, text_qgrams.groupBy("_gram").count(), ["_gram"], "inner")
        .groupBy(pattern_column)
        .agg(rarest_qgram)
    )
    candidates = lookup(
        text_qgrams, patterns.join(index, pattern_column), ["_gram"], "inner"
    )
    return candidates.filter(F.contains(text_column, pattern_column)).drop(
        "_q", "_gram"
    )
