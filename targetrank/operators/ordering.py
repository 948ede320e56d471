"""Skew-safe deduplication, top-k selection and row numbering per group."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from targetrank.functions.formulas import to_aliased_columns
from targetrank.operators.joins import lookup
from targetrank.runtime import materialize, materialize_as_parquet

SortOrder = Sequence[Column | str]

# Groups with more rows than this are never processed as a single window partition.
MAX_WINDOW_ROWS = 40_000

SLICE_COLUMN = "_slice"
GROUP_SIZE_COLUMN = "_group_size"


def top_k_per_key(
    rows: DataFrame, key: SortOrder, order: SortOrder, k: int
) -> DataFrame:
    """Return the first ``k`` rows for each key, with a 1-based ``position`` column.

    Spark also applies a constant row-number limit before the shuffle, so each task shuffles at
    most ``k`` rows for a hot key.
    """
    position = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return rows.withColumn("position", position).filter(f"position <= {int(k)}")


def first_per_key(rows: DataFrame, key: SortOrder, order: SortOrder) -> DataFrame:
    """Deduplicate by ``key``, keeping the first row in ``order``."""
    position = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return (
        rows.withColumn("_position", position).filter("_position = 1").drop("_position")
    )


def has_large_group(stored: DataFrame, group_columns: Sequence[str]) -> bool:
    """Return whether a checkpoint has multiple partitions and a group exceeding ``MAX_WINDOW_ROWS``."""
    large_groups = (
        stored.groupBy(*group_columns).count().filter(F.col("count") > MAX_WINDOW_ROWS)
    )
    return stored.rdd.getNumPartitions() > 1 and not large_groups.isEmpty()


def add_row_numbers(
    rows: DataFrame,
    group_columns: Sequence[str],
    order: SortOrder,
    output_column: str = "position",
) -> DataFrame:
    """Add 1-based row numbers per group, like ``row_number`` but scaling to groups of any size."""
    return add_sliced_row_numbers(rows, group_columns, order, output_column).drop(
        SLICE_COLUMN, GROUP_SIZE_COLUMN
    )


def add_sliced_row_numbers(
    rows: DataFrame,
    group_columns: Sequence[str],
    order: SortOrder,
    output_column: str = "position",
) -> DataFrame:
    """Like :func:`add_row_numbers`, but keep ``GROUP_SIZE_COLUMN`` and, if sliced, ``SLICE_COLUMN``.

    If a count shows that all groups are small, a window function numbers them. Otherwise the rows
    are range-partitioned into sorted slices of similar size, so a large group spans many tasks.
    Only one count per group and slice then goes through a window, to compute the slice offsets.
    Checkpointing keeps the sampled partition boundaries stable across retries.
    """
    if group_columns:
        rows = materialize(rows)
        if not has_large_group(rows, group_columns):
            window = Window.partitionBy(*group_columns).orderBy(*order)
            return rows.select(
                "*",
                F.count("*").over(_unbounded_frame(window)).alias(GROUP_SIZE_COLUMN),
                F.row_number().over(window).cast("bigint").alias(output_column),
            )
    sliced = materialize(
        rows.orderBy(*group_columns, *order).selectExpr(
            "*",
            f"spark_partition_id() AS {SLICE_COLUMN}",
            "monotonically_increasing_id() AS _serial",
        )
    )
    counts = sliced.groupBy(*group_columns, SLICE_COLUMN).agg(
        F.expr("count(*) AS _size"), F.expr("max(_serial) AS _last")
    )
    with_offsets = (
        _add_group_offsets(sliced, counts, group_columns)
        if group_columns
        else _add_global_offsets(sliced, counts)
    )
    return with_offsets.withColumn(output_column, F.expr("_serial + _shift")).drop(
        "_serial", "_shift"
    )


def add_dense_ranks(
    stored: DataFrame,
    group_columns: Sequence[str],
    score_exprs: Mapping[str, str],
    rows: DataFrame | None = None,
) -> DataFrame:
    """Add a descending dense rank per group for each named score expression.

    Ranks are added to ``stored``, or to ``rows`` if given (the same rows with extra columns).
    If any group is large, the distinct scores are ranked across many tasks and joined back.
    """
    rows = stored if rows is None else rows
    if has_large_group(stored, group_columns):
        scores = stored.select(
            *group_columns, *to_aliased_columns(score_exprs)
        ).unpivot(list(group_columns), None, "model", "score")
        ranks = materialize_as_parquet(
            add_row_numbers(
                scores.distinct(), [*group_columns, "model"], [F.desc("score")], "rank"
            )
        )
        for name, score_expr in score_exprs.items():
            model_ranks = ranks.filter(F.col("model") == name).selectExpr(
                *group_columns, "score", f"rank AS {name}"
            )
            rows = lookup(
                rows.withColumn("score", F.expr(score_expr)),
                model_ranks,
                [*group_columns, "score"],
            ).drop("score")
    else:
        for name, score_expr in score_exprs.items():
            window = Window.partitionBy(*group_columns).orderBy(
                F.expr(score_expr).desc()
            )
            rows = rows.withColumn(name, F.dense_rank().over(window).cast("bigint"))
    return rows


def add_reverse_cumulative_min(
    numbered: DataFrame, group_columns: Sequence[str], value: Column, output_column: str
) -> DataFrame:
    """Add the group's minimum ``value`` at or after each ``position`` of an :func:`add_sliced_row_numbers` result."""

    def reverse_cumulative_min(*partition_columns: str) -> Column:
        return F.min(value).over(
            _cumulative_frame(
                Window.partitionBy(*partition_columns).orderBy(F.desc("position"))
            )
        )

    if SLICE_COLUMN not in numbered.columns:
        return numbered.withColumn(
            output_column, reverse_cumulative_min(*group_columns)
        )
    later_slices_window = (
        Window.partitionBy(*group_columns)
        .orderBy(F.desc(SLICE_COLUMN))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    later_slice_mins = materialize_as_parquet(
        numbered.groupBy(*group_columns, SLICE_COLUMN)
        .agg(F.min(value).alias("_least"))
        .withColumn("_least", F.min("_least").over(later_slices_window))
    )
    return (
        lookup(
            numbered, later_slice_mins, [*group_columns, SLICE_COLUMN], match_nulls=True
        )
        .withColumn(
            output_column,
            F.least(reverse_cumulative_min(*group_columns, SLICE_COLUMN), "_least"),
        )
        .drop("_least")
    )


def _add_group_offsets(
    sliced: DataFrame, counts: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    slice_window = Window.partitionBy(*group_columns).orderBy(SLICE_COLUMN)
    offsets = counts.select(
        *group_columns,
        SLICE_COLUMN,
        (F.sum("_size").over(_cumulative_frame(slice_window)) - F.col("_last")).alias(
            "_shift"
        ),
        F.sum("_size").over(_unbounded_frame(slice_window)).alias(GROUP_SIZE_COLUMN),
    )
    return lookup(
        sliced,
        materialize_as_parquet(offsets),
        [*group_columns, SLICE_COLUMN],
        match_nulls=True,
    )


def _add_global_offsets(sliced: DataFrame, counts: DataFrame) -> DataFrame:
    """Add slice offsets to ungrouped rows. With one count per partition, they fit in an array literal."""
    offsets = [0] * max(sliced.rdd.getNumPartitions(), 1)
    total = 0
    for partition_id, row_count, last_serial in sorted(counts.collect()):
        total += row_count
        offsets[partition_id] = total - last_serial
    offsets_sql = ", ".join(f"{offset}L" for offset in offsets)
    return sliced.selectExpr(
        "*",
        f"array({offsets_sql})[{SLICE_COLUMN}] AS _shift",
        f"{total}L AS {GROUP_SIZE_COLUMN}",
    )


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
