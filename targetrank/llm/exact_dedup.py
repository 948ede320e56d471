"""Exact deduplication using deterministic naming (Karp, Miller and Rosenberg, 1972) in pure Spark SQL.

Texts are split into blocks, which are sorted to give identical blocks the same integer id. Adjacent ids
are then paired and each distinct pair gets a new id, until one id remains per document. Ids are assigned
by comparing content, so unlike hashes they cannot collide. Hashes are used only for partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from targetrank.llm.corpus import stage_to_storage, prepare_binary_texts
from targetrank.operators.joins import lookup, union_by_name
from targetrank.runtime import get_parallelism

BLOCK_BYTES = 2048
MAX_LEVELS = 32
FREQUENT_BLOCKS_PER_TASK = 4
COPIES_PER_BUCKET = 32


def group_exact_duplicates(
    documents: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Group ``(doc_id, text)`` by identical text and mark the largest ``doc_id`` in each group as kept.

    Returns ``doc_id``, ``keep_id``, ``group_size`` and ``kept`` for every document. Null and empty
    texts form one group. Rows with a null id are dropped, and repeated ids are deduplicated.
    """
    content_ids = stage_to_storage(assign_content_ids(documents, block_bytes))
    groups = content_ids.groupBy("identity").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    return lookup(content_ids, groups, ["identity"], "inner").selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept"
    )


def assign_content_ids(
    documents: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``doc_id`` and an integer ``identity`` that documents share if and only if their texts are equal."""
    blocks = (
        prepare_binary_texts(documents)
        .withColumn(
            "width", F.expr(f"(greatest(length(text), 1) - 1) div {block_bytes} + 1")
        )
        .withColumn("place", F.expr("explode(sequence(0L, width - 1))"))
        .withColumn(
            "block", F.expr(f"substr(text, place * {block_bytes} + 1, {block_bytes})")
        )
        .drop("text")
    )
    levels = [_assign_block_ids(blocks)]
    max_width = levels[0].agg(F.max("width")).first()[0] or 1
    for _ in range((max_width - 1).bit_length()):
        levels.append(_assign_pair_ids(levels[-1].filter("width > 1")))
    return union_by_name(
        level_ids.filter("width = 1").selectExpr(
            "doc_id", f"name * {MAX_LEVELS} + {level} AS identity"
        )
        for level, level_ids in enumerate(levels)
    )


def _assign_block_ids(blocks: DataFrame) -> DataFrame:
    """Number blocks in sorted order and use the first ``serial`` among identical blocks as their id (``name``).

    The texts are shuffled once. To limit skew, the most frequent blocks are salted across several buckets
    and their ids are merged afterwards. Any other block accounts for at most a quarter of one task's share.
    """
    n_tasks = get_parallelism(blocks.sparkSession)
    hashed_blocks = blocks.withColumn("route", F.xxhash64("block"))
    hot_keys = (
        hashed_blocks.groupBy("route")
        .count()
        .filter(F.col("count") > COPIES_PER_BUCKET)
        .orderBy(F.desc("count"), "route")
        .limit(FREQUENT_BLOCKS_PER_TASK * n_tasks)
        .selectExpr(
            "route", f"least(count div {COPIES_PER_BUCKET} + 1, {4 * n_tasks}) AS runs"
        )
    )
    block_window = Window.partitionBy("route", "run", "block").orderBy(
        "doc_id", "place"
    )
    block_ids = stage_to_storage(
        hashed_blocks.join(F.broadcast(hot_keys), "route", "left")
        .withColumn("run", F.expr("pmod(xxhash64(doc_id, place), runs)"))
        .repartition("route", "run")
        .sortWithinPartitions("route", "run", "block", "doc_id", "place")
        .withColumn("serial", F.monotonically_increasing_id())
        .withColumn(
            "name",
            F.first("serial").over(
                block_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .withColumn(
            "block", F.expr("if(run IS NOT NULL AND serial = name, block, NULL)")
        )
        .drop("route", "runs", "run")
    )
    id_mapping = block_ids.filter("block IS NOT NULL").select("name", "block")
    id_mapping = lookup(
        id_mapping,
        id_mapping.groupBy("block").agg(F.min("name").alias("merged")),
        ["block"],
        "inner",
    )
    return stage_to_storage(
        lookup(block_ids.drop("block"), id_mapping.drop("block"), ["name"]).selectExpr(
            "doc_id", "place", "width", "serial", "coalesce(merged, name) AS name"
        )
    )


def _assign_pair_ids(level_ids: DataFrame) -> DataFrame:
    """Build the next level by pairing adjacent ids, using the first ``serial`` among identical pairs as their id."""
    pairs = level_ids.groupBy("doc_id", F.expr("place div 2 AS pair")).agg(
        F.expr("min_by(name, place) AS left"),
        F.expr("max(if(place % 2 = 1, name, -1)) AS right"),
        F.expr("min_by(serial, place) AS serial"),
        F.expr("(max(width) + 1) div 2 AS width"),
    )
    pair_ids = pairs.groupBy("left", "right").agg(F.min("serial").alias("name"))
    pairs_with_ids = lookup(pairs, pair_ids, ["left", "right"], "inner")
    return stage_to_storage(
        pairs_with_ids.selectExpr("doc_id", "pair AS place", "width", "serial", "name")
    )
