"""Pack examples into training sequences under multiple capacity constraints.

Each piece of an example is a demand vector (tokens, one segment, loss tokens), and each sequence is a bin
with a capacity per dimension. The dot-product heuristic (Panigrahy, Talwar, Uyeda and Wieder, "Heuristics
for Vector Bin Packing", 2011) fills one sequence at a time. Among the pieces that fit, it always picks
the one with the largest weighted dot product with the remaining capacity.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from targetrank.errors import InvalidInput
from targetrank.llm.batches import iter_text_chunks
from targetrank.llm.corpus import (
    broadcast_with_code,
    deduplicate_by_key,
    stage_to_storage,
)
from targetrank.llm.tokenizing import ID_TYPE, Encoder

# Tokenization does one lookup per distinct word in a chunk, so it uses larger chunks than other steps.
CHUNK_BYTES = 4 << 20
# A pool's last sequence is half empty on average, so require this many sequences per pool to limit waste.
MIN_POOL_SEQUENCES = 64


class SequenceLimits(NamedTuple):
    """Capacity limits for one sequence. With the defaults, only the token limit is binding."""

    tokens: int = 1024
    segments: int = 1024
    loss_tokens: int = 1024


def tokenize_and_split_examples(
    examples: DataFrame,
    tokenizer_file: str,
    limits: SequenceLimits = SequenceLimits(),
    end_id: int = 0,
    prompt_column: str | None = None,
    escape_special: bool = False,
) -> DataFrame:
    """Tokenize ``(doc_id, text)`` and split only the examples that do not fit in one sequence.

    An example consists of an optional prompt, its text and ``end_id``, so a null or empty text yields one
    token. All tokens except the prompt contribute to the loss. Returns one row per piece with ``doc_id``,
    ``start``, ``length``, ``loss_tokens`` (always the trailing tokens), ``doc_tokens`` and ``ids`` as
    little-endian 32-bit integers. Special token strings in a text are encoded as the tokenizer's special
    tokens unless ``escape_special`` is set, which treats them as plain text. Rows with a null id are
    dropped, and repeated ids are deduplicated.
    """
    if min(limits) < 1:
        raise InvalidInput(f"every limit must be positive: {limits}")
    encoder = broadcast_with_code(
        examples.sparkSession,
        Encoder(Path(tokenizer_file).read_text("utf-8"), escape_special),
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, CHUNK_BYTES):
            encoded = {
                name: encoder.value.encode(chunk[name]) for name in ("prompt", "text")
            }
            yield pa.record_batch({"doc_id": chunk["doc_id"], **encoded})

    text_cols = {
        "prompt": F.col(prompt_column) if prompt_column else F.lit(""),
        "text": F.col("text"),
    }
    cleaned_cols = [
        F.make_valid_utf8(F.coalesce(col, F.lit(""))).alias(name)
        for name, col in text_cols.items()
    ]
    end_token = F.lit(np.array([end_id], ID_TYPE).tobytes())
    return (
        deduplicate_by_key(examples.select(F.col("doc_id").cast("long"), *cleaned_cols))
        .mapInArrow(tokenize, "doc_id bigint, prompt binary, text binary")
        .select(
            "doc_id",
            F.expr("length(prompt) div 4 AS prompt_tokens"),
            F.expr("(length(prompt) + length(text)) div 4 + 1 AS doc_tokens"),
            F.expr(
                f"if(length(text) div 4 < {limits.loss_tokens}, {limits.tokens},"
                f" {min(limits.tokens, limits.loss_tokens)}) AS step"
            ),
            F.concat("prompt", "text", end_token).alias("ids"),
        )
        .withColumn("start", F.expr("explode(sequence(0L, doc_tokens - 1, step))"))
        .withColumn("length", F.expr("least(step, doc_tokens - start)"))
        .selectExpr(
            "doc_id",
            "start",
            "length",
            "greatest(0, least(length, start + length - prompt_tokens)) AS loss_tokens",
            "doc_tokens",
            "substr(ids, 4 * start + 1, 4 * length) AS ids",
        )
    )


def assign_pieces_to_sequences(
    pieces: DataFrame, limits: SequenceLimits = SequenceLimits(), pool_size: int = 2048
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces ``(doc_id, start, length, loss_tokens)``.

    Pieces are hash-partitioned into pools of about ``pool_size``, or more if needed to fill ``MIN_POOL_SEQUENCES``.
    Pools are packed independently, so long documents and large sources do not cause task skew. Ties are broken
    by the smallest ``doc_id`` and ``start``. Other columns pass through. A piece over the limits raises an error.
    """
    pieces = stage_to_storage(pieces.drop("sequence_id", "offset"))
    n_pieces, n_tokens = pieces.selectExpr(
        "count(*)", "coalesce(sum(length), 0)"
    ).first()
    n_pools = (
        min(n_pieces // pool_size, n_tokens // (MIN_POOL_SEQUENCES * limits.tokens))
        or 1
    )

    def pack_pool(key: tuple[pa.Scalar, ...], pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        demand = np.array(
            [pool["length"], np.ones(len(pool)), pool["loss_tokens"]], np.float64
        )
        sequence_ids, offsets = bin_pack_sequences(demand, np.array(limits, np.float64))
        with_sequence_ids = pool.append_column(
            "sequence_id", pa.array(sequence_ids * n_pools + key[0].as_py())
        )
        return with_sequence_ids.append_column("offset", pa.array(offsets))

    schema = (
        StructType([*pieces.schema]).add("sequence_id", "long").add("offset", "long")
    )
    pool_id = F.pmod(F.xxhash64("doc_id", "start"), F.lit(n_pools))
    return pieces.groupBy(pool_id).applyInArrow(pack_pool, schema)


def bin_pack_sequences(
    demand: np.ndarray, capacity: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sequence id and token offset for each column of ``demand``, whose first row holds token counts."""
    if (demand > capacity[:, None]).any():
        raise InvalidInput("a piece is larger than a sequence")
    # Weight each dimension by the number of sequences it would require on its own.
    weights = demand.sum(axis=1) / capacity**3
    # Group pieces with identical demand so that the per-piece cost does not grow in pools of many short pieces.
    unique_demands, group_ids, pending_counts = np.unique(
        demand, axis=1, return_inverse=True, return_counts=True
    )
    unique_demands = np.ascontiguousarray(unique_demands)
    queue = np.argsort(group_ids, kind="stable")
    queue_ends = np.cumsum(pending_counts)
    sequence_ids, offsets = np.zeros((2, len(queue)), np.int64)
    sequence_id, free_capacity = 0, capacity
    for _ in queue:
        fits = (pending_counts > 0) & (unique_demands <= free_capacity[:, None]).all(
            axis=0
        )
        if not fits.any():
            sequence_id = sequence_id + 1
            free_capacity = capacity
            fits = pending_counts > 0
        scores = np.where(fits, (weights * free_capacity) @ unique_demands, -1)
        best_groups = np.flatnonzero(scores == scores.max())
        best_piece = queue[queue_ends[best_groups] - pending_counts[best_groups]].min()
        sequence_ids[best_piece], offsets[best_piece] = (
            sequence_id,
            capacity[0] - free_capacity[0],
        )
        pending_counts[group_ids[best_piece]] -= 1
        free_capacity = free_capacity - demand[:, best_piece]
    return sequence_ids, offsets


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Return the unpadded ``ids`` for each ``sequence_id``, with ``segments`` for building attention and loss masks."""
    segment = F.struct("offset", "length", "loss_tokens", "doc_id", "start", "ids")
    return (
        assigned_pieces.groupBy("sequence_id")
        .agg(F.sort_array(F.collect_list(segment)).alias("segments"))
        .select(
            "sequence_id",
            F.aggregate(
                "segments.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.transform("segments", lambda piece: piece.dropFields("ids")).alias(
                "segments"
            ),
        )
    )
