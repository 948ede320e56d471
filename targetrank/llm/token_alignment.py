"""Align two tokenizations of the same texts for cross-tokenizer distillation.

Tokens of A and B are linked where their byte ranges overlap, and a group is a connected component of these links:
the smallest span that starts and ends on a token boundary in both. Groups are labelled by pointer jumping (Wyllie,
"The Complexity of Parallel Computations", 1979). Every token points to the rightmost token that it
overlaps, and the pointers of all tokens in a batch are doubled together until they converge on their group's last
A token, which takes a logarithmic number of array operations even for very long groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from targetrank.llm.batches import (
    to_list_array,
    to_struct_array,
    bounds_to_row_indices,
    pack_binary,
    iter_text_chunks,
    unpack_binary,
)
from targetrank.llm.corpus import (
    broadcast_with_code,
    stage_to_storage,
    prepare_valid_utf8_texts,
)
from targetrank.llm.tokenizing import (
    ID_TYPE,
    MAX_CACHED_WORDS,
    Encoder,
    PieceEncoder,
    add_leading_space,
)
from targetrank.operators.joins import broadcast_if_small

PAIR_KEY = ["a_id", "b_id"]
# About 100 MB as a hash table.
MAX_BROADCAST_PAIRS = 2_000_000

_ALIGNMENT_SCHEMA = """doc_id bigint, a_ids array<int>, b_ids array<int>, a_groups array<int>, b_groups array<int>,
    n_groups bigint, groups string, links array<struct<a_id: int, b_id: int, occurrences: int>>"""
# Separator after an id in ``groups``: within a side, after A's last token, after B's last token, and at end of text.
_SEPARATORS = (",", "|", ";", "")


def align_tokens(
    documents: DataFrame, byte_level_file: str, sentencepiece_file: str
) -> DataFrame:
    """Align each ``(doc_id, text)`` between a byte-level ``tokenizers`` file (A) and a SentencePiece model (B).

    B prepends a space to the text, so one is added for A too. Special token strings are treated as plain text.
    Returns per ``doc_id``:

    * ``a_ids`` and ``b_ids``, and each token's zero-based group index in ``a_groups`` and ``b_groups``;
    * ``n_groups``, and ``groups`` as a string such as ``a1,a2|b1;a3|b2,b3``, with the ids in decimal;
    * ``links`` as distinct, sorted ``(a_id, b_id)`` pairs with their number of ``occurrences``.

    A text that is null, empty, or does not round-trip exactly through both tokenizers has no tokens. Rows with
    a null id are dropped, rows are deduplicated by id, and other columns are ignored.
    """
    cache_size = MAX_CACHED_WORDS // 2
    a = Encoder(
        Path(byte_level_file).read_text("utf-8"),
        escape_special=True,
        max_words=cache_size,
    )
    b = PieceEncoder(Path(sentencepiece_file).read_bytes(), max_words=cache_size)
    encoders = broadcast_with_code(documents.sparkSession, (a, b))

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = range(max(len(encoder.spellings) for encoder in encoders.value))
        id_strings = pa.array(
            [f"{token_id}{separator}" for token_id in ids for separator in _SEPARATORS]
        )
        for chunk in iter_text_chunks(batches):
            aligned = _build_alignment_columns(
                *_tokenize_both(chunk["text"], *encoders.value), id_strings
            )
            yield pa.record_batch({"doc_id": chunk["doc_id"], **aligned})

    return prepare_valid_utf8_texts(documents).mapInArrow(
        align_batches, _ALIGNMENT_SCHEMA
    )


def count_links(aligned: DataFrame) -> DataFrame:
    """Build the vocabulary mapping by counting the documents in which each ``(a_id, b_id)`` pair is linked.

    ``is_best`` marks the pairs with the highest ``n_documents`` for their ``a_id``, including ties. Counts are
    partially aggregated before the shuffle, and each ``a_id`` partition is bounded by B's vocabulary size.
    """
    counts = (
        aligned.select(F.inline("links"))
        .groupBy(PAIR_KEY)
        .agg(F.count("*").alias("n_documents"))
    )
    return stage_to_storage(
        counts.selectExpr(
            "*", "n_documents = max(n_documents) OVER (PARTITION BY a_id) AS is_best"
        )
    )


def score_link_agreement(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Score each document's links against :func:`count_links` output from this corpus or another.

    Returns per ``doc_id`` its ``n_links``, how many of them are best pairs (``n_best``), and the sum of their
    pair counts (``count_sum``). Pairs missing from ``counts`` count as 0; without links all three are 0.
    """
    metric_exprs = {
        "n_links": "1",
        "n_best": "int(is_best)",
        "count_sum": "n_documents",
    }
    return (
        aligned.select("doc_id", F.inline_outer("links"))
        .join(broadcast_if_small(counts, MAX_BROADCAST_PAIRS), PAIR_KEY, "left")
        .groupBy("doc_id")
        .agg(
            *(
                F.expr(f"coalesce(sum(occurrences * {expr}), 0) AS {name}")
                for name, expr in metric_exprs.items()
            )
        )
    )


def label_groups(
    a_ends: np.ndarray, b_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute group labels and partner indices from token end offsets, listing A's tokens before B's.

    A token's partner is the token on the other side that contains its last byte. Two tokens with the same end
    offset are each other's partners, so the A token points to itself instead and terminates the group.
    """
    a_indices = np.arange(len(a_ends))
    partner_in_b = np.searchsorted(b_ends, a_ends)
    partner_in_a = np.searchsorted(a_ends, b_ends)
    is_group_end = b_ends[partner_in_b] == a_ends
    successor = np.append(
        np.where(is_group_end, a_indices, len(a_indices) + partner_in_b), partner_in_a
    )
    while not np.array_equal(doubled := successor[successor], successor):
        successor = doubled
    return (np.cumsum(is_group_end) - 1)[successor], np.append(
        partner_in_b, partner_in_a
    )


class _TokenBatch(NamedTuple):
    """One tokenizer's output for a batch. The tokens of text i are ``ids[bounds[i]:bounds[i + 1]]``."""

    ids: np.ndarray
    bounds: np.ndarray
    ends: np.ndarray
    vocabulary: int


def _tokenize_both(texts: pa.Array, a: Encoder, b: PieceEncoder) -> list[_TokenBatch]:
    """Tokenize with both encoders, treating texts that fail to round-trip through either one as empty."""
    prefixed_texts = add_leading_space(texts)
    token_batches = []
    is_exact = np.ones(len(texts), bool)
    for encoder, inputs in (a, prefixed_texts), (b, texts):
        ids, bounds = unpack_binary(encoder.encode(inputs), ID_TYPE)
        decoded, offsets = unpack_binary(encoder.spellings.take(ids), np.uint8)
        is_exact &= np.asarray(
            pc.equal(
                pack_binary(decoded, offsets[bounds]), prefixed_texts.cast(pa.binary())
            )
        )
        token_batches.append(
            _TokenBatch(
                ids.astype(np.int32), bounds, offsets[1:], len(encoder.spellings)
            )
        )
    return (
        token_batches
        if is_exact.all()
        else _tokenize_both(pc.if_else(is_exact, texts, ""), a, b)
    )


def _build_alignment_columns(
    a: _TokenBatch, b: _TokenBatch, id_strings: pa.Array
) -> dict[str, pa.Array | np.ndarray]:
    (a_groups, b_groups), (partner_in_b, partner_in_a) = (
        np.split(combined, [len(a.ids)]) for combined in label_groups(a.ends, b.ends)
    )
    group_bounds = np.searchsorted(
        np.flatnonzero(_is_last_in_group(a_groups)), a.bounds
    )

    def renumber_per_text(groups: np.ndarray, tokens: _TokenBatch) -> pa.Array:
        return to_list_array(
            (groups - group_bounds[:-1].repeat(np.diff(tokens.bounds))).astype(
                np.int32
            ),
            tokens.bounds,
        )

    # An overlap ends where one of its two tokens ends, so every link is a (token, partner) pair.
    base_keys = (bounds_to_row_indices(a.bounds) * a.vocabulary + a.ids) * b.vocabulary
    b_interior = np.flatnonzero(~_is_last_in_group(b_groups))
    keys, occurrences = np.unique(
        np.append(
            base_keys + b.ids[partner_in_b],
            base_keys[partner_in_a[b_interior]] + b.ids[b_interior],
        ),
        return_counts=True,
    )
    text_indices, a_ids, b_ids = np.array(
        np.unravel_index(keys, (len(a.bounds), a.vocabulary, b.vocabulary)), np.int32
    )
    links = to_struct_array(
        a_id=a_ids, b_id=b_ids, occurrences=occurrences.astype(np.int32)
    )
    return {
        "a_ids": to_list_array(a.ids, a.bounds),
        "b_ids": to_list_array(b.ids, b.bounds),
        "a_groups": renumber_per_text(a_groups, a),
        "b_groups": renumber_per_text(b_groups, b),
        "n_groups": np.diff(group_bounds),
        "groups": _format_groups(a, b, a_groups, b_groups, id_strings),
        "links": to_list_array(
            links, np.searchsorted(text_indices, np.arange(len(a.bounds)))
        ),
    }


def _format_groups(
    a: _TokenBatch,
    b: _TokenBatch,
    a_groups: np.ndarray,
    b_groups: np.ndarray,
    id_strings: pa.Array,
) -> pa.Array:
    """Serialize each text's groups. A token's position is its index plus the count of preceding other-side tokens."""
    a_is_last = _is_last_in_group(a_groups)
    b_is_last = _is_last_in_group(b_groups)
    b_separator_indices = 2 * b_is_last
    b_separator_indices[b.bounds[b.bounds > 0] - 1] = 3
    string_indices = np.empty(len(a.ids) + len(b.ids), np.int64)
    n_a_before = np.flatnonzero(a_is_last) + 1
    n_b_before = np.append(0, np.flatnonzero(b_is_last) + 1)
    string_indices[np.arange(len(a.ids)) + n_b_before[a_groups]] = (
        len(_SEPARATORS) * a.ids + a_is_last
    )
    string_indices[np.arange(len(b.ids)) + n_a_before[b_groups]] = (
        len(_SEPARATORS) * b.ids + b_separator_indices
    )
    serialized, offsets = unpack_binary(id_strings.take(string_indices), np.uint8)
    return pack_binary(serialized, offsets[a.bounds + b.bounds]).view(pa.string())


def _is_last_in_group(groups: np.ndarray) -> np.ndarray:
    return np.diff(groups, append=-1) != 0
