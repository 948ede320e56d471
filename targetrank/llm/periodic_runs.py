"""Detect and collapse periodic runs: spans of text that consecutively repeat the same word sequence.

By the runs theorem (Bannai et al., "The 'Runs' Theorem", 2017), every run has a period that is the longest
Lyndon word at its position, under either a given word ordering or its reverse. The first phase of Baier's
algorithm ("Linear-time Suffix Sorting: A New Approach for Suffix Array Construction", 2016) finds those Lyndon
words without sorting the suffixes. Each is then extended in both directions using longest common extensions.

Documents are processed independently, so no shuffle is needed. Words are compared by exact IDs rather than
hashes, and a document of n words takes O(n log n) time and memory regardless of its periods.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from targetrank.errors import InvalidInput
from targetrank.llm.batches import (
    WordBatch,
    to_list_array,
    to_struct_array,
    sizes_to_bounds,
    split_words,
    bounds_to_row_indices,
    iter_text_chunks,
)
from targetrank.llm.corpus import prepare_binary_texts

_RESULT_SCHEMA = """doc_id bigint, n_words bigint, n_removed bigint,
    runs array<struct<start: bigint, length: bigint, period: bigint>>, text binary"""


def collapse_runs(
    documents: DataFrame, min_length: int = 6, min_exponent: int = 4
) -> DataFrame:
    """Find the periodic runs in each ``(doc_id, text)`` row and collapse each run to its first period.

    Words are split on ASCII whitespace. A run is a maximal periodic span of at least ``min_length`` words that
    contains its smallest period at least ``min_exponent`` times. Runs may overlap and nest. The ``runs`` column
    lists their ``start``, ``length`` and ``period`` in words, sorted by start and period. A word is removed if it
    lies within any run after that run's first period, and ``text`` is the remaining words joined by single
    spaces. The output also includes ``n_words`` and ``n_removed``.

    Null or empty text yields no runs and an empty string. Rows with a null ID are dropped, rows are
    deduplicated by ID, and other columns are ignored.
    """
    if min_exponent < 2:
        raise InvalidInput("a run holds its period at least twice")
    collapse_fn = partial(
        _collapse_batches, min_length=min_length, min_exponent=min_exponent
    )
    collapsed_df = prepare_binary_texts(documents).mapInArrow(
        collapse_fn, _RESULT_SCHEMA
    )
    return collapsed_df.withColumn("text", collapsed_df.text.cast("string"))


def lyndon_array(symbols: Sequence[int]) -> np.ndarray:
    """Compute the length of the longest Lyndon word at each position using Baier's grouping algorithm.

    A group contains the positions known to start with the same Lyndon word, initially a single symbol.
    The highest-ranked group's word cannot be extended, so it is finalized and appended to the unfinished words
    on its left. Those move to new groups just above their old ones, ranked by the number of copies appended.
    """
    positions_by_symbol = defaultdict(list)
    for position, symbol in enumerate(symbols):
        positions_by_symbol[symbol].append(position)
    groups = {
        symbol: _LyndonGroup(positions_by_symbol[symbol])
        for symbol in sorted(positions_by_symbol)
    }
    group_by_position = [groups[symbol] for symbol in symbols]
    stack = list(groups.values())
    prev_unfinished = list(range(-1, len(symbols)))
    ends = list(range(1, len(symbols) + 1))
    while stack:
        group = stack[-1]
        if group.n_done < len(group.above):
            stack.append(group.above[group.n_done])
            group.n_done += 1
            continue
        copy_counts = {}
        for position in stack.pop().members:
            if group_by_position[position] is group:
                parent = prev_unfinished[ends[position]] = prev_unfinished[position]
                if parent >= 0:
                    ends[parent] = ends[position]
                    copy_counts[parent] = copy_counts.get(parent, 0) + 1
        subgroups = {}
        for parent in sorted(copy_counts, key=copy_counts.get, reverse=True):
            source_group = group_by_position[parent]
            if (key := (source_group, copy_counts[parent])) not in subgroups:
                subgroups[key] = _LyndonGroup([])
                source_group.above.append(subgroups[key])
            group_by_position[parent] = subgroups[key]
            subgroups[key].members.append(parent)
    return np.array(ends, np.int64) - np.arange(len(symbols))


def find_maximal_runs(
    symbols: np.ndarray, min_length: int, min_exponent: int
) -> np.ndarray:
    """Return the maximal runs that meet both thresholds as sorted ``(start, period, length)`` rows."""
    roots = np.tile(np.arange(len(symbols)), 2)
    periods = np.concatenate(
        [lyndon_array((sign * symbols).tolist()) for sign in (1, -1)]
    )
    levels = _build_block_id_levels(symbols)
    left_lce, right_lce = (
        _longest_common_extension(levels, roots, roots + periods, backward)
        for backward in (True, False)
    )
    lengths = left_lce + periods + right_lce
    is_run = lengths >= np.maximum(min_length, min_exponent * periods)
    return np.unique(
        np.column_stack([roots - left_lce, periods, lengths])[is_run], axis=0
    )


class _LyndonGroup:
    """A group of positions in ascending order. ``above`` lists the groups split from it, highest rank first."""

    __slots__ = ("above", "members", "n_done")

    def __init__(self, members: list[int]):
        self.members = members
        self.above = []
        self.n_done = 0


def _collapse_batches(
    batches: Iterator[pa.RecordBatch], min_length: int, min_exponent: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        words = split_words(chunk["text"])
        starts, periods, lengths = _find_word_runs(words, min_length, min_exponent)
        start_counts, end_counts = (
            np.bincount(starts + offsets, minlength=len(words.starts) + 1)
            for offsets in (periods, lengths)
        )
        keep_mask = np.cumsum(start_counts - end_counts)[:-1] == 0
        output_bounds = sizes_to_bounds(keep_mask)[words.bounds]
        run_bounds = np.searchsorted(starts, words.bounds)
        runs = to_struct_array(
            start=starts - words.bounds[bounds_to_row_indices(run_bounds)],
            length=lengths,
            period=periods,
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": np.diff(words.bounds),
                "n_removed": np.diff(words.bounds - output_bounds),
                "runs": to_list_array(runs, run_bounds),
                "text": pc.binary_join(
                    to_list_array(words.values.filter(keep_mask), output_bounds), b" "
                ),
            }
        )


def _find_word_runs(
    words: WordBatch, min_length: int, min_exponent: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, period and length of every run in a batch, using disjoint symbol IDs per document.

    A word that occurs fewer than ``min_exponent`` times in its document cannot be part of a run, so it is
    replaced with a unique sentinel. Segments too short to contain a run are dropped with their leading sentinel.
    """
    symbols = _factorize(
        bounds_to_row_indices(words.bounds) << 32 | _factorize(words.values)
    )
    is_frequent = np.bincount(symbols)[symbols] >= min_exponent
    segment_ids = np.cumsum(~is_frequent)
    positions = np.flatnonzero(
        np.bincount(segment_ids, is_frequent)[segment_ids] >= min_length
    )
    sequence = np.where(is_frequent[positions], symbols[positions], ~positions)
    starts, periods, lengths = find_maximal_runs(sequence, min_length, min_exponent).T
    return positions[starts], periods, lengths


def _factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Encode values as zero-based integer IDs, one per distinct value."""
    return pc.dictionary_encode(values).indices.to_numpy()


def _build_block_id_levels(symbols: np.ndarray) -> list[np.ndarray]:
    """Assign IDs to blocks of 2^k symbols by prefix doubling, for k = 0, 1, ..., until all blocks are unique."""
    levels, width = [_factorize(symbols)], 1
    while len(block_ids := levels[-1]) > max(width, block_ids.max(initial=0) + 1):
        levels.append(
            _factorize(block_ids[:-width].astype(np.int64) << 32 | block_ids[width:])
        )
        width *= 2
    return levels


def _longest_common_extension(
    levels: list[np.ndarray],
    left_starts: np.ndarray,
    right_starts: np.ndarray,
    backward: bool,
) -> np.ndarray:
    """Count the consecutive matching symbols from each pair of positions. Assumes ``left_starts < right_starts``."""
    lengths = np.zeros_like(left_starts)
    for level, block_ids in reversed(list(enumerate(levels))):
        shift = -lengths - 2**level if backward else lengths
        left = left_starts + shift
        right = right_starts + shift
        is_match = block_ids.take(left, mode="clip") == block_ids.take(
            right, mode="clip"
        )
        lengths += 2**level * (is_match & (left >= 0) & (right < len(block_ids)))
    return lengths
