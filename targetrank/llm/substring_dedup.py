"""Substring deduplication using difference-cover anchors.

A difference cover is a set of residues such that any two positions, shifted forward by some common
offset of less than one period, both land in it (Burkhardt and Kärkkäinen, 2003). Two copies of a window
therefore contain the same shorter anchor at cover positions, so only anchors are hashed across the whole
corpus. Repeated anchors are expanded to the surrounding candidate windows, which are compared by 128-bit
hash. Both steps are aggregations that emit only the non-duplicates (unique anchors and first occurrences
of windows), so the copies of a passage are never collected or joined pairwise, however many there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest, xxh3_128_digest

from targetrank.errors import InvalidInput
from targetrank.llm.batches import as_objects, iter_text_chunks
from targetrank.llm.corpus import stage_to_storage, prepare_binary_texts

# Perfect difference sets (minimal difference covers), keyed by period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})


class _TokenizedText:
    """A whitespace-normalized text that can be sliced by word position."""

    def __init__(self, text: bytes):
        self._line = b" ".join([*text.split(), b""])
        self._starts = np.append(
            0, np.flatnonzero(np.frombuffer(self._line, np.uint8) == ord(" ")) + 1
        )

    def __len__(self) -> int:
        return len(self._starts) - 1

    def runs(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        line = self._line
        return [
            line[start:end]
            for start, end in zip(
                self._starts[starts].tolist(), (self._starts[ends] - 1).tolist()
            )
        ]


class _DifferenceCover(NamedTuple):
    window: int
    period: int

    @property
    def anchor_words(self) -> int:
        return self.window - self.period + 1

    def anchors(self, n_words: int) -> np.ndarray:
        """Return the anchor start positions for a text of ``n_words`` words."""
        last_start = n_words - self.anchor_words if n_words >= self.window else -1
        starts = np.add.outer(
            np.arange(0, last_start + 1, self.period), DIFFERENCE_COVERS[self.period]
        ).ravel()
        return starts[starts <= last_start]

    def extensions(self, n_words: int, unique_starts: np.ndarray | None) -> np.ndarray:
        """Return the start positions of candidate windows: those containing an anchor not in ``unique_starts``."""
        repeated_starts = _exclude_starts(self.anchors(n_words), unique_starts)
        return np.flatnonzero(
            _coverage_mask(
                repeated_starts - self.period + 1,
                repeated_starts + 1,
                n_words - self.window + 1,
            )
        )


def remove_repeated_passages(documents: DataFrame, window: int = 20) -> DataFrame:
    """Remove from ``(doc_id, text)`` every word covered by a ``window``-word sequence that occurred earlier.

    Words are split on ASCII whitespace and compared exactly. Earlier means a smaller ``doc_id`` or an
    earlier start in the same text, and windows are matched against the original input. Returns ``doc_id``,
    ``n_words``, ``n_removed``, the ``removed`` spans of word positions (end exclusive) and the remaining
    words as ``text``, joined by single spaces. Nothing is removed from texts that are null, empty or
    shorter than the window. Rows with a null id are dropped, and rows are deduplicated by id.
    """
    if window < 1:
        raise InvalidInput("a window needs at least one word")
    cover = _DifferenceCover(
        window,
        max(period for period in DIFFERENCE_COVERS if period <= max(1, 2 * window / 3)),
    )

    def hash_anchors(words: _TokenizedText) -> tuple[list[bytes], np.ndarray]:
        starts = cover.anchors(len(words))
        return (
            list(map(xxh3_64_digest, words.runs(starts, starts + cover.anchor_words))),
            starts,
        )

    def hash_windows(
        words: _TokenizedText, unique_starts: np.ndarray | None
    ) -> tuple[list[bytes], np.ndarray]:
        starts = cover.extensions(len(words), unique_starts)[::-1]
        first_start_by_hash = dict(
            zip(
                map(xxh3_128_digest, words.runs(starts, starts + window)),
                starts.tolist(),
            )
        )
        return list(first_start_by_hash), np.fromiter(
            first_start_by_hash.values(), np.int64
        )

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        column_types = {
            "n_words": pa.int64(),
            "removed": pa.list_(_SPAN_TYPE),
            "text": pa.binary(),
        }
        for chunk in iter_text_chunks(batches):
            columns = zip(
                *(
                    _remove_duplicate_spans(cover, *row)
                    for row in _iter_documents(chunk)
                )
            )
            arrays = [
                pa.array(column, dtype)
                for column, dtype in zip(columns, column_types.values())
            ]
            yield pa.record_batch([chunk["doc_id"], *arrays], ["doc_id", *column_types])

    texts = prepare_binary_texts(documents)
    unique_anchors = (
        _explode_hashes(texts, hash_anchors, ["anchor"])
        .groupBy("anchor")
        .agg(
            F.count("*").alias("copies"),
            F.min("doc_id").alias("doc_id"),
            F.min("start").alias("start"),
        )
        .filter("copies = 1")
    )
    # Both uses of this join share one shuffle of the texts.
    texts = texts.join(
        stage_to_storage(_collect_starts_by_document(unique_anchors, "lone")),
        "doc_id",
        "left",
    )
    first_occurrences = (
        _explode_hashes(texts, hash_windows, ["high", "low"])
        .groupBy("high", "low")
        .agg(
            F.min("doc_id").alias("doc_id"), F.min_by("start", "doc_id").alias("start")
        )
    )
    return (
        texts.join(
            _collect_starts_by_document(first_occurrences, "first"), "doc_id", "left"
        )
        .mapInArrow(
            deduplicate_batches,
            "doc_id bigint, n_words bigint, removed array<struct<start bigint, end bigint>>, text binary",
        )
        .selectExpr(
            "doc_id",
            "n_words",
            "aggregate(removed, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
            "removed",
            "string(text) AS text",
        )
    )


def _explode_hashes(
    documents: DataFrame, hash_fn: Callable, hash_columns: list[str]
) -> DataFrame:
    """Emit one row per digest and start that ``hash_fn`` returns for a document, splitting digests into 64-bit columns."""

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            digests, starts = zip(*(hash_fn(*row) for row in _iter_documents(chunk)))
            hashes = np.frombuffer(b"".join(map(b"".join, digests)), np.int64).reshape(
                -1, len(hash_columns)
            )
            positions = {
                "doc_id": np.repeat(chunk["doc_id"].to_numpy(), list(map(len, starts))),
                "start": np.concatenate(starts).astype(np.int32),
            }
            yield pa.record_batch(positions | dict(zip(hash_columns, hashes.T)))

    return documents.mapInArrow(
        explode_batches,
        "doc_id bigint, start int" + "".join(f", {c} bigint" for c in hash_columns),
    )


def _iter_documents(chunk: pa.RecordBatch) -> Iterator[tuple]:
    """Iterate over rows as tuples of the tokenized text followed by any start-position arrays."""
    start_columns = chunk.drop_columns(["doc_id", "text"]).columns
    return zip(
        map(_TokenizedText, as_objects(chunk["text"])), *map(as_objects, start_columns)
    )


def _collect_starts_by_document(positions: DataFrame, output_column: str) -> DataFrame:
    # A document's positions are spread across partitions, so map-side aggregation would not shrink the shuffle.
    by_document = (
        positions.select("doc_id", "start").repartition("doc_id").groupBy("doc_id")
    )
    return by_document.agg(F.sort_array(F.collect_list("start")).alias(output_column))


def _remove_duplicate_spans(
    cover: _DifferenceCover,
    words: _TokenizedText,
    unique_starts: np.ndarray | None,
    first_starts: np.ndarray | None,
) -> tuple:
    duplicate_starts = _exclude_starts(
        cover.extensions(len(words), unique_starts), first_starts
    )
    is_removed = _coverage_mask(
        duplicate_starts, duplicate_starts + cover.window, len(words)
    )
    span_bounds = np.flatnonzero(np.diff(is_removed, prepend=False, append=False))
    retained_spans = np.concatenate([[0], span_bounds, [len(words)]]).reshape(-1, 2)
    text = b" ".join(
        words.runs(*retained_spans[retained_spans[:, 0] < retained_spans[:, 1]].T)
    )
    return len(words), list(map(tuple, span_bounds.reshape(-1, 2).tolist())), text


def _exclude_starts(starts: np.ndarray, excluded: np.ndarray | None) -> np.ndarray:
    """Return ``starts`` without ``excluded``. ``starts`` must be sorted and ``excluded`` must be a subset of it."""
    return (
        starts
        if excluded is None
        else np.delete(starts, np.searchsorted(starts, excluded))
    )


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any span."""
    size = max(size, 0)
    start_counts, end_counts = (
        np.bincount(np.maximum(bounds, 0), minlength=size)[:size]
        for bounds in (starts, ends)
    )
    return np.cumsum(start_counts - end_counts) > 0
