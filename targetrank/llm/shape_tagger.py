"""A linear-chain conditional random field (CRF) that tags spans using word shape features.

A word's shape maps ASCII uppercase letters to ``X``, other letters to ``x`` and digits to ``9``, so the model
never sees, stores or leaks the data it is trained to detect. Each line of text is a separate sequence, and a
word's label depends on its own shape, the shapes of neighbouring words, and the adjacent labels.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from targetrank.llm.batches import (
    split_words,
    bounds_to_row_indices,
    pack_binary,
    unpack_binary,
)
from targetrank.llm.chains import SequenceBatch
from targetrank.llm.optimising import minimise

# Context window: offsets, relative to the current word, of the words whose shapes are used as features.
OFFSETS = (-2, -1, 0, 1, 2)
# BIO encoding: 0 is outside any span, 2k + 1 begins a span of kind k, and 2k + 2 continues it.
OUTSIDE_LABEL = 0

_SHAPE_OF_BYTE = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(128, 256)),
    b"X" * 26 + b"9" * 10 + b"x" * (26 + 128),
)
_TRAILING_PUNCTUATION = string.punctuation
_LEADING_PUNCTUATION = _TRAILING_PUNCTUATION.replace("+", "").replace("(", "")


class Span(NamedTuple):
    """A labelled text span covering the code point range ``[start, end)``."""

    kind: str
    start: int
    end: int


class ShapeTagger(NamedTuple):
    """A fitted CRF with ``weights[features[name], offset, label]`` and ``transitions[label, next_label]``."""

    kinds: list[str]
    features: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    def spans(self, texts: pa.Array) -> Iterator[tuple[int, Span]]:
        """Decode the most likely labels and yield ``(row index, span)`` pairs, trimming surrounding punctuation."""
        sequences = _ShapeSequences(texts)
        emissions = sequences.emissions(
            sequences.known_features(self.features), self.weights
        )
        labels = sequences.chains.best_labels(emissions, self.transitions)
        kind_ids = (labels - 1) // 2
        is_continuation = (
            (labels % 2 == 0)
            & (np.diff(kind_ids, prepend=-1) == 0)
            & (np.diff(sequences.line, prepend=-1) == 0)
        )
        first_indices = np.flatnonzero((labels != OUTSIDE_LABEL) & ~is_continuation)
        last_indices = np.flatnonzero(
            (labels != OUTSIDE_LABEL) & ~np.roll(is_continuation, -1)
        )
        for first_idx, last_idx, row_idx, start, end in zip(
            first_indices, last_indices, *sequences.locate(first_indices, last_indices)
        ):
            first_shape = sequences.shape_of(first_idx)
            last_shape = sequences.shape_of(last_idx)
            start += len(first_shape) - len(first_shape.lstrip(_LEADING_PUNCTUATION))
            end -= len(last_shape) - len(last_shape.rstrip(_TRAILING_PUNCTUATION))
            if start < end:
                yield int(row_idx), Span(
                    self.kinds[kind_ids[first_idx]], int(start), int(end)
                )


def fit_tagger(
    labelled_df: DataFrame,
    max_rows: int = 3_000,
    l2_penalty: float = 0.1,
    max_steps: int = 60,
) -> ShapeTagger:
    """Train a tagger on up to ``max_rows`` ``(text, spans)`` sentences, sampled deterministically by hash.

    ``spans`` contains ``(kind, start, end)`` entries with code point offsets. Each span labels every word it
    overlaps, and later spans take precedence. Training maximises the L2-regularised log-likelihood. Null text is
    treated as empty, null or incomplete spans are ignored, and rows are deduplicated. If the sample has no
    spans, the model predicts none.
    """
    spans_col = F.transform(
        "spans", lambda span: F.struct(span["kind"], span["start"], span["end"])
    )
    train_df = labelled_df.select(
        F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text"),
        spans_col.alias("spans"),
    )
    sample = (
        train_df.distinct().orderBy(F.xxhash64("text", "spans"), "text").take(max_rows)
    )
    spans_by_row = [
        [Span(*span) for span in row.spans or () if None not in tuple(span)]
        for row in sample
    ]
    kinds = sorted({span.kind for spans in spans_by_row for span in spans})
    sequences = _ShapeSequences(pa.array([row.text for row in sample], pa.string()))
    feature_names = sorted(
        {name for shape in sequences.shapes for name in extract_shape_features(shape)}
    )
    features = {name: feature_id for feature_id, name in enumerate(feature_names)}
    shape_features = sequences.known_features(features)
    labels = sequences.labels(spans_by_row, kinds)
    n_labels = 2 * len(kinds) + 1

    observed_labels = np.eye(n_labels)[labels]
    observed_transitions = np.zeros((n_labels, n_labels))
    transition_starts = np.flatnonzero(np.diff(sequences.line) == 0)
    np.add.at(
        observed_transitions,
        (labels[transition_starts], labels[transition_starts + 1]),
        1,
    )

    def build_model(params: np.ndarray) -> ShapeTagger:
        transitions, weights = np.split(params, [observed_transitions.size])
        return ShapeTagger(
            kinds,
            features,
            weights.reshape(-1, len(OFFSETS), n_labels),
            transitions.reshape(-1, n_labels),
        )

    def compute_loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        *_, weights, transitions = build_model(params)
        emissions = sequences.emissions(shape_features, weights)
        log_partition, expected_labels, expected_transitions = (
            sequences.chains.expectations(emissions, transitions)
        )
        nll = (
            log_partition
            - (emissions * observed_labels).sum()
            - (transitions * observed_transitions).sum()
        )
        weight_grad = sequences.feature_totals(
            shape_features, expected_labels - observed_labels, len(features)
        )
        return (
            nll + l2_penalty * (params**2).sum() / 2,
            np.append(expected_transitions - observed_transitions, weight_grad)
            + l2_penalty * params,
        )

    return build_model(
        minimise(
            compute_loss_and_grad,
            (n_labels + len(features) * len(OFFSETS)) * n_labels,
            max_steps,
        )
    )


def extract_shape_features(shape: str) -> list[str]:
    """Return the feature names for a word shape. The empty shape represents padding at line boundaries."""
    if not shape:
        return ["edge"]
    right_stripped = shape.rstrip(_TRAILING_PUNCTUATION)
    stripped = right_stripped.lstrip(_LEADING_PUNCTUATION)
    trailing_punct = shape[len(right_stripped) :][:1]
    collapsed_shape = re.sub("[Xx]+", "x", stripped)
    digit_runs = re.sub("9+", lambda match: str(len(match[0])), collapsed_shape)
    return [
        "word",
        f"runs {digit_runs}",
        f"outline {re.sub('9+', '9', collapsed_shape)}",
        f"digits {stripped.count('9')}",
        f"size {len(stripped).bit_length()}",
        f"first {stripped[:1]}",
        f"closing {trailing_punct}",
        f"alphabet {''.join(sorted(set(stripped)))}",
        *(
            f"has {char} {min(stripped.count(char), 4)}"
            for char in sorted(set(stripped) - set("Xx9"))
        ),
    ]


class _ShapeSequences:
    """Texts encoded as one sequence of word shapes per line. Features are computed once per distinct shape."""

    def __init__(self, texts: pa.Array):
        self._data, self._text_bounds = unpack_binary(texts, np.uint8)
        shape_bytes = np.frombuffer(
            self._data.tobytes().translate(_SHAPE_OF_BYTE), np.uint8
        )
        self._words = words = split_words(pack_binary(shape_bytes, self._text_bounds))
        encoded = words.values.dictionary_encode()
        self.shapes = [*encoded.dictionary.cast(pa.string()).to_pylist(), ""]
        line_bounds = np.union1d(
            words.bounds,
            np.searchsorted(words.starts, np.flatnonzero(shape_bytes == ord("\n"))),
        )
        self.chains = SequenceBatch(line_bounds)
        self.line = bounds_to_row_indices(line_bounds)
        # Pad each line with empty shapes so that context windows never include words from another line.
        pad_width = max(map(abs, OFFSETS))
        positions = np.arange(len(self.line)) + pad_width * (self.line + 1)
        padded_ids = np.full(
            len(positions) + pad_width * len(line_bounds), len(self.shapes) - 1
        )
        padded_ids[positions] = encoded.indices.to_numpy()
        self._around = [padded_ids[positions + offset] for offset in OFFSETS]

    def shape_of(self, word_idx: int) -> str:
        return self.shapes[self._around[OFFSETS.index(0)][word_idx]]

    def known_features(self, features: dict[str, int]) -> np.ndarray:
        """Return ``(shape ID, feature ID)`` pairs as a 2 x N array, skipping unknown features."""
        pairs = (
            (shape_id, name)
            for shape_id, shape in enumerate(self.shapes)
            for name in extract_shape_features(shape)
        )
        return np.array(
            [(shape_id, features[name]) for shape_id, name in pairs if name in features]
        ).T

    def emissions(self, shape_features: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Compute emission scores per word and label by summing feature weights over the context window."""
        shape_scores = np.zeros((len(self.shapes), *weights.shape[1:]))
        np.add.at(shape_scores, shape_features[0], weights[shape_features[1]])
        word_scores = np.zeros((len(self.line), weights.shape[2]))
        for scores, shape_ids in zip(shape_scores.swapaxes(0, 1), self._around):
            word_scores += scores.take(shape_ids, axis=0)
        return word_scores

    def feature_totals(
        self, shape_features: np.ndarray, word_values: np.ndarray, n_features: int
    ) -> np.ndarray:
        """Sum per-word, per-label values for each weight. This is the transpose of :meth:`emissions`."""
        shape_totals = [
            [
                np.bincount(shape_ids, label_values, len(self.shapes))
                for label_values in word_values.T
            ]
            for shape_ids in self._around
        ]
        totals = np.zeros((n_features, len(OFFSETS), word_values.shape[1]))
        np.add.at(
            totals,
            shape_features[1],
            np.moveaxis(shape_totals, 2, 0)[shape_features[0]],
        )
        return totals

    def locate(
        self, first_indices: np.ndarray, last_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Map inclusive word ranges to row indices and start and end code point offsets within each row."""
        continuation_offsets = np.flatnonzero(self._data >> 6 == 0b10)
        row_indices = np.searchsorted(self._words.bounds, first_indices, "right") - 1
        last_word_sizes = np.diff(
            unpack_binary(self._words.values.take(last_indices), np.uint8)[1]
        )
        row_starts, starts, ends = (
            byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
            for byte_offsets in (
                self._text_bounds[row_indices],
                self._words.starts[first_indices],
                self._words.starts[last_indices] + last_word_sizes,
            )
        )
        return row_indices, starts - row_starts, ends - row_starts

    def labels(
        self, spans_by_row: Sequence[Sequence[Span]], kinds: list[str]
    ) -> np.ndarray:
        """Convert each row's annotated spans to per-word BIO labels."""
        labels = np.full(len(self.line), OUTSIDE_LABEL)
        _, starts, ends = self.locate(*[np.arange(len(labels))] * 2)
        for spans, row_start, row_end in zip(
            spans_by_row, self._words.bounds, self._words.bounds[1:]
        ):
            for kind, start, end in spans:
                word_indices = row_start + np.flatnonzero(
                    (starts[row_start:row_end] < end)
                    & (ends[row_start:row_end] > start)
                )
                labels[word_indices] = 2 * kinds.index(kind) + 2
                labels[word_indices[:1]] -= 1
        return labels
