"""Batched Viterbi and forward-backward algorithms for a linear-chain conditional random field (CRF).

See Lafferty, McCallum and Pereira, "Conditional Random Fields", 2001. The score of a label sequence is the
sum of its ``emissions[token, label]`` and ``transitions[label, next label]``.
"""

from __future__ import annotations

import numpy as np

from targetrank.llm.batches import sizes_to_bounds, bounds_to_row_indices


class SequenceBatch:
    """A batch of variable-length sequences, where sequence i spans tokens ``bounds[i]:bounds[i + 1]``.

    Tokens are stored in time-major order, longest sequence first, so one NumPy call advances all
    active sequences without padding.
    """

    def __init__(self, bounds: np.ndarray):
        lengths = np.diff(bounds)
        active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        step_bounds = sizes_to_bounds(active_counts)
        timesteps = bounds_to_row_indices(step_bounds)
        self._tokens = (
            bounds[np.argsort(-lengths, kind="stable")][
                np.arange(len(timesteps)) - step_bounds[timesteps]
            ]
            + timesteps
        )
        # For each timestep after the first: the slices of its predecessor tokens and its current tokens.
        self._steps = [
            (slice(prev_start, prev_start + end - start), slice(start, end))
            for prev_start, start, end in zip(
                step_bounds.tolist(), step_bounds[1:].tolist(), step_bounds[2:].tolist()
            )
        ]

    def best_labels(self, emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
        """Return each token's label on its sequence's Viterbi path. Ties resolve to the lower label."""
        scores = emissions[self._tokens].T.astype(np.float64, order="C")
        for prev, curr in self._steps:
            scores[:, curr] += (scores[:, None, prev] + transitions[:, :, None]).max(
                axis=0
            )
        for prev, curr in reversed(self._steps):
            scores[:, prev] += transitions[:, scores[:, curr].argmax(axis=0)]
        return self._in_token_order(scores.argmax(axis=0))

    def expectations(
        self, emissions: np.ndarray, transitions: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the summed log partition functions, per-token label marginals and expected transition counts."""
        max_emissions = emissions.max(axis=1, keepdims=True)
        exp_emissions = np.exp(emissions - max_emissions)[self._tokens]
        exp_transitions = np.exp(transitions)
        scale = exp_emissions.sum(axis=1, keepdims=True)
        forward = exp_emissions / scale
        for prev, curr in self._steps:
            unnormalized = (
                np.einsum("ni,ij->nj", forward[prev], exp_transitions)
                * exp_emissions[curr]
            )
            scale[curr] = unnormalized.sum(axis=1, keepdims=True)
            forward[curr] = unnormalized / scale[curr]
        backward = np.ones_like(forward)
        pairwise_sums = np.zeros_like(exp_transitions)
        for prev, curr in reversed(self._steps):
            weighted_backward = backward[curr] * exp_emissions[curr] / scale[curr]
            backward[prev] = np.einsum("ij,nj->ni", exp_transitions, weighted_backward)
            pairwise_sums += np.einsum("ni,nj->ij", forward[prev], weighted_backward)
        return (
            np.log(scale).sum() + max_emissions.sum(),
            self._in_token_order(forward * backward),
            pairwise_sums * exp_transitions,
        )

    def _in_token_order(self, time_major: np.ndarray) -> np.ndarray:
        ordered = np.empty_like(time_major)
        ordered[self._tokens] = time_major
        return ordered
