"""A binary linear-chain conditional random field (CRF), vectorized across sequences.

Sequences are stored as consecutive rows of one feature matrix, delimited by `offsets`. All of them
are processed together: training advances one position at a time, and decoding uses a parallel
prefix scan with doubling strides.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tablecontext.llm.arrays import sizes_to_offsets, concat_ranges
from tablecontext.llm.learning import minimize


class LinearChainCRF(NamedTuple):
    """`emission` holds the feature weights for label 1; `transition[a, b]` scores b after a."""

    emission: np.ndarray
    transition: np.ndarray

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the most probable labels using the Viterbi algorithm. Ties resolve to label 0.

        Both passes are associative, so a sequence of n rows takes O(log n) vectorized steps.
        """
        sizes = np.diff(offsets)
        positions = _sequence_positions(offsets)
        remaining = np.repeat(sizes, sizes) - 1 - positions
        # span_scores[a, b, row]: best score of a span that follows label a and ends at row in b.
        span_scores = self._scores(features).T + self.transition[..., None] * (
            positions > 0
        )
        for stride, rows in _iter_doubling_strides(positions):
            path_scores = span_scores.take(rows - stride, axis=2)[
                :, :, None
            ] + span_scores.take(rows, axis=2)
            span_scores[..., rows] = path_scores.max(axis=1)
        # backpointers[b, row]: whether row has label 1, given that row + stride has label b.
        score_0, score_1 = span_scores[0, :, None] + self.transition[..., None] * (
            remaining > 0
        )
        backpointers = score_1 > score_0
        for stride, rows in _iter_doubling_strides(remaining):
            backpointers[:, rows] = np.where(
                backpointers[:, rows + stride],
                backpointers[1, rows],
                backpointers[0, rows],
            )
        return backpointers[0].astype(np.int64)

    def loss(
        self, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> tuple[float, LinearChainCRF]:
        """Compute the negative log-likelihood and its gradient using forward-backward."""
        scores = self._scores(features)
        rows_by_position = _group_rows_by_position(offsets)
        forward = scores.copy()
        backward = np.zeros(scores.shape)
        for rows in rows_by_position:
            path_scores = forward[rows - 1, :, None] + self.transition
            forward[rows] += np.logaddexp(path_scores[:, 0], path_scores[:, 1])
        for rows in reversed(rows_by_position):
            path_scores = self.transition + (scores[rows] + backward[rows])[:, None]
            backward[rows - 1] = np.logaddexp(path_scores[..., 0], path_scores[..., 1])
        log_partition = np.logaddexp(*(forward + backward).T)
        non_first_rows = np.concatenate([np.empty(0, np.int64), *rows_by_position])
        suffix_scores = (scores + backward - log_partition[:, None])[
            non_first_rows, None
        ]
        expected_counts = np.exp(
            forward[non_first_rows - 1, :, None] + self.transition + suffix_scores
        ).sum(axis=0)
        observed_counts = np.bincount(
            2 * labels[non_first_rows - 1] + labels[non_first_rows], minlength=4
        ).reshape(2, 2)
        residuals = np.exp(forward[:, 1] + backward[:, 1] - log_partition) - labels
        gold_score = scores[:, 1] @ labels + (observed_counts * self.transition).sum()
        return np.delete(
            log_partition, non_first_rows
        ).sum() - gold_score, LinearChainCRF(
            residuals @ features, expected_counts - observed_counts
        )

    def fitted_to(
        self,
        features: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        l2_penalty: float = 1.0,
    ) -> LinearChainCRF:
        """Return the MAP estimate given the labels, under a Gaussian prior centred on this model."""
        prior = np.append(*self)

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = _model_from_weights(weights).loss(
                features, offsets, labels
            )
            delta = weights - prior
            return (
                loss + l2_penalty / 2 * delta @ delta,
                np.append(*gradient) + l2_penalty * delta,
            )

        return _model_from_weights(minimize(objective, prior))

    def _scores(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack([np.zeros(len(features)), features @ self.emission])


def _model_from_weights(weights: np.ndarray) -> LinearChainCRF:
    return LinearChainCRF(weights[:-4], weights[-4:].reshape(2, 2))


def _sequence_positions(offsets: np.ndarray) -> np.ndarray:
    return concat_ranges(np.zeros(len(offsets) - 1, np.int64), np.diff(offsets))


def _iter_doubling_strides(max_strides: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each power-of-two stride with the indices of the rows where `max_strides >= stride`."""
    stride, rows = 1, np.flatnonzero(max_strides)
    while len(rows):
        yield stride, rows
        stride *= 2
        rows = rows[max_strides[rows] >= stride]


def _group_rows_by_position(offsets: np.ndarray) -> list[np.ndarray]:
    """Group row indices by position within their sequence, omitting the first position."""
    positions = _sequence_positions(offsets)
    rows = np.argsort(positions, kind="stable")
    return np.split(rows, sizes_to_offsets(np.bincount(positions))[1:-1])[1:]
