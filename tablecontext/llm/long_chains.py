"""Vectorised path sums and traversal for a long chain, using far fewer array operations than nodes.

Nodes are indexed by their distance from the end of the chain. Each edge points to a nearby node
with a lower index.
"""

from __future__ import annotations

import math

import numpy as np


def compute_log_path_sums(
    log_weights: np.ndarray, initial_sums: np.ndarray
) -> np.ndarray:
    """Return, for each new node, the log of the total weight of its paths to the end of the chain.

    `initial_sums` holds these values for the last few nodes already processed. Each row of
    `log_weights` holds the log weights of a node's edges to that many preceding nodes, nearest
    last, with negative infinity for missing edges.

    Nodes are split into blocks. Path sums to each exit node are computed for all blocks at once,
    leaving one sequential step per block to combine them.
    """
    num_nodes, width = log_weights.shape
    block_size = max(math.isqrt(num_nodes), width)
    blocks = np.pad(log_weights, [(0, -num_nodes % block_size), (0, 0)]).reshape(
        -1, block_size, width
    )
    exit_sums = np.full((width + block_size, width, len(blocks)), -np.inf)
    exit_sums[range(width), range(width)] = 0
    for step in range(block_size):
        path_weights = exit_sums[step : step + width] + blocks[:, step].T[:, None]
        exit_sums[width + step] = _logsumexp(path_weights)
    sums = [initial_sums]
    for block_index in range(len(blocks)):
        sums.append(
            _logsumexp((exit_sums[width:, :, block_index] + sums[-1][-width:]).T)
        )
    return np.concatenate(sums[1:])[:num_nodes]


def trace_path(successors: np.ndarray) -> np.ndarray:
    """Follow `successors` from the last node by pointer jumping and return the path without node 0."""
    visited = np.array([len(successors) - 1])
    while visited[-1]:
        visited = np.concatenate([visited, successors[visited]])
        successors = successors[successors]
    return visited[visited > 0]


def _logsumexp(terms: np.ndarray) -> np.ndarray:
    """Compute log-sum-exp along the first axis, overwriting `terms`."""
    max_terms = terms.max(axis=0)
    terms -= np.where(max_terms > -np.inf, max_terms, 0)
    # Clip to avoid slow underflow. Smaller terms are negligible because the sum is at least one.
    np.maximum(terms, -100, out=terms)
    return max_terms + np.log(np.exp(terms, out=terms).sum(axis=0))
