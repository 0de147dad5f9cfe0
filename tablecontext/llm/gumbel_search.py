"""Sample segmentations of a text without replacement, using A* search with Gumbel noise.

The Gumbel-top-k trick samples k paths without replacement by adding independent Gumbel noise to
each path's log probability and taking the top k (Kool, van Hoof and Welling, 2019). The noise is
sampled top-down (Maddison, Tarlow and Minka, 2014): the maximum perturbed score in a set of paths
is itself Gumbel-distributed, located at the set's log probability, which the lattice provides
exactly. The search therefore has an exact heuristic and splits a set only when it is known to
contain the next sample.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable
from dataclasses import dataclass, field
from random import Random
from typing import NamedTuple

import numpy as np

from tablecontext.llm.pieces import Lattice


class Rollout(NamedTuple):
    """An independently sampled path per text chunk `c`: `edges[offsets[c]:offsets[c + 1]]`."""

    edges: np.ndarray
    offsets: np.ndarray


class PathSample(NamedTuple):
    edges: np.ndarray
    log_prob: float
    log_inclusion: float


@dataclass(order=True)
class _SearchRegion:
    """A set of unsampled paths. `cost` is the negated maximum perturbed score in the set.

    The paths share a prefix with `path` and diverge from it at one of `steps`, via `edge` if set.
    `tails[i]` is the log probability of the suffix of `path` starting at step `i`.
    """

    cost: float
    path: np.ndarray = field(compare=False)
    tails: np.ndarray = field(compare=False)
    steps: range = field(compare=False)
    edge: int | None = field(compare=False, default=None)


def sample_distinct_paths(
    lattice: Lattice, rollouts: Iterable[Rollout], rng: Random
) -> list[PathSample]:
    """Sample one distinct path per rollout, in descending order of perturbed score.

    Returns all paths if there are fewer paths than rollouts. `log_inclusion` is the log
    probability that a path outscores the best unsampled path. Weighting by the inverse inclusion
    probability makes a sum over the samples an unbiased estimate of the sum over all paths.
    """
    frontier, samples = _Frontier(lattice, rng), []
    cost, prefix = -_sample_gumbel(rng), []
    for rollout in rollouts:
        if samples:
            if frontier.least_cost == math.inf:
                break
            cost, prefix = frontier.pop()
        path = _sample_best_path(lattice, prefix, rollout, rng)
        suffix_log_probs = np.zeros(len(path) + 1)
        np.cumsum(lattice.log_probs[path][::-1], out=suffix_log_probs[:-1][::-1])
        samples.append((path, float(suffix_log_probs[0])))
        frontier.push(
            _SearchRegion(cost, path, suffix_log_probs, range(len(prefix), len(path)))
        )
    next_cost = frontier.least_cost
    return [
        PathSample(path, log_prob, _log_inclusion_probability(log_prob + next_cost))
        for path, log_prob in samples
    ]


class _Frontier:
    """A min-heap, ordered by cost, of disjoint regions that cover all unsampled paths."""

    def __init__(self, lattice: Lattice, rng: Random) -> None:
        self._lattice = lattice
        self._random = rng
        self._regions = []

    @property
    def least_cost(self) -> float:
        return self._regions[0].cost if self._regions else math.inf

    def push(self, region: _SearchRegion) -> None:
        """Add a subregion that excludes its parent's best path, sampling a lower score for it."""
        suffix_log_probs = region.tails
        steps = region.steps
        if region.edge is not None:
            branch_log_prob = self._lattice.log_probs[region.edge]
        elif suffix_log_probs[steps.start] < suffix_log_probs[steps.stop]:
            branch_log_prob = math.log(
                -math.expm1(
                    suffix_log_probs[steps.start] - suffix_log_probs[steps.stop]
                )
            )
        else:
            return
        raw_cost = (
            suffix_log_probs[steps.start]
            - suffix_log_probs[0]
            - branch_log_prob
            - _sample_gumbel(self._random)
        )
        region.cost = float(np.logaddexp(raw_cost, region.cost))
        heapq.heappush(self._regions, region)

    def pop(self) -> tuple[float, list[int]]:
        """Return the lowest cost and its path's prefix, up to where it diverges from all samples."""
        region = heapq.heappop(self._regions)
        cost = region.cost
        path = region.path
        suffix_log_probs = region.tails
        steps = region.steps
        if region.edge is not None:
            return cost, [*path[: steps.start].tolist(), region.edge]
        low = suffix_log_probs[steps.start]
        high = suffix_log_probs[steps.stop]
        threshold = low - math.log1p(self._random.random() * math.expm1(low - high))
        step = (
            int(
                suffix_log_probs.searchsorted(
                    min(threshold, math.nextafter(high, low)), "right"
                )
            )
            - 1
        )
        alternatives = [
            edge for edge in self._lattice.siblings(path[step]) if edge != path[step]
        ]
        best_edge = max(
            alternatives,
            key=lambda edge: self._lattice.log_probs[edge]
            + _sample_gumbel(self._random),
        )
        for remaining_steps in (range(steps.start, step), range(step + 1, steps.stop)):
            self.push(_SearchRegion(cost, path, suffix_log_probs, remaining_steps))
        for edge in alternatives:
            if edge != best_edge:
                self.push(
                    _SearchRegion(
                        cost, path, suffix_log_probs, range(step, step + 1), edge
                    )
                )
        return cost, [*path[:step].tolist(), best_edge]


def _sample_best_path(
    lattice: Lattice, prefix: list[int], rollout: Rollout, rng: Random
) -> np.ndarray:
    """Sample a region's highest-scoring path, which is a random continuation of its prefix."""
    continuation = lattice.finish(lattice.targets[prefix[-1]], rng) if prefix else []
    head = np.array(prefix + continuation, np.int64)
    completed_chunks = np.count_nonzero(lattice.targets[head] < lattice.ends)
    return np.concatenate(
        [head, rollout.edges[rollout.offsets[completed_chunks] : rollout.offsets[-1]]]
    )


def _sample_gumbel(rng: Random) -> float:
    return -math.log(-math.log((rng.getrandbits(52) + 0.5) / (1 << 52)))


def _log_inclusion_probability(margin: float) -> float:
    return margin if margin < -36 else math.log(-math.expm1(-math.exp(min(margin, 36))))
