"""The general pigeonhole principle for Hamming search (Qin et al., ICDE 2018).

Split the bits into m partitions with thresholds that sum to `distance - m + 1`, where -1 means
that a partition is skipped. Two fingerprints within `distance` are then within the threshold of
at least one partition. Any such allocation gives exact results, so thresholds can be chosen per
fingerprint to minimise its candidate count.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations
from math import comb

import numpy as np

from tablecontext.llm.arrays import batch_slices

BITS = 64

Partitions = Sequence[Sequence[int]]

_HISTOGRAM_BITS = 16
# Shuffling one probe costs about as much as verifying this many candidates.
_PROBE_COST = 30
_PROBE_BATCH_SIZE = 1 << 20


def bit_matrix(fingerprints: np.ndarray) -> np.ndarray:
    """Unpack each fingerprint into a row of bits, least significant first."""
    return np.unpackbits(
        fingerprints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )


def project(fingerprints: np.ndarray, bits: Sequence[int]) -> np.ndarray:
    """Pack the selected bits of each fingerprint into an integer key."""
    keys = np.zeros(len(fingerprints), np.int64)
    for position, bit in enumerate(bits):
        keys |= (fingerprints >> bit & 1) << position
    return keys


def choose_partition_count(n_fingerprints: int, distance: int) -> int:
    """Return the lowest-cost partition count, assuming uniformly distributed fingerprints.

    Fewer and wider partitions need more probes but keep the buckets of a large corpus small.
    """

    def estimate_cost(count: int) -> float:
        allocations = [
            len(split) for split in np.array_split(range(distance + 1), count)
        ]
        n_probes = sum(
            _hamming_ball_size(BITS // count, units - 1) for units in allocations
        )
        return n_probes * (_PROBE_COST + n_fingerprints / 2 ** (BITS / count))

    return min(range(1, min(distance + 1, BITS) + 1), key=estimate_cost)


def group_bits(
    cooccurrence: np.ndarray, n_fingerprints: int, count: int
) -> list[list[int]]:
    """Greedily group correlated bits into `count` partitions.

    `cooccurrence[i, j]` is the number of fingerprints with both bits set. Grouping correlated bits
    confines skew to a few partitions, which fingerprints in hot buckets can then skip.
    """
    means = np.diag(cooccurrence) / n_fingerprints
    stddevs = np.sqrt(np.maximum(means * (1 - means), 1e-12))
    abs_corr = np.abs(
        cooccurrence / n_fingerprints - np.outer(means, means)
    ) / np.outer(stddevs, stddevs)
    np.fill_diagonal(abs_corr, 0)
    unassigned, partitions = list(range(BITS)), []
    for split in np.array_split(range(BITS), count):
        bits = [
            unassigned.pop(
                abs_corr[np.ix_(unassigned, unassigned)].sum(axis=1).argmax()
            )
        ]
        while len(bits) < len(split):
            bits.append(
                unassigned.pop(abs_corr[np.ix_(unassigned, bits)].sum(axis=1).argmax())
            )
        partitions.append(bits)
    return partitions


def histogram_bits(partitions: Partitions) -> list[tuple[int, list[int]]]:
    """Split partitions into segments narrow enough to histogram, as (partition index, bits)."""
    return [
        (index, segment.tolist())
        for index, bits in enumerate(partitions)
        for segment in np.array_split(bits, -(-len(bits) // _HISTOGRAM_BITS))
    ]


class ProbePlanner:
    """Chooses per-fingerprint thresholds, given one histogram per segment of `histogram_bits`."""

    def __init__(
        self, partitions: Partitions, histograms: Sequence[np.ndarray], distance: int
    ):
        self._partitions = partitions
        self._distance = distance
        self._total = histograms[0].sum()
        self._shells = [
            _shells(counts / self._total, distance) for counts in histograms
        ]

    def candidates(self, fingerprints: np.ndarray) -> np.ndarray:
        """Estimate candidate counts, indexed by partition, threshold and fingerprint.

        The segments of a partition are assumed to be independent.
        """
        probs = np.zeros((len(self._partitions), self._distance + 1, len(fingerprints)))
        probs[:, 0] = 1
        for (index, bits), shells in zip(
            histogram_bits(self._partitions), self._shells
        ):
            prev_probs = probs[index].copy()
            segment_probs = shells[:, project(fingerprints, bits)]
            for radius in range(self._distance + 1):
                probs[index, radius] = (
                    prev_probs[: radius + 1] * segment_probs[radius::-1]
                ).sum(axis=0)
        return self._total * probs.cumsum(axis=1)

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the lowest-cost thresholds for an exact search, by partition and fingerprint."""
        radii = range(self._distance + 1)
        probe_counts = [
            [_hamming_ball_size(len(bits), radius) for radius in radii]
            for bits in self._partitions
        ]
        costs = (
            self.candidates(fingerprints)
            + _PROBE_COST * np.array(probe_counts, float)[..., None]
        )
        return allocate_thresholds(np.pad(costs, ((0, 0), (1, 0), (0, 0)))) - 1

    def probes(
        self, fingerprints: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield batches of (partition index, lookup keys, query fingerprint for each key)."""
        for index, thresholds in enumerate(self.thresholds(fingerprints)):
            bits = self._partitions[index]
            for threshold in np.unique(thresholds[thresholds >= 0]):
                queries = fingerprints[thresholds == threshold]
                flip_masks = _hamming_ball(len(bits), threshold)
                for rows in batch_slices(
                    np.full(len(queries), len(flip_masks)), _PROBE_BATCH_SIZE
                ):
                    keys = project(queries[rows], bits)[:, None] ^ flip_masks
                    yield index, keys.ravel(), np.repeat(queries[rows], len(flip_masks))


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Allocate all threshold units across partitions at minimum cost, by dynamic programming.

    `costs[partition, units, query]` is the cost of allocating that many units to a partition.
    """
    n_partitions, width, n_queries = costs.shape
    min_costs, backpointers = costs[0], []
    for cost in costs[1:]:
        options = [min_costs[units::-1] + cost[: units + 1] for units in range(width)]
        backpointers.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])
    allocations = np.empty((n_partitions, n_queries), np.int64)
    remaining = np.full(n_queries, width - 1)
    for index in range(n_partitions - 1, 0, -1):
        allocations[index] = backpointers[index - 1][remaining, np.arange(n_queries)]
        remaining -= allocations[index]
    allocations[0] = remaining
    return allocations


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(comb(width, n_flipped) for n_flipped in range(radius + 1))


def _hamming_ball(width: int, radius: int) -> np.ndarray:
    """Return all `width`-bit integers with at most `radius` bits set."""
    bit_subsets = (
        bits
        for count in range(radius + 1)
        for bits in combinations(range(width), count)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_subsets], np.uint64
    ).view(np.int64)


def _shells(histogram: np.ndarray, distance: int) -> np.ndarray:
    """Return the histogram mass at each exact Hamming distance, indexed by radius and value."""
    shells = np.zeros((distance + 1, len(histogram)))
    shells[0] = histogram
    values = np.arange(len(histogram))
    for bit in range(len(histogram).bit_length() - 1):
        shells[1:] += shells[:-1, values ^ (1 << bit)]
    return shells
