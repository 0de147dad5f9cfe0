"""Partition-local graph algorithms that reduce the number of distributed iterations.

The module is pickled by value, so executors need NumPy and PyArrow but not this package.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BATCHES_PER_CHUNK = 100
_UNREACHED = np.iinfo(np.int64).max


def lowest_connected(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each `node` with the `lowest`-hash node in its local component and that hash, `draw`.

    Edges have endpoints `src` and `dst`, which are ranked by the hashes `src_draw` and `dst_draw`.
    """
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        edges = pa.Table.from_batches(chunk)
        endpoints, hashes = (
            np.concatenate([edges[name].to_numpy() for name in names])
            for names in (("src", "dst"), ("src_draw", "dst_draw"))
        )
        nodes, first_indices, node_indices = np.unique(
            endpoints, return_index=True, return_inverse=True
        )
        order = np.argsort(hashes[first_indices], kind="stable")
        nodes = nodes[order]
        hashes = hashes[first_indices][order]
        roots = label_components(
            len(nodes), *np.split(np.argsort(order)[node_indices], 2)
        )
        yield pa.record_batch(
            [nodes, hashes[roots], nodes[roots]], ["node", "draw", "lowest"]
        )


def shortest_ways(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the minimum (`distance`, `seed`) for each `id` reachable over the local edges.

    Each edge has `src` and `dst`, plus the `distance` and `seed` of its source if known.
    """
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        edges = pa.Table.from_batches(chunk)
        labelled_edges = edges.drop_null()
        endpoints = np.concatenate([edges["src"].to_numpy(), edges["dst"].to_numpy()])
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        sources, targets = np.split(node_indices, 2)
        seeds, seed_indices = np.unique(
            labelled_edges["seed"].to_numpy(), return_inverse=True
        )
        # Encode (distance, seed) as one sortable integer, so each hop adds `len(seeds)`.
        labels = np.full(len(nodes), _UNREACHED)
        distances = labelled_edges["distance"].to_numpy().astype(np.int64)
        labels[np.searchsorted(nodes, labelled_edges["src"])] = (
            distances * len(seeds) + seed_indices
        )
        improved = labels < _UNREACHED
        while improved.any():
            previous_labels = labels.copy()
            active = improved[sources]
            np.minimum.at(
                labels, targets[active], previous_labels[sources[active]] + len(seeds)
            )
            improved = labels < previous_labels
        reached = labels < _UNREACHED
        distances, seed_indices = np.divmod(labels[reached], len(seeds))
        columns = [nodes[reached], distances.astype(np.int32), seeds[seed_indices]]
        yield pa.record_batch(columns, ["id", "distance", "seed"])


def label_components(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label nodes 0 to `count` - 1 with the smallest node index in their connected component."""
    roots = np.arange(count)
    while (roots[left] != roots[right]).any():
        left, right = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
