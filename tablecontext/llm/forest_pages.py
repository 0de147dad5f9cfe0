"""Executor-side functions for the LSH forest: vector hashing and search within a sorted page."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from tablecontext.llm.arrays import (
    binary_array,
    to_byte_buffer,
    list_array,
    batch_slices,
)

HASH_BITS = 63

_PROJECTION_BATCH_SIZE = 1 << 21
_SCORE_BATCH_SIZE = 1 << 19
# Matrix products round differently from the final sums, by far less than this relative tolerance.
_ROUNDING_TOLERANCE = 1e-9


def hash_vectors(
    batches: Iterable[pa.RecordBatch], trees: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Compute one random-hyperplane hash per tree for each (`id`, `band`, `vector`, `scale`) row.

    Each vector is divided by its scale and padded to unit norm with one extra component, so that
    a larger inner product means a smaller angle (Neyshabur and Srebro, 2015).
    """
    for batch in batches:
        dims = batch["vector"].value_lengths().to_numpy()
        for dim in np.unique(dims).tolist():
            hyperplanes = np.random.default_rng([seed, dim]).standard_normal(
                (dim + 1, 64 * trees)
            )
            same_dim_rows = batch.filter(dims == dim)
            for chunk in batch_slices(
                np.full(len(same_dim_rows), 64 * trees), _PROJECTION_BATCH_SIZE
            ):
                rows = same_dim_rows[chunk]
                offsets = np.arange(chunk.stop - chunk.start + 1)
                values = rows["vector"].flatten().to_numpy()
                scaled = values.reshape(-1, dim) / rows["scale"].to_numpy()[:, None]
                padding = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))
                bits = np.packbits(
                    np.column_stack([scaled, padding]) @ hyperplanes > 0
                ).view(np.uint64)
                yield pa.record_batch(
                    {
                        "id": rows["id"],
                        "band": rows["band"],
                        "size": np.full(len(rows), dim, np.int32),
                        "vector": binary_array(offsets * dim, values),
                        "hashes": list_array(
                            offsets * trees, (bits >> 1).view(np.int64)
                        ),
                    }
                )


def search_pages(
    batches: Iterable[pa.RecordBatch], count: int, min_matches: int
) -> Iterator[pa.RecordBatch]:
    """Yield each probe's top `count` entries in a page, among those sharing a hash prefix with it.

    Uses the longest prefix, up to the probe's `depth`, that matches at least `min_matches` entries.
    Entries that score below the probe's `floor` cannot enter its result and are pruned.
    """
    for batch in batches:
        results = []
        for dim, entries, probes in zip(
            batch["size"], batch["entries"], batch["probes"]
        ):
            entries, probes = entries.values, probes.values
            hashes, ids = (entries.field(name).to_numpy() for name in ("hash", "id"))
            vectors = _decode_vectors(entries, dim.as_py())
            for chunk in batch_slices(
                np.full(len(probes), len(entries) + 64), _SCORE_BATCH_SIZE
            ):
                starts, ends = find_prefix_ranges(hashes, probes[chunk], min_matches)
                results.append(
                    _top_k_by_inner_product(
                        probes[chunk], ids, vectors, starts, ends, count
                    )
                )
        if results:
            yield pa.record_batch(
                list(map(np.concatenate, zip(*results))), ["query", "id", "score"]
            )


def find_prefix_ranges(
    hashes: np.ndarray, probes: pa.StructArray, min_matches: int
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search the sorted `hashes` for the [start, end) range of each probe's matches."""
    probe_hashes, depths = (
        probes.field(name).to_numpy()[:, None] for name in ("hash", "depth")
    )
    prefix_lengths = np.arange(HASH_BITS + 1)
    suffix_masks = np.iinfo(np.int64).max >> prefix_lengths
    starts = np.searchsorted(hashes, probe_hashes & ~suffix_masks)
    ends = np.searchsorted(hashes, probe_hashes | suffix_masks, "right")
    is_eligible = (ends - starts >= min_matches) & (prefix_lengths <= depths)
    longest_prefix = np.arange(len(probe_hashes)), np.maximum(
        is_eligible.sum(axis=1) - 1, 0
    )
    return starts[longest_prefix], ends[longest_prefix]


def _decode_vectors(rows: pa.StructArray, dim: int) -> np.ndarray:
    data, _ = to_byte_buffer(rows.field("vector"))
    return (
        data.view(f"<f{len(data) // len(rows) // dim}")
        .reshape(-1, dim)
        .astype(np.float64)
    )


def _top_k_by_inner_product(
    probes: pa.StructArray, ids, vectors, starts, ends, count: int
) -> tuple[np.ndarray, ...]:
    """Return the top `count` matches for each probe by inner product.

    Candidates are prefiltered with a matrix product, then rescored by summing in component order
    so that identical vectors get identical scores.
    """
    queries = _decode_vectors(probes, vectors.shape[1])
    positions = np.arange(starts.min(), ends.max())
    in_range = (positions >= starts[:, None]) & (positions < ends[:, None])
    approx_scores = np.where(
        in_range, queries @ vectors[starts.min() : ends.max()].T, -np.inf
    )
    thresholds = probes.field("floor").to_numpy()
    if len(positions) > count:
        thresholds = np.maximum(
            thresholds, np.partition(approx_scores, -count, axis=1)[:, -count]
        )
    tolerance = (
        _ROUNDING_TOLERANCE * np.abs(queries).sum(axis=1) * np.abs(vectors).max()
    )
    query_indices, entry_indices = np.nonzero(
        in_range & (approx_scores >= (thresholds - tolerance)[:, None])
    )
    entry_indices = positions[entry_indices]
    scores = np.empty(len(query_indices))
    for chunk in batch_slices(
        np.full(len(query_indices), vectors.shape[1]), _SCORE_BATCH_SIZE
    ):
        scores[chunk] = (
            queries[query_indices[chunk]] * vectors[entry_indices[chunk]]
        ).cumsum(axis=1)[:, -1]
    order = np.lexsort([ids[entry_indices], -scores, query_indices])
    order = order[
        np.arange(len(order)) - np.searchsorted(query_indices, query_indices) < count
    ]
    return (
        probes.field("id").to_numpy()[query_indices[order]],
        ids[entry_indices[order]],
        scores[order],
    )
