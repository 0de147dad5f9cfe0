"""NumPy scoring kernels that run on executors, one Arrow batch at a time.

The module is pickled by value, so executors need NumPy and PyArrow but not this package.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# BM25 term frequency saturation (k1) and length normalization (b).
BM25_K1 = 1.2
BM25_B = 0.75

_HIT_COLUMNS = ["question_id", "id", "score"]
# Ranking a block of scores allocates about ten temporary arrays of the same size.
MAX_SCORES_PER_BATCH = 400_000


def normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert non-zero vectors of the same dimension to a matrix with L2-normalized rows."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    matrix = flat.astype(np.float64).reshape(len(vectors), -1)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def group_by_cell(
    rows: pa.Table | pa.RecordBatch, *order: str
) -> Iterator[tuple[int, pa.Table]]:
    """Yield each distinct `cell` with its rows, sorted by the `order` columns."""
    rows = pa.table(rows).sort_by([(name, "ascending") for name in ("cell", *order)])
    cells, starts, sizes = np.unique(
        rows["cell"].to_numpy(), return_index=True, return_counts=True
    )
    for cell, start, size in zip(cells.tolist(), starts, sizes, strict=True):
        yield cell, rows.slice(start, size)


def nearest_records(
    batches: Iterable[pa.RecordBatch], probes: pa.Table, hits: int, decimals: int
) -> Iterator[pa.RecordBatch]:
    """Score records by cosine similarity against the questions that probe their cell.

    Yields `question_id`, `id` and `score` for each pair that is in a question's top k for its
    batch and meets the top-k threshold of earlier batches. This is a superset of the true top k.
    """
    questions_by_cell = {
        cell: (rows["question_id"].combine_chunks(), normalize_vectors(rows["vector"]))
        for cell, rows in group_by_cell(probes)
    }
    top_scores = {
        cell: np.full((len(ids), hits), -np.inf)
        for cell, (ids, _) in questions_by_cell.items()
    }
    for batch in batches:
        for cell, records in group_by_cell(batch, "id"):
            if cell not in questions_by_cell:
                continue
            question_ids, query_matrix = questions_by_cell[cell]
            record_ids = records["id"].combine_chunks()
            record_matrix = normalize_vectors(records["vector"])
            step = max(1, MAX_SCORES_PER_BATCH // len(record_matrix))
            for start in range(0, len(query_matrix), step):
                scores = query_matrix[start : start + step] @ record_matrix.T
                rows, columns = update_top_k(
                    scores, top_scores[cell][start : start + step], decimals
                )
                id_columns = [question_ids.take(rows + start), record_ids.take(columns)]
                yield pa.record_batch(
                    [*id_columns, scores[rows, columns]], _HIT_COLUMNS
                )


def best_matches(
    postings: pa.Table, probes: pa.Table, hits: int, decimals: int
) -> Iterator[pa.RecordBatch]:
    """Yield each question's top documents by BM25, given postings and weighted query terms."""
    terms = probes["term"].unique()
    doc_ids = postings["id"].unique().sort()
    offsets, doc_indices, weights = _score_postings(postings, probes, terms, doc_ids)

    probes = probes.sort_by([("question_id", "ascending"), ("term", "ascending")])
    question_ids = probes["question_id"].combine_chunks().dictionary_encode()
    rows = question_ids.indices.to_numpy()
    term_codes = pc.index_in(probes["term"], terms).to_numpy()
    # Bound each block of questions by both its number of scores and the postings it reads.
    cumulative_cost = np.cumsum(
        len(doc_ids) + np.bincount(rows, np.diff(offsets)[term_codes])
    )
    block_starts = np.unique(
        cumulative_cost // MAX_SCORES_PER_BATCH, return_index=True
    )[1]
    for start, end in pairwise([*block_starts, len(cumulative_cost)]):
        block = slice(*np.searchsorted(rows, [start, end]))
        probe_indices, posting_indices = expand_ranges(
            offsets[term_codes[block]], offsets[term_codes[block] + 1]
        )
        flat_indices = (rows[block][probe_indices] - start) * len(
            doc_ids
        ) + doc_indices[posting_indices]
        scores = np.bincount(
            flat_indices, weights[posting_indices], (end - start) * len(doc_ids)
        ).astype(float)
        scores = scores.reshape(-1, len(doc_ids))
        top_docs = top_k_indices(
            np.where(scores > 0, np.rint(scores * 10**decimals), -1), hits
        )
        hit_rows, positions = np.nonzero(np.take_along_axis(scores, top_docs, axis=1))
        top_docs = top_docs[hit_rows, positions]
        columns = [
            question_ids.dictionary.take(start + hit_rows),
            doc_ids.take(top_docs),
            scores[hit_rows, top_docs],
        ]
        yield pa.record_batch(columns, _HIT_COLUMNS)


def _score_postings(
    postings: pa.Table, probes: pa.Table, terms: pa.Array, doc_ids: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each term's start offset, and each posting's index in `doc_ids` and BM25 score.

    Only numeric arrays are sorted, so the tile's ids and terms are never copied.
    """
    term_codes = pc.index_in(postings["term"], terms).fill_null(-1).to_numpy()
    doc_indices = (
        pc.index_in(postings["id"], doc_ids, skip_nulls=True).fill_null(-1).to_numpy()
    )
    term_codes = np.where(doc_indices < 0, -1, term_codes)
    term_stats = probes.take(pc.index_in(terms, probes["term"]))
    idf, mean_length = (
        term_stats[name].to_numpy() for name in ("rarity", "mean_length")
    )
    relative_length = postings["length"].to_numpy() / mean_length[term_codes]
    length_norm = BM25_K1 * (1 - BM25_B + BM25_B * relative_length)
    term_frequency = postings["occurrences"].to_numpy()
    weights = (
        idf[term_codes]
        * (BM25_K1 + 1)
        * term_frequency
        / (term_frequency + length_norm)
    )
    order = np.argsort(term_codes, kind="stable")
    offsets = np.searchsorted(term_codes[order], np.arange(len(terms) + 1))
    return offsets, doc_indices[order], weights[order]


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges, returning the range index and the value of every element."""
    sizes = ends - starts
    range_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_indices,
        np.arange(len(range_indices)) + (ends - np.cumsum(sizes))[range_indices],
    )


def update_top_k(
    scores: np.ndarray, top_scores: np.ndarray, decimals: int
) -> tuple[np.ndarray, np.ndarray]:
    """Update `top_scores` in place and return the positions in `scores` that enter the top k."""
    k = top_scores.shape[1]
    rounded_scores = np.rint(scores * 10**decimals)
    columns = top_k_indices(rounded_scores, k)
    candidate_scores = np.take_along_axis(rounded_scores, columns, axis=1)
    top_scores[:] = np.sort(np.hstack([top_scores, candidate_scores]), axis=1)[:, -k:]
    rows, positions = np.nonzero(candidate_scores >= top_scores[:, :1])
    return rows, columns[rows, positions]


def top_k_indices(rounded_scores: np.ndarray, hits: int) -> np.ndarray:
    """Return the indices of the top integer-valued scores on the last axis; lower indices win ties."""
    width = rounded_scores.shape[-1]
    sort_key = np.arange(width) - rounded_scores * width
    return (
        np.argsort(sort_key)
        if width <= hits
        else np.argpartition(sort_key, hits)[..., :hits]
    )
