"""Tokenize long texts and count their terms on executors, one Arrow batch at a time.

A document contains thousands of terms. Exploding them into rows is several times more expensive
than using Arrow's string kernels, and counting them then requires a shuffle. The module is pickled
by value, so executors need NumPy and PyArrow but not this package.
"""

from __future__ import annotations

import string
import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_BATCH_BYTES = 4 << 20
# Index entries and the intermediate count arrays are many times larger than the input text.
_MAX_INDEX_BATCH_BYTES = 1 << 20
_ASCII_SEPARATORS = bytes(
    set(range(128)) - set((string.ascii_letters + string.digits).encode())
)
_SEPARATORS_TO_SPACES = bytes.maketrans(
    _ASCII_SEPARATORS, b" " * len(_ASCII_SEPARATORS)
)


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of a few megabytes to bound a task's memory usage."""
    for batch in batches:
        rows_per_slice = max(
            1, batch.num_rows * _MAX_BATCH_BYTES // max(batch.nbytes, 1)
        )
        for start in range(0, batch.num_rows, rows_per_slice):
            yield batch.slice(start, rows_per_slice)


def _split_batches_by_text_size(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches by cumulative rather than mean `text` size, since long texts may be adjacent."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), dtype=np.int64
        )
        slice_starts = np.unique(
            cumulative_bytes // _MAX_INDEX_BATCH_BYTES, return_index=True
        )[1]
        for start, end in pairwise([*slice_starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def split_terms(texts: pa.Array) -> pa.Array:
    """Split each text into its terms, in order. Leading or trailing separators yield an empty token.

    A term is a maximal run of Unicode letters and numbers after lower-casing.
    """
    # Python applies full, locale-independent Unicode case mapping; Arrow's mapping is simpler.
    lowercased = pa.array(
        [(text or "").lower() for text in texts.to_pylist()], texts.type
    )
    normalized = pc.replace_substring_regex(lowercased, r"[^\x00-\x7F\p{L}\p{N}]", " ")
    _, offsets, data = normalized.buffers()
    data = pa.py_buffer(data.to_pybytes().translate(_SEPARATORS_TO_SPACES))
    return pc.ascii_split_whitespace(
        pa.Array.from_buffers(normalized.type, len(normalized), [None, offsets, data])
    )


def count_terms(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray, np.ndarray]:
    """Return the row index, term and count for each distinct term in each text, ordered by row."""
    tokens = split_terms(texts)
    encoded = tokens.flatten().dictionary_encode()
    vocab_size = max(len(encoded.dictionary), 1)
    pair_keys = (
        pc.list_parent_indices(tokens).to_numpy() * vocab_size
        + encoded.indices.to_numpy()
    )
    pair_keys, counts = np.unique(pair_keys, return_counts=True)
    rows, term_codes = np.divmod(pair_keys, vocab_size)
    non_empty = term_codes != pc.index(encoded.dictionary, "").as_py()
    return (
        rows[non_empty],
        pa.DictionaryArray.from_arrays(term_codes[non_empty], encoded.dictionary),
        counts[non_empty],
    )


def build_posting_batches(
    batches: Iterable[pa.RecordBatch], term_filter: pa.Array | None
) -> Iterator[pa.RecordBatch]:
    """Replace `text` with its `length` and emit one row per `term` with its `occurrences`.

    Terms not in `term_filter` only count towards the length. Every text gets a sentinel row with
    an empty term. Its other terms are sorted so that a stored index benefits from prefix encoding.
    """
    for batch in _split_batches_by_text_size(batches):
        rows, terms, counts = count_terms(batch["text"])
        lengths = np.bincount(rows, counts, batch.num_rows).astype(np.int64)
        documents = batch.drop_columns("text").append_column(
            "length", pa.array(lengths)
        )
        if term_filter is not None:
            match_indices = np.flatnonzero(
                pc.is_in(terms.dictionary, term_filter).take(terms.indices)
            )
            rows = rows[match_indices]
            terms = terms.take(match_indices)
            counts = counts[match_indices]
        term_ranks = (
            pc.rank(terms.dictionary).cast(pa.int64()).take(terms.indices).to_numpy()
        )
        order = np.argsort(rows * len(terms.dictionary) + term_ranks)
        rows = rows[order]
        terms = terms.take(order)
        counts = counts[order]
        yield _append_term_columns(
            documents,
            pa.repeat(pa.scalar("", batch["text"].type), len(documents)),
            lengths,
        )
        yield _append_term_columns(
            documents.take(rows), terms.dictionary_decode(), counts
        )


def _append_term_columns(
    texts: pa.RecordBatch, terms: pa.Array, counts: np.ndarray
) -> pa.RecordBatch:
    return texts.append_column("term", terms).append_column(
        "occurrences", pa.array(counts)
    )
