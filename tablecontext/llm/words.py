"""Split a batch of texts into words and lines, stored as offsets into one UTF-8 byte array.

Words are delimited by ASCII whitespace: the space character, and tab through carriage return.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablecontext.llm.arrays import (
    to_byte_buffer,
    sizes_to_offsets,
    offsets_to_row_indices,
    batch_slices,
    row_sums,
)
from tablecontext.llm.hashing import combine_hashes, hash_spans

# Processing a text takes roughly 20 times its size in memory.
TEXT_BATCH_BYTES = 4 << 20


def words_sql(text_expr: str) -> str:
    """Return SQL that splits a text into words (none for null). Java's `\\s` is ASCII-only."""
    return rf"regexp_extract_all(coalesce({text_expr}, ''), r'\S+', 0)"


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = TEXT_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so each has about `target_bytes` of `text`, or a single oversized text."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        yield from (batch[row_slice] for row_slice in batch_slices(sizes, target_bytes))


class Words(NamedTuple):
    """Word spans: word `i` is `data[starts[i]:ends[i]]`, and `offsets` groups the words by text.

    `bounds` holds the byte offsets of the texts, each of which is followed by a newline.
    """

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def remaining(self) -> np.ndarray:
        """For each word, return the number of words left in its text, including itself."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self.starts))

    def single_spaced(self) -> Words:
        """Normalize whitespace so that each word is followed by exactly one space."""
        data = self.data.copy()
        keep_mask = _is_word_byte(self.data)
        data[self.ends], keep_mask[self.ends] = ord(" "), True
        starts = sizes_to_offsets(self.ends - self.starts + 1)
        return Words(
            data[keep_mask],
            starts[self.offsets],
            starts[:-1],
            starts[1:] - 1,
            self.offsets,
        )


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Split each text into words, treating null as empty. `lower` lowercases ASCII letters only."""
    texts = texts.cast(pa.string()).fill_null("")
    terminated = pc.binary_join_element_wise(
        pc.ascii_lower(texts) if lower else texts, "", "\n"
    )
    data, bounds = to_byte_buffer(terminated)
    word_boundaries = np.flatnonzero(np.diff(_is_word_byte(data), prepend=False))
    starts = word_boundaries[0::2].copy()
    ends = word_boundaries[1::2].copy()
    return Words(data, bounds, starts, ends, np.searchsorted(starts, bounds))


class Lines(NamedTuple):
    """Spans of the non-blank lines. `offsets` groups the lines by text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    word_counts: np.ndarray
    numbers: np.ndarray

    def tally(self, characters: bytes) -> np.ndarray:
        """Count the bytes of each line that are in `characters`, which must exclude whitespace."""
        is_match = np.zeros(256, bool)
        is_match[list(characters)] = True
        positions = np.flatnonzero(is_match[self.data])
        return np.searchsorted(positions, self.ends) - np.searchsorted(
            positions, self.starts
        )

    def repeats(self) -> np.ndarray:
        """Return a mask of the lines that duplicate an earlier line in the same text."""
        keys = combine_hashes(
            hash_spans(self.data, self.starts, self.ends),
            offsets_to_row_indices(self.offsets),
        )
        is_duplicate = np.ones(len(keys), bool)
        is_duplicate[np.unique(keys, return_index=True)[1]] = False
        return is_duplicate

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return row_sums(values, self.offsets)


def split_lines(words: Words) -> Lines:
    """Split the texts on `\\n`. Line numbers are 1-based and include blank lines."""
    ends = np.flatnonzero(words.data == ord("\n"))
    starts = np.concatenate([[0], ends + 1])
    word_counts = np.diff(np.searchsorted(words.starts, starts))
    non_blank = np.flatnonzero(word_counts)
    first_lines = np.searchsorted(starts, words.bounds)
    offsets = np.searchsorted(non_blank, first_lines)
    line_numbers = non_blank - first_lines[offsets_to_row_indices(offsets)] + 1
    return Lines(
        words.data,
        starts[non_blank],
        ends[non_blank],
        offsets,
        word_counts[non_blank],
        line_numbers,
    )


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    return (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
