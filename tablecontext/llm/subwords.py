"""Texts as bags of hashed subwords, and a linear softmax over their averaged embeddings.

The model is that of Joulin, Grave, Bojanowski and Mikolov (2017). All of this runs inside tasks.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablecontext.llm.arrays import (
    to_byte_buffer,
    list_offsets,
    sizes_to_offsets,
    concat_ranges,
    row_sums,
)
from tablecontext.llm.hashing import combine_hashes

MAX_SUBWORD_LENGTH = 4

_PASSAGES_PER_STEP = 32
_MAX_PASSAGE_LENGTH = 32


class SubwordBags(NamedTuple):
    """Texts as lists of `words`, each of which numbers a list of subword `buckets`.

    `text_offsets` divides the words among the texts, and `word_offsets` the buckets among the
    distinct words, so a word that occurs often is hashed once.
    """

    words: np.ndarray
    text_offsets: np.ndarray
    buckets: np.ndarray
    word_offsets: np.ndarray


def build_subword_bags(texts: pa.Array, buckets: int) -> SubwordBags:
    """Hash the character n-grams of each run of letters, whose two ends count as characters.

    Case, digits, punctuation and the Unicode normal form make no difference. Null is empty.
    """
    split = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
    words = split.flatten().dictionary_encode()
    folded = pc.utf8_lower(pc.utf8_normalize(words.dictionary, "NFD"))
    letters = pc.replace_substring_regex(folded, r"[^\p{L}\p{M}]+", " ")
    framed = pc.binary_join_element_wise(" ", letters, " ", "")
    points = np.frombuffer(
        to_byte_buffer(framed)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    count = len(points)
    points = np.pad(points, (0, MAX_SUBWORD_LENGTH), constant_values=ord(" "))
    is_letter = points != ord(" ")

    hashed = np.empty((count, MAX_SUBWORD_LENGTH), np.int64)
    is_subword = np.empty((count, MAX_SUBWORD_LENGTH), bool)
    hashes = np.zeros(count, np.uint64)
    has_letter = np.zeros(count, bool)
    is_unbroken = np.ones(count, bool)
    for last in range(MAX_SUBWORD_LENGTH):
        hashes = combine_hashes(hashes, points[last : last + count])
        has_letter |= is_letter[last : last + count]
        hashed[:, last], is_subword[:, last] = (
            hashes % buckets,
            has_letter & is_unbroken,
        )
        if last:
            is_unbroken &= is_letter[last : last + count]
    sizes = row_sums(
        is_subword.sum(axis=1), sizes_to_offsets(pc.utf8_length(framed).to_numpy())
    )
    codes = words.indices.to_numpy().astype(np.int64)
    return SubwordBags(
        codes, list_offsets(split), hashed[is_subword], sizes_to_offsets(sizes)
    )


class Network(NamedTuple):
    """`embeddings` has a column per bucket and `output` one per class; both a row per dimension."""

    embeddings: np.ndarray
    output: np.ndarray

    @classmethod
    def untrained(
        cls, dimensions: int, buckets: int, classes: int, seed: int
    ) -> Network:
        """Embeddings start at zero, so a subword that training never saw speaks for no class."""
        output = np.random.default_rng(seed).normal(0, 1, (dimensions, classes))
        return cls(
            np.zeros((dimensions, buckets), np.float32), output.astype(np.float32)
        )

    def bags(self, texts: pa.Array) -> SubwordBags:
        return build_subword_bags(texts, self.embeddings.shape[1])

    def logits(self, bags: SubwordBags) -> tuple[np.ndarray, np.ndarray]:
        """Each text's logits, which sum to 0, and the number of subwords that they average."""
        sizes = row_sums(np.diff(bags.word_offsets)[bags.words], bags.text_offsets)
        by_word = (
            row_sums(row[bags.buckets], bags.word_offsets) for row in self.embeddings
        )
        sums = np.column_stack(
            [row_sums(row[bags.words], bags.text_offsets) for row in by_word]
        )
        logits = np.einsum(
            "td,dc->tc", sums / np.maximum(sizes, 1)[:, None], self.output
        )
        return logits - logits.mean(axis=1, keepdims=True), sizes

    def descend(
        self,
        bags: SubwordBags,
        labels: np.ndarray,
        rate: float,
        rng: np.random.Generator,
    ):
        """One pass of stochastic gradient descent on the cross entropy, in place.

        Whole texts are too easy to teach much, so they are cut into passages of a few words.
        """
        starts, lengths = _sample_passages(bags.text_offsets, rng)
        labels = labels[np.searchsorted(bags.text_offsets, starts, "right") - 1]
        word_sizes = np.diff(bags.word_offsets)
        order = rng.permutation(len(starts))
        for first in range(0, len(order), _PASSAGES_PER_STEP):
            chosen = order[first : first + _PASSAGES_PER_STEP]
            words = bags.words[concat_ranges(starts[chosen], lengths[chosen])]
            buckets = bags.buckets[
                concat_ranges(bags.word_offsets[words], word_sizes[words])
            ]
            sizes = row_sums(word_sizes[words], sizes_to_offsets(lengths[chosen]))
            if len(buckets):
                self._step(buckets, sizes[sizes > 0], labels[chosen][sizes > 0], rate)

    def _step(
        self, buckets: np.ndarray, sizes: np.ndarray, labels: np.ndarray, rate: float
    ):
        """Passages share few subwords but all of the output layer, so its gradient is a mean."""
        starts = sizes_to_offsets(sizes)[:-1]
        sums = [np.add.reduceat(row[buckets], starts) for row in self.embeddings]
        hidden = np.array(sums) / sizes
        errors = softmax(hidden.T @ self.output)
        errors[np.arange(len(labels)), labels] -= 1
        moves = (-rate * self.output @ errors.T / sizes).astype(np.float32)
        self.output[:] -= rate * hidden @ errors / _PASSAGES_PER_STEP
        for row, move in zip(self.embeddings, moves):
            np.add.at(row, buckets, np.repeat(move, sizes))


def softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return weights / weights.sum(axis=-1, keepdims=True)


def _sample_passages(
    text_offsets: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of runs that cover all words, with log-uniform lengths."""
    total = text_offsets[-1]
    drawn = np.cumsum((_MAX_PASSAGE_LENGTH ** rng.random(total)).astype(np.int64))
    cuts = np.union1d(drawn[drawn < total], text_offsets)
    return cuts[:-1], np.diff(cuts)
