"""Tests for the array kernels shared by all operators."""

import numpy as np
import pyarrow as pa
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from tablecontext.llm.arrays import pack_integers, batch_slices, unpack_integers
from tablecontext.llm.hashing import hash_spans, window_hashes
from tablecontext.llm.learning import minimize
from tablecontext.llm.steps import collect_in_slices
from tablecontext.llm.words import split_words, words_sql
from tests.llm.support import EDGE_CASE_TEXTS, documents, words_of


def test_hash_spans_matches_xxh64_for_all_lengths():
    data = np.random.default_rng(0).integers(0, 256, 200, np.uint8)
    starts, ends = np.triu_indices(len(data) + 1)
    expected = [
        xxhash.xxh64_intdigest(data[a:b].tobytes(), 42) for a, b in zip(starts, ends)
    ]
    assert hash_spans(data, starts, ends).tolist() == expected


def test_window_hashes_are_position_independent():
    hashes = window_hashes(np.array([5, 6, 7, 5, 6, 7, 6, 5], np.uint64), 3).tolist()
    assert hashes[0] == hashes[3] and len(set(hashes[:6])) == 5


@settings(deadline=None)
@given(st.lists(st.none() | st.text(" \t\n\x0b\r\x1cab\xa0é😀")))
def test_split_words_splits_on_ascii_whitespace_only(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:]).single_spaced()
    actual = [
        words.data[a:b].tobytes().decode() for a, b in zip(words.starts, words.ends)
    ]
    assert actual == [word for text in texts for word in words_of(text)]
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]


def test_words_sql_matches_reference(spark):
    actual = documents(spark, EDGE_CASE_TEXTS).selectExpr(words_sql("text")).collect()
    assert [words for (words,) in actual] == list(map(words_of, EDGE_CASE_TEXTS))


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**64 - 1)))
def test_pack_integers_round_trips(numbers):
    assert (
        unpack_integers(pack_integers(np.array(numbers, np.uint64))).tolist() == numbers
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 50)), st.integers(1, 40))
def test_batch_slices_cover_each_row_once_and_stay_near_budget(sizes, budget):
    batches = [
        sizes[row_slice]
        for row_slice in batch_slices(np.array(sizes, np.int64), budget)
    ]
    assert sum(batches, []) == sizes
    assert all(batch and sum(batch) <= budget + max(batch) for batch in batches)


def test_collect_in_slices_splits_skewed_key_without_losing_rows(spark):
    df = spark.range(3000).selectExpr("IF(id < 1000, -1, id % 100) AS key", "id")
    slices = [
        row.id for row in collect_in_slices(df, ["key"], "id", "id", 50).collect()
    ]
    assert sorted(sum(slices, [])) == list(range(3000)) and max(map(len, slices)) < 100


def test_minimize_converges_on_ill_conditioned_problem():
    scales = np.array([1, 1e2, 1e4])
    optimum = np.array([3.0, -2.0, 0.5])
    solution = minimize(
        lambda x: (scales @ (x - optimum) ** 2, 2 * scales * (x - optimum)), np.zeros(3)
    )
    assert np.allclose(solution, optimum, atol=1e-4)
