"""Tests for the hash-prefix forest, compared with brute-force search."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tablecontext.llm import hash_forest, jobs
from tablecontext.llm.forest_pages import HASH_BITS, find_prefix_ranges
from tablecontext.llm.hash_forest import build_forest, nearest_neighbours
from tablecontext.operators.frames import create_local_df
from tests.llm.support import read_table_rows
from tests.support import collect_sorted_rows

SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(result, vectors, queries, count):
    neighbours = defaultdict(list)
    for query, rank, vec_id, score in collect_sorted_rows(result):
        assert score == pytest.approx(
            vectors[query] @ vectors[vec_id], rel=1e-12, abs=1e-15
        )
        neighbours[query].append((-score, vec_id))
        assert rank == len(neighbours[query])
    assert all(
        len(neighbours[q]) == count and neighbours[q] == sorted(neighbours[q])
        for q in queries
    )
    hits = 0
    for query in queries:
        order = np.argsort(-(vectors * vectors[query]).sum(axis=1), kind="stable")
        hits += len(
            {*order[order != query][:count]}
            & {vec_id for _, vec_id in neighbours[query]}
        )
    return hits / count / len(queries)


def test_prefix_search_uses_longest_prefix_with_enough_matches():
    hashes = np.array([0b0000, 0b0100, 0b0110, 0b0111, 0b1111]) << (HASH_BITS - 4)
    probes = pa.array(
        [{"hash": hashes[3], "depth": depth} for depth in (HASH_BITS, 1, 0)]
    )
    ranges = [
        np.transpose(find_prefix_ranges(hashes, probes, min_matches)).tolist()
        for min_matches in (0, 3, 9)
    ]
    assert ranges == [[[3, 4], [0, 4], [0, 5]], [[1, 4], [0, 4], [0, 5]], [[0, 5]] * 3]


def test_recall_and_page_size_with_varying_norms_and_duplicates(spark, as_on_a_cluster):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(30, 16))[rng.integers(0, 30, 1500)] + rng.normal(
        0, 0.4, (1500, 16)
    )
    vectors *= rng.uniform(0.5, 2, (1500, 1))
    vectors[::3] = 2 * vectors[0]
    df = create_local_df(spark, enumerate(vectors.tolist()), SCHEMA)
    forest = build_forest(df, trees=12, page_entries=128)
    sizes = [len(page.id) for page in forest.pages.select("entries.id").collect()]
    assert sum(sizes) == 12 * 1500 and max(sizes) < 200
    result = nearest_neighbours(forest, df.filter("vec_id % 20 = 0"), 10)
    assert compute_recall(result, vectors, range(0, 1500, 20), 10) >= 0.9


def test_large_norm_outlier_does_not_disable_pruning(spark, monkeypatch):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(100, 32))
    vectors = centres[rng.integers(0, 100, 6000)] + rng.normal(0, 0.2, (6000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[1] *= 10
    df = create_local_df(spark, enumerate(vectors.tolist()), SCHEMA)
    forest = build_forest(df, trees=8, page_entries=20_000)
    original_visit = hash_forest._visit
    candidate_counts = []
    page_rows = collect_sorted_rows(forest.pages, "band", "tree", "entries.hash")
    pages = {(band, tree): np.array(hashes) for band, tree, hashes in page_rows}

    def visit_spy(forest, probes, count, min_matches):
        for band, tree, probe_hash, depth in collect_sorted_rows(
            probes, "band", "tree", "hash", "depth"
        ):
            probe = pa.array([{"hash": probe_hash, "depth": depth}])
            low, high = find_prefix_ranges(pages[band, tree], probe, min_matches)
            candidate_counts.extend(high - low)
        return original_visit(forest, probes, count, min_matches)

    monkeypatch.setattr(hash_forest, "_visit", visit_spy)
    result = nearest_neighbours(forest, df.filter("vec_id % 100 = 0"), 5)
    assert compute_recall(result, vectors, range(0, 6000, 100), 5) >= 0.9
    assert sum(candidate_counts) < 60 * 6000 / 10


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    valid = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (4, [-1.0, 0.0]),
    ]
    rows = [*valid, (5, [1.0, 1.0, 1.0]), (None, [9.0, 9.0]), *enumerate(invalid, 10)]
    vectors = create_local_df(spark, rows, SCHEMA).selectExpr(
        "*", "0 AS id", "0 AS norm", "0 AS x"
    )
    queries = vectors.filter("vec_id NOT IN (2, 3, 4)")
    result = nearest_neighbours(build_forest(vectors, trees=4), queries, 20)
    assert collect_sorted_rows(result) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, -1.0),
    ]


def test_empty_input_returns_no_neighbours(spark):
    empty_df = create_local_df(spark, [], SCHEMA)
    assert nearest_neighbours(build_forest(empty_df), empty_df, 5).isEmpty()


def test_job_recall_is_at_least_90_percent(spark, medium_dir):
    rows = sorted(
        read_table_rows(medium_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in rows])
    result = jobs.forest_neighbours(spark, medium_dir)
    assert compute_recall(result, vectors, range(0, len(rows), 20), 20) >= 0.9
