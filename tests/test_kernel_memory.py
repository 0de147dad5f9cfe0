"""Tests that scoring a tile of postings uses little memory beyond the tile itself."""

import tracemalloc

import numpy as np
import pyarrow as pa

from tablecontext.retrieval import keyword
from tablecontext.retrieval.kernels import best_matches
from tablecontext.retrieval.tokens import build_posting_batches


def test_scoring_avoids_copying_ids_and_bounds_score_memory():
    doc_indices, term_indices = np.divmod(np.arange(200_000), 10)
    ids = pa.array([f"pg::public.order_items::rows::{i:05}" for i in range(20_000)])
    vocabulary = pa.array([f"word{i}" for i in range(10)])
    counts = {"length": doc_indices % 50 + 30, "occurrences": term_indices % 3 + 1}
    postings = pa.table(
        {"id": ids.take(doc_indices), "term": vocabulary.take(term_indices), **counts}
    )
    question_ids = np.arange(200)
    statistics = {"rarity": [1.5] * 200, "mean_length": [55.0] * 200}
    query_terms = pa.table(
        {
            "question_id": question_ids,
            "term": vocabulary.take(question_ids % 10),
            **statistics,
        }
    )

    baseline_arrow_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    peak_arrow_bytes = max(
        pa.total_allocated_bytes() for _ in best_matches(postings, query_terms, 5, 6)
    )
    _, peak_numpy_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_arrow_bytes - baseline_arrow_bytes < postings.nbytes / 4
    assert peak_numpy_bytes < 2 * postings.nbytes


def test_postings_tile_size_is_bounded_in_bytes(spark, monkeypatch):
    def report_tile_size(postings, query_terms, top_k, decimals):
        hit = {"question_id": query_terms["question_id"][:1], "id": postings["id"][:1]}
        return pa.table({**hit, "score": [float(postings.nbytes)]}).to_batches()

    monkeypatch.setattr(keyword, "best_matches", report_tile_size)
    documents = spark.range(20_000).selectExpr(
        "lpad(id, 2000, '0') AS id", "'oak' AS text"
    )
    question = spark.range(1).selectExpr("id AS question_id", "'oak' AS question")
    tile_sizes = [
        hit.score for hit in keyword.keyword_search(documents, question).collect()
    ]
    assert sum(tile_sizes) > 40e6 and max(tile_sizes) < 16e6


def test_indexing_mixed_length_texts_bounds_peak_memory():
    texts = ["oak elm " * 30_000] * 40 + ["ash", None] * 500
    batch = pa.record_batch({"id": range(len(texts)), "text": texts})
    tracemalloc.start()
    postings = pa.Table.from_batches(build_posting_batches([batch, batch[:0]], None))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    totals = postings.group_by("term").aggregate(
        [("id", "count"), ("occurrences", "sum")]
    )
    assert sorted(zip(*totals.to_pydict().values(), strict=True)) == [
        ("", 1040, 2_400_500),
        ("ash", 500, 500),
        ("elm", 40, 1_200_000),
        ("oak", 40, 1_200_000),
    ]
    assert peak_bytes < batch.nbytes
