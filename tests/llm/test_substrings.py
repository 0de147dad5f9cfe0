"""Test substring deduplication against a brute-force sliding-window search."""

import random

import pytest

from tablecontext.llm import jobs
from tablecontext.llm.substrings import (
    remove_repeated_spans,
    find_repeated_spans,
    find_unitigs,
    verify_spans,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_clashing_columns,
    words_of,
)
from tests.support import assert_same_result, collect_sorted_rows


def brute_force_deduplicate(ids, texts, window):
    words_per_doc = list(map(words_of, texts))
    ngrams_per_doc = [
        [tuple(w[i : i + window]) for i in range(len(w) - window + 1)]
        for w in words_per_doc
    ]
    min_doc_ids = {}
    for doc_id, ngrams in zip(ids, ngrams_per_doc):
        for words in ngrams if doc_id is not None else ():
            min_doc_ids[words] = min(min_doc_ids.get(words, doc_id), doc_id)
    for doc_id, words, ngrams in zip(ids, words_per_doc, ngrams_per_doc):
        starts = [
            i
            for i, ngram in enumerate(ngrams)
            if doc_id is not None and min_doc_ids[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window)
        }
        yield doc_id, [
            word for i, word in enumerate(words) if i not in removed_positions
        ], len(removed_positions)


def assert_matches_brute_force(spark, ids, texts, window):
    deduped_rows = remove_repeated_spans(
        documents(spark, texts, ids), window, "removed"
    ).collect()
    actual = [(row.doc_id, words_of(row.text), row.removed) for row in deduped_rows]
    assert sorted(actual, key=str) == sorted(
        brute_force_deduplicate(ids, texts, window), key=str
    )


@pytest.mark.parametrize("window", [1, 4, 11])
def test_matches_brute_force_on_graph_with_branches_and_cycles(
    spark, as_on_a_cluster, window
):
    rng = random.Random(window)
    texts = [
        " ".join(rng.choices("ab", [3, 1], k=rng.randint(0, 60))) for _ in range(80)
    ]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, texts[0]]
    ids = [rng.choice([None, 2**62, *range(-30, 30)]) for _ in texts]
    assert_matches_brute_force(spark, [*ids, ids[0]], [*texts, texts[0]], window)


def test_removes_50_word_but_not_49_word_repeats_even_in_long_texts(spark):
    passage = words_of(generate_prose(0, 200))
    texts = [" ".join(passage), " ".join(["x", *passage[:49], "y"])]
    texts += [f"{generate_prose(1, 60_000)} {' '.join(passage[7:57])} z"]
    texts += [" ".join([*passage[:i], "edit", *passage[i + 1 :]]) for i in range(200)]
    assert_matches_brute_force(spark, range(len(texts)), texts, 50)


def test_repeated_passage_produces_single_span_with_source(spark):
    docs = documents(spark, ["p q a b c d e r", "s a b c d e t"])
    spans_df = find_repeated_spans(docs, 3).drop("text_hash")
    assert collect_sorted_rows(spans_df) == [(1, 1, 6, 0, 2)]


def test_paths_are_compacted_up_to_branch_points(spark):
    paths = [[1, 2, 3, 4, 5, 6], [7, 2, 3, 4, 5, 8], [4, 5, 9]]
    steps = [
        (serial, start, edge, [*path, 0][start + 1])
        for serial, path in enumerate(paths)
        for start, edge in enumerate(path)
    ]
    walks_df = spark.createDataFrame(
        steps, "serial long, start int, edge long, next long"
    )
    assert collect_sorted_rows(
        find_unitigs(walks_df.selectExpr("*", "1 AS walks"))
    ) == [(2, 2), (4, 2)]


def test_verification_rejects_spans_with_different_words(spark):
    candidate_docs = documents(spark, ["a b c", "a x c", "a  b\nc"]).selectExpr(
        "*", "doc_id AS serial"
    )
    spans_df = candidate_docs.selectExpr("serial", "0 AS start", "3 AS end")
    assert collect_sorted_rows(
        verify_spans(candidate_docs, spans_df), "doc_id", "source_id"
    ) == [(2, 0)]


def test_preserves_whitespace_nulls_and_other_columns(spark):
    docs = with_clashing_columns(
        documents(spark, ["a b c", " x\n\na b  c y\t", "a b c", None])
    )
    deduped_df = remove_repeated_spans(docs, 3)
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        (0, "a b c"),
        (1, " x\n\ny\t"),
        (2, ""),
        (3, None),
    ]
    assert deduped_df.columns == docs.columns and collect_sorted_rows(
        deduped_df.drop("text")
    ) == collect_sorted_rows(docs.drop("text"))


def test_empty_input_produces_no_spans(spark):
    assert find_repeated_spans(documents(spark, [])).isEmpty()


def test_job_matches_reference_sql(spark, tiny_dir, tiny_db):
    result = jobs.substring_dedup(spark, tiny_dir)
    assert_same_result(result, tiny_db.sql(jobs.SUBSTRING_DEDUP_SQL))
    assert not result.filter("n_removed BETWEEN 1 AND n_words - 1").isEmpty()
