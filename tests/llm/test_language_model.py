"""Tests for the deleted interpolation language model, compared with reference n-gram counts."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablecontext.llm import jobs, ngram_counts
from tablecontext.llm.arrays import unpack_integers
from tablecontext.llm.language_model import fit_mixture_weights, score_documents
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    lower_ascii,
    read_table_rows,
    with_clashing_columns,
    words_of,
)
from tests.support import collect_sorted_rows


def trigrams(text):
    tokens = [0, 0, *words_of(lower_ascii(text)), 1]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def generate_markov_text(seed, num_words):
    """Generate text in which each word is determined by the previous one 90% of the time."""
    rng, state, words = random.Random(seed), 0, []
    for _ in range(num_words):
        state = (7 * state + 1) % 30 if rng.random() < 0.9 else rng.randrange(300)
        words.append(f"W{state}")
    return " ".join(words)


def test_scores_match_reference_counts_with_learned_weights(spark, as_on_a_cluster):
    texts = [
        *(generate_markov_text(seed, 60) for seed in range(150)),
        *EDGE_CASE_TEXTS,
        generate_markov_text(-1, 30_000),
    ]
    ids = [*range(len(texts)), 1, None]
    texts += [texts[1], "w1 w8 unheard"]
    docs = with_clashing_columns(documents(spark, texts, ids))
    scored = score_documents(docs, F.col("doc_id") % 4 > 0, block_bytes=3000)
    train_grams = [
        gram
        for doc_id, text in zip(ids, texts)
        if doc_id and doc_id % 4
        for gram in trigrams(text)
    ]
    counts = Counter(gram[start:] for gram in train_grams for start in range(3))
    contexts = Counter(gram[start:2] for gram in train_grams for start in range(3))
    vocab_size = len({gram[2] for gram in train_grams})

    def log_probability(gram):
        buckets = [(contexts[gram[start:2]].bit_length() + 1) // 2 for start in (1, 0)]
        estimates = [
            counts[gram[start:]] / max(contexts[gram[start:2]], 1)
            for start in (2, 1, 0)
        ]
        return math.log10(scored.weights[*buckets] @ [1 / (vocab_size + 1), *estimates])

    expected = {
        doc_id: sum(map(log_probability, trigrams(text)))
        for doc_id, text in zip(ids, texts)
    }
    rows = scored.scores.collect()
    assert len(rows) == len(ids) and scored.training[1:] == (
        len(train_grams),
        vocab_size,
    )
    assert {row.doc_id: row.score for row in rows} == pytest.approx(expected)
    assert np.allclose(scored.weights.sum(axis=-1), 1)
    assert not scored.weights[0, 0, 2:].any() and not scored.weights[:, 0, 3].any()
    assert scored.weights[6, 1, 2:].sum() > 0.8
    assert all(row.left_out_score == row.score for row in rows if row.held_out)
    counts -= Counter(gram[start:] for gram in trigrams(texts[2]) for start in range(3))
    contexts -= Counter(
        gram[start:2] for gram in trigrams(texts[2]) for start in range(3)
    )
    (left_out_score,) = [row.left_out_score for row in rows if row.doc_id == 2]
    assert left_out_score == pytest.approx(
        sum(map(log_probability, trigrams(texts[2])))
    )


def test_fan_out_limit_bounds_rows_per_block_and_preserves_counts(spark, monkeypatch):
    docs = documents(spark, [generate_markov_text(seed, 60) for seed in range(60)])
    texts = docs.selectExpr("doc_id", "text", "int(doc_id % 3) AS part")
    blocks, _ = ngram_counts.store_blocks(texts, block_bytes=1000)

    def run_exchange():
        counts_df = ngram_counts.exchange_counts(blocks, 2, shards=25)
        rows = counts_df.orderBy("block", "shard").collect()
        totals = [count for row in rows for count in unpack_integers(row.totals)]
        retained = [
            count
            for row in rows
            if row.retained
            for count in unpack_integers(row.retained)
        ]
        max_rows_per_block = max(Counter(row.block for row in rows).values())
        return max_rows_per_block, totals, retained, sum(row.types for row in rows)

    baseline = run_exchange()
    monkeypatch.setattr(ngram_counts, "FAN_OUT", 3)
    assert baseline[0] > 20 and run_exchange() == (3, *baseline[1:])


def test_expectation_maximisation_recovers_known_mixture():
    estimates = np.array([[0.7, 0.1, 0.0], [0.2, 0.8, 0.1], [0.1, 0.1, 0.9]])
    true_weights = np.array([0.5, 0.3, 0.2])
    fitted_weights = fit_mixture_weights(
        estimates, 1e6 * estimates @ true_weights, np.full(3, 1 / 3)
    )
    assert np.allclose(fitted_weights, true_weights, atol=1e-3)


def test_log_probabilities_are_zero_without_training_rows(spark):
    scores = score_documents(
        documents(spark, ["a b", None]), F.lit(False), order=1
    ).scores
    assert collect_sorted_rows(scores) == [
        (0, True, 3, 0, 0.0, 0.0, 0.0),
        (1, True, 1, 0, 0.0, 0.0, 0.0),
    ]


def test_empty_input_returns_no_scores(spark):
    assert score_documents(documents(spark, []), F.lit(True), order=2).scores.isEmpty()


def test_job_counts_are_exact_and_held_out_scores_beat_unigram_baseline(
    spark, small_dir
):
    rows = read_table_rows(small_dir, "documents")
    tokens = {
        row["doc_id"]: [gram[2] for gram in trigrams(row["text"])] for row in rows
    }
    held_out = {
        doc_id for doc_id in tokens if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    counts = Counter(
        token for doc_id in tokens.keys() - held_out for token in tokens[doc_id]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    result = jobs.language_model_scores(spark, small_dir).collect()
    assert len(result) == len(rows) and {row.train_tokens for row in result} == {
        counts.total()
    }
    for row in result:
        token_counts = [counts[token] for token in tokens[row.doc_id]]
        assert row[1:4] == (
            row.doc_id in held_out,
            len(token_counts),
            sum(map(bool, token_counts)),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 0.5) / smoothed_total) for c in token_counts)
        )
    beats_baseline = [row.score > row.base_score for row in result if row.held_out]
    assert sum(beats_baseline) > 0.8 * len(beats_baseline)
