"""Test sampled segmentations against brute-force enumeration and the SentencePiece library."""

import math
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from tablecontext.llm import jobs, pieces
from tablecontext.llm.pieces import Lattice, build_vocabulary
from tablecontext.llm.segmentation import decode_segmentations, sample_segmentations
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    read_table_rows,
    tokenizer_path,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows

WEIGHTS = {
    "a": -1.0,
    "b": -1.5,
    "ab": -2.0,
    "ba": -2.2,
    "aba": -3.5,
    " ": -1.0,
    " a": -2.5,
}
PIECES = dict(enumerate(WEIGHTS.items(), 256))
TOY_VOCABULARY = build_vocabulary(PIECES, list(range(256)), 256 + len(PIECES), "")
TEXT = "aba? ab"


@pytest.fixture(scope="module")
def vocabulary():
    return jobs.load_piece_vocabulary()


def enumerate_paths(text):
    if not text:
        return {(): 1.0}
    matches = [(i, *piece) for i, piece in PIECES.items() if text.startswith(piece[0])]
    return {
        (piece_id, *suffix): math.exp(weight) * suffix_weight
        for piece_id, piece, weight in matches or [(ord(text[0]), text[0], 0.0)]
        for suffix, suffix_weight in enumerate_paths(text[len(piece) :]).items()
    }


def path_probabilities(text):
    paths = enumerate_paths(text)
    return {path: weight / sum(paths.values()) for path, weight in paths.items()}


def test_requesting_excess_samples_returns_each_segmentation_once(spark):
    rows = sample_segmentations(
        documents(spark, [TEXT]), TOY_VOCABULARY, samples=100
    ).collect()
    expected = path_probabilities(TEXT)
    assert len(rows) == len(expected) and {row.log_inclusion for row in rows} == {0.0}
    assert {tuple(row.ids): math.exp(row.log_prob) for row in rows} == pytest.approx(
        expected
    )


def test_samples_are_drawn_without_replacement(spark):
    trials = 20_000
    probs = path_probabilities(TEXT)
    paths_by_doc = defaultdict(list)
    docs = spark.range(trials).selectExpr("id AS doc_id", f"'{TEXT}' AS text")
    estimated_probs = Counter()
    for row in (
        sample_segmentations(docs, TOY_VOCABULARY, samples=3)
        .orderBy("sample")
        .collect()
    ):
        paths_by_doc[row.doc_id].append(tuple(row.ids))
        estimated_probs[tuple(row.ids)] += (
            math.exp(row.log_prob - row.log_inclusion) / trials
        )
    assert all(len(set(paths)) == 3 for paths in paths_by_doc.values())
    for (first, second), observed in Counter(
        tuple(paths[:2]) for paths in paths_by_doc.values()
    ).items():
        expected = trials * probs[first] * probs[second] / (1 - probs[first])
        assert abs(observed - expected) < 4.5 * math.sqrt(expected)
    assert estimated_probs == pytest.approx(probs, rel=0.08)


def test_edge_case_and_long_texts_round_trip(spark, vocabulary):
    texts = [*EDGE_CASE_TEXTS, generate_prose(0, 50_000), " " * 100, "1234567890" * 500]
    encoded_df = sample_segmentations(
        with_clashing_columns(documents(spark, texts)), vocabulary
    )
    rows = decode_segmentations(
        encoded_df.withColumn("text", F.lit(1)), vocabulary
    ).collect()
    assert all(row.round_trip and row.text == (texts[row.doc_id] or "") for row in rows)
    assert all(
        math.isfinite(row.log_inclusion) and row.log_inclusion <= 0 for row in rows
    )
    assert Counter(row.doc_id for row in rows) == dict(
        enumerate([1, 1, 2, *[3] * 7, 1])
    )


@pytest.mark.parametrize("long_from, at_once", [(1, 3), (5, 100), (40, 10_000)])
def test_blockwise_log_probs_match_bytewise_log_probs(
    vocabulary, monkeypatch, long_from, at_once
):
    letters = "".join(Random(0).choices("aeinrst", k=900))
    texts = [" " * 700, "an" * 400, "x", "é𝔘" * 60, letters]
    chunks = pa.array(texts).cast(pa.binary())
    trie = vocabulary.trie()
    bytewise_log_probs = Lattice(chunks, vocabulary, trie).log_probs
    monkeypatch.setattr(pieces, "LONG_CHUNK_BYTES", long_from)
    monkeypatch.setattr(pieces, "NODES_AT_ONCE", at_once)
    assert Lattice(chunks, vocabulary, trie).log_probs == pytest.approx(
        bytewise_log_probs, abs=1e-9
    )


def test_long_chunk_samples_match_path_probabilities(monkeypatch):
    monkeypatch.setattr(pieces, "LONG_CHUNK_BYTES", 2)
    lattice = Lattice(
        pa.array([b"bab", b"ababa", b"ab"]), TOY_VOCABULARY, TOY_VOCABULARY.trie()
    )
    trials = 4000
    seeds = np.random.default_rng(0).integers(1 << 63, size=2 * trials, dtype=np.uint64)
    edges, offsets = lattice.sample(np.tile([1, 2], trials), seeds)
    sampled_paths = np.split(edges, offsets[1:-1])
    rng = Random(0)
    completed_paths = [lattice.finish(lattice.starts[1], rng) for _ in range(trials)]
    for text, paths in [
        ("ababa", sampled_paths[::2]),
        ("ab", sampled_paths[1::2]),
        ("ababa", completed_paths),
    ]:
        path_counts = Counter(tuple(lattice.pieces[path].tolist()) for path in paths)
        frequencies = {path: count / trials for path, count in path_counts.items()}
        assert frequencies == pytest.approx(path_probabilities(text), abs=0.025)


def test_very_long_chunks_produce_distinct_samples_that_round_trip(spark, vocabulary):
    docs = documents(
        spark,
        [
            " " * 200_000,
            "an" * 100_000,
            f"{generate_prose(0)} {'-' * 9000} {generate_prose(1)}",
        ],
    )
    rows = sample_segmentations(docs, vocabulary).collect()
    assert len({(row.doc_id, *row.ids) for row in rows}) == 9
    assert all(row.round_trip and -math.inf < row.log_prob < 0 for row in rows)


def test_decoding_handles_nulls_control_ids_and_invalid_utf8(spark, vocabulary):
    invalid_byte_id = int(vocabulary.byte_ids[0xFF])
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([1, None, 2, invalid_byte_id],)], "ids array<int>"
    )
    assert collect_sorted_rows(decode_segmentations(ids_df, vocabulary)) == [
        ("",),
        ("�",),
        (None,),
    ]


def test_samples_depend_on_key_and_seed_but_not_on_partitioning(spark, vocabulary):
    docs = documents(
        spark,
        [generate_prose(0), generate_prose(0), generate_prose(0), generate_prose(1)],
        [1, 1, None, 2],
    )
    baseline, coalesced, reseeded = (
        collect_sorted_rows(sample_segmentations(df, vocabulary, 2, seed))
        for df, seed in [(docs, 0), (docs.coalesce(1), 0), (docs, 1)]
    )
    assert baseline == coalesced != reseeded
    assert len(baseline) == 8 and len({tuple(row[2]) for row in baseline}) == 6


def test_sample_count_can_vary_per_row(spark, vocabulary):
    docs = documents(spark, [generate_prose(0)] * 4, [None, 0, 1, 4]).coalesce(1)
    rows = sample_segmentations(docs, vocabulary, F.col("doc_id")).collect()
    assert Counter(row.doc_id for row in rows) == {1: 1, 4: 4}
    assert sample_segmentations(documents(spark, []), vocabulary).isEmpty()


def test_sentencepiece_decodes_job_output(spark, tiny_dir):
    model = sentencepiece.SentencePieceProcessor(
        model_file=tokenizer_path(jobs.PIECE_MODEL)
    )
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(tiny_dir, "documents")
    }
    rows = jobs.sampled_segmentations(spark, tiny_dir).collect()
    assert len({(row.doc_id, *row.ids) for row in rows}) == len(rows) > 2.9 * len(texts)
    assert all(model.decode(row.ids) == texts[row.doc_id] for row in rows)
    baseline_token_count = sum(len(model.encode(texts[row.doc_id])) for row in rows)
    assert sum(len(row.ids) for row in rows) < 1.1 * baseline_token_count
