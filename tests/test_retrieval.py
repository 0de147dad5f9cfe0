"""Tests for retrieval against brute force, or by held-out accuracy for approximate and learned methods."""

import math
import random
import unicodedata
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablecontext import ForeignKey, Table, TablePlan
from tablecontext.operators import frames
from tablecontext.operators.frames import create_local_df
from tablecontext.operators.timelines import build_entity_timelines
from tablecontext.plans.table import EPISODE, MEMORY
from tablecontext.retrieval import keyword, learning, tiles, vectors
from tablecontext.retrieval.context import lookup_entity_memories
from tablecontext.retrieval.ranking import (
    get_top_hits,
    fuse_rankings,
    evaluate_rankings,
)
from tablecontext.retrieval.tokens import count_terms
from tablecontext.retrieval.vector_index import VectorIndex
from tests.support import collect_as_dict, collect_sorted_rows, utc

HIT_COLUMNS = ("question_id", "hit_rank", "id")


def reference_tokenize(text):
    runs = groupby(
        (text or "").lower(), lambda char: unicodedata.category(char)[0] in "LN"
    )
    return ["".join(run) for is_term, run in runs if is_term]


def get_expected_hits(question_id, scores, hits=5):
    top_keys = sorted(scores, key=lambda key: (-round(scores[key], 6), key))[:hits]
    return [
        (question_id, rank, key, pytest.approx(scores[key]))
        for rank, key in enumerate(top_keys, 1)
    ]


def reference_bm25(texts, question):
    term_counts = {
        key: Counter(reference_tokenize(text)) for key, text in texts.items()
    }
    avg_doc_length = sum(terms.total() for terms in term_counts.values()) / len(
        term_counts
    )
    scores = Counter()
    for term in set(reference_tokenize(question)):
        matching_docs = {
            key: terms for key, terms in term_counts.items() if term in terms
        }
        idf = math.log(
            1
            + (len(term_counts) - len(matching_docs) + 0.5) / (len(matching_docs) + 0.5)
        )
        for key, terms in matching_docs.items():
            length_norm = 1.2 * (0.25 + 0.75 * terms.total() / avg_doc_length)
            scores[key] += idf * 2.2 * terms[term] / (terms[term] + length_norm)
    return scores


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.text("aZ9_ -.\néİΣß½ǅ\u0301\u200b\xa0дニ😀\x00"), min_size=1
    )
)
def test_tokenizer_extracts_alphanumeric_terms(texts):
    row_indices, terms, counts = count_terms(pa.array(texts, pa.string()))
    expected = Counter(
        (i, term) for i, text in enumerate(texts) for term in reference_tokenize(text)
    )
    assert dict(zip(zip(row_indices, terms.to_pylist()), counts)) == expected


@pytest.fixture(params=[False, True], ids=["few questions", "many questions"])
def either_size(request, monkeypatch):
    """Run with default limits, then with limits that disable broadcasting and partition both sides into strips."""
    if request.param:
        monkeypatch.setattr(keyword, "MAX_BROADCAST_BYTES", -1)
        monkeypatch.setattr(vectors, "MAX_BROADCAST_VALUES", -1)
        monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", -1)
        monkeypatch.setattr(tiles, "RECORD_COST_PER_STRIP", 50)
        monkeypatch.setattr(tiles, "PROBE_COST_PER_STRIP", 10)


@pytest.mark.usefixtures("either_size")
@pytest.mark.parametrize("stored", [False, True], ids=["direct", "stored index"])
def test_keyword_search_matches_brute_force(spark, tmp_path, stored):
    rng = random.Random(3)
    vocabulary = [f"Wört{n}" for n in range(150)]

    def generate_text(num_words):
        return " ".join(
            rng.choices(vocabulary, [1 / (n + 1) for n in range(150)], k=num_words)
        )

    texts = [generate_text(rng.randint(1, 40)) for _ in range(300)]
    texts += ["wört0 wört1"] * 100 + ["", "?!", None]
    questions = [generate_text(rng.randint(1, 8)) for _ in range(120)] + [
        " ".join(vocabulary),
        "unknown",
        "",
        None,
    ]
    documents_df, questions_df = (
        create_local_df(
            spark, [(f"c{i % 2}", i, text) for i, text in enumerate(values)], schema
        )
        for values, schema in (
            (texts, "corpus string, id long, text string"),
            (questions, "corpus string, question_id long, question string"),
        )
    )
    if stored:
        keyword.KeywordIndex.build(documents_df, str(tmp_path / "index"))
        hits_df = keyword.KeywordIndex.load(spark, str(tmp_path / "index")).search(
            questions_df
        )
    else:
        hits_df = keyword.keyword_search(documents_df, questions_df)
    corpora = [
        {key: text for key, text in enumerate(texts) if key % 2 == parity}
        for parity in (0, 1)
    ]
    expected = [
        get_expected_hits(i, reference_bm25(corpora[i % 2], text))
        for i, text in enumerate(questions)
    ]
    assert collect_sorted_rows(hits_df, *HIT_COLUMNS, "score") == [
        hit for question_hits in expected for hit in question_hits
    ]


def create_vector_dfs(spark, record_vectors, question_vectors):
    return (
        create_local_df(
            spark, enumerate(record_vectors), "id long, vector array<double>"
        ).repartition(3),
        create_local_df(
            spark, enumerate(question_vectors), "question_id long, vector array<double>"
        ),
    )


@pytest.mark.usefixtures("either_size")
def test_vector_search_matches_brute_force(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "40"})
    rng = np.random.default_rng(0)
    invalid_vectors = [
        None,
        [],
        [0, 0, 0, 0],
        [1, None, 1, 1],
        [1, math.nan, 1, 1],
        [-math.inf, 1, 1, 1],
    ]
    record_vectors = [
        *rng.integers(1, 9, (300, 4)).tolist(),
        *[[1, 2, 3, 4]] * 150,
        [1, 1],
        [-1, -2],
    ]
    question_vectors = [
        *rng.normal(size=(40, 4)).tolist(),
        [2, 4, 6, 8],
        [1, 0],
        [1, 2, 3],
    ]

    def compute_cosine_similarities(question):
        return {
            key: np.dot(record, question)
            / np.linalg.norm(record)
            / np.linalg.norm(question)
            for key, record in enumerate(record_vectors)
            if len(record) == len(question)
        }

    hits_df = vectors.vector_search(
        *create_vector_dfs(
            spark, record_vectors + invalid_vectors, question_vectors + invalid_vectors
        )
    )
    expected = [
        hit
        for i, question in enumerate(question_vectors)
        for hit in get_expected_hits(i, compute_cosine_similarities(question))
    ]
    assert collect_sorted_rows(hits_df, *HIT_COLUMNS, "score") == expected


@pytest.mark.parametrize(
    ("spread", "most_probed"), [(0.4, 0.3), (100, 1)], ids=["clustered", "noise"]
)
def test_vector_index_has_high_recall(spark, tmp_path, spread, most_probed):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(40, 16))
    points = (
        centroids[rng.integers(40, size=6100)] + rng.normal(0, spread, (6100, 16))
    ).tolist()
    records_df, questions_df = create_vector_dfs(
        spark, [*points[100:], [1, 2], None], [*points[:100], [2, 1]]
    )
    VectorIndex.build(records_df, str(tmp_path))
    index = VectorIndex.load(spark, str(tmp_path))

    approx_hits = set(
        collect_sorted_rows(index.search(questions_df), "question_id", "id")
    )
    exact_hits = set(
        collect_sorted_rows(
            vectors.vector_search(records_df, questions_df), "question_id", "id"
        )
    )
    assert len(approx_hits) == len(exact_hits) == 501
    assert len(approx_hits & exact_hits) >= 0.95 * len(exact_hits)
    assert (
        index.probes(questions_df).count() < most_probed * 100 * index.centres.count()
    )


def test_centroids_scale_with_row_count_per_dimension_and_hits_ignore_partitioning(
    spark, tmp_path
):
    rng = np.random.default_rng(2)
    points = [*rng.normal(size=(900, 8)).tolist(), *rng.normal(size=(36, 5)).tolist()]
    records_df, questions_df = create_vector_dfs(spark, points, points[::20])
    index = VectorIndex.build(records_df, str(tmp_path / "first"))
    repartitioned_index = VectorIndex.build(
        records_df.repartition(5, "id"), str(tmp_path / "second")
    )
    assert Counter(len(row.vector) for row in index.centres.collect()) == {8: 30, 5: 6}
    assert collect_sorted_rows(
        index.search(questions_df), *HIT_COLUMNS
    ) == collect_sorted_rows(repartitioned_index.search(questions_df), *HIT_COLUMNS)


@pytest.fixture(scope="module")
def misleading_vectors(spark):
    """Return candidates and click labels where users open the top keyword hit and the vector ranking is reversed."""
    pairs_df = spark.range(100 * 30).selectExpr(
        "id div 30 - 50 AS question_id", "id % 30 AS id"
    )
    keyword_hits_df = get_top_hits(pairs_df.selectExpr("*", "30D - id AS score"), 30)
    vector_hits_df = get_top_hits(
        pairs_df.filter("id > 0").selectExpr("*", "id / 30 AS score"), 30
    )
    clicks_df = pairs_df.filter("id = 0").selectExpr("question_id", "id AS opened_id")
    return fuse_rankings(keyword_hits_df, vector_hits_df), clicks_df


def test_learned_ranking_outperforms_fusion_on_held_out_questions(misleading_vectors):
    candidates_df, clicks_df = misleading_vectors
    features_df = learning.with_features(candidates_df)
    learned_hits_df = learning.rank_out_of_fold(
        features_df, learning.train_fold_models(features_df, clicks_df)
    )
    metrics_df = evaluate_rankings(
        {"fusion": get_top_hits(candidates_df), "learned": learned_hits_df}, clicks_df
    )
    assert collect_sorted_rows(metrics_df, "questions", "ranking", "hit_rate") == [
        (100, "fusion", 0.0),
        (100, "learned", 1.0),
    ]


def test_fold_models_have_no_label_leakage(misleading_vectors):
    candidates_df, clicks_df = misleading_vectors
    features_df = learning.with_features(candidates_df)
    weights = learning.train_fold_models(
        features_df, clicks_df.filter("pmod(question_id, 5) = 2")
    )
    held_out_hits_df = learning.rank_out_of_fold(features_df, weights).filter(
        "fold = 2"
    )
    fused_hits_df = get_top_hits(candidates_df, decimals=9).filter(
        "pmod(question_id, 5) = 2"
    )
    assert collect_sorted_rows(held_out_hits_df, *HIT_COLUMNS) == collect_sorted_rows(
        fused_hits_df, *HIT_COLUMNS
    )
    assert not np.allclose(weights[0], weights[2])


def test_memory_lookup_requires_exact_collection_match(spark):
    memories_df = create_local_df(
        spark, [("m1", "u:1", "é" * 150)], "id string, collection string, text string"
    )
    questions = enumerate(["u:1", "U:1", "u:1 ", "", None])
    result_df = lookup_entity_memories(
        memories_df,
        create_local_df(spark, questions, "question_id long, collection string"),
    )
    assert collect_as_dict(result_df, "question_id", "snippet") == {
        0: "é" * 140,
        1: None,
        2: None,
    }


def test_entity_timeline_lists_latest_timestamped_episodes(spark):
    users = Table(TablePlan("users", ["id"], layer=MEMORY), spark.range(1, 3))
    plan = TablePlan("calls", ["id"], [ForeignKey(["who"], "users")], EPISODE, "at")
    calls = [
        (1, 1, utc(2025, 1, 2)),
        (2, 1, utc(2025, 1, 1)),
        (3, 1, utc(2025, 1, 1)),
        (4, 1, None),
    ]
    calls_df = spark.createDataFrame(
        [*calls, (5, 9, utc(2025, 1, 1))], "id long, who long, at timestamp"
    )
    active_user, inactive_user = collect_sorted_rows(
        build_entity_timelines(users, Table(plan, calls_df), latest=2)
    )
    assert active_user[:3] == ("users:1", 4, "2025-01-02T00:00:00.000Z")
    assert [line.split()[3] for line in active_user[3].split("\n")[1:]] == [
        "calls/3",
        "calls/1",
    ]
    assert inactive_user[1:3] == (0, None) and inactive_user[3].endswith(
        "none recorded."
    )
