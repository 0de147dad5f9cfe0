"""Tests for source mixing: per-source targets and the properties of pivotal rounding."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tablecontext.llm import jobs
from tablecontext.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from tablecontext.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    with_clashing_columns,
    words_of,
)
from tests.support import collect_sorted_rows


def expected_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sources)}
    targets = {}
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped = [
            source for source in weights if weights[source] * scale > 3 * sizes[source]
        ]
        if not capped:
            return targets | {
                source: weight * scale for source, weight in weights.items()
            }
        for source in capped:
            targets[source] = 3 * sizes[source]
            del weights[source]


def assert_matches_targets(plan):
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in by_source.items()
    }
    for source, target in expected_targets(sizes).items():
        rows = by_source[source]
        actual = {(row.source_size, row.target) for row in rows}
        assert list(actual) == [(sizes[source], pytest.approx(target))]
        assert (
            abs(sum(r.taken for r in rows) - target)
            <= max(r.size for r in rows) / 2 + 0.01
        )
        assert all(abs(r.copies - target / sizes[source]) < 1 for r in rows if r.size)


def test_deep_tree_meets_capped_targets_regardless_of_partitioning(
    spark, as_on_a_cluster
):
    rng = random.Random(0)
    sources = ["hot", "Zoo", "é", "", None, "a", "b"]
    frequencies = [60, 1, 2, 4, 9, 6, 20]
    texts = [*("w " * rng.randint(1, 40) for _ in range(500)), *EDGE_CASE_TEXTS, None]
    docs = documents(
        spark,
        texts,
        sources=[*rng.choices(sources, frequencies, k=len(texts) - 1), "void"],
    )
    weights = assign_cyclic_weights(docs, (1, 2, 3))
    plan = plan_mix(docs, weights, fan_in=5)
    assert_matches_targets(plan.collect())
    assert collect_sorted_rows(plan, "doc_id", "size") == [
        (i, len(words_of(t))) for i, t in enumerate(texts)
    ]
    assert collect_sorted_rows(plan) == collect_sorted_rows(
        plan_mix(docs.repartition(3), weights, fan_in=5)
    )
    assert not plan.filter("target = 3 * source_size AND size > 0").isEmpty()


def test_sampling_rate_is_independent_of_document_size(spark):
    docs = spark.range(8000).selectExpr(
        "id AS doc_id", "repeat('w ', IF(id % 2 = 0, 1, 50)) AS text", "'web' AS source"
    )
    plan = plan_mix(docs, assign_cyclic_weights(docs, [1]), budget=1.3)
    mean_copies = dict(plan.groupBy("size").avg("copies").collect())
    assert mean_copies == pytest.approx({1: 1.3, 50: 1.3}, abs=0.025)
    assert plan.selectExpr("sum(taken)").first()[0] == pytest.approx(
        1.3 * 204_000, abs=25
    )


def test_apply_mix_replicates_whole_rows(spark):
    texts = ["a b", "a b", "c d", "e " * 30_000, " "]
    ids = [1, 1, None, 3, 1]
    docs = with_clashing_columns(
        documents(spark, texts, ids, ["s", "s", None, "unweighted", "s"])
    )
    weights = spark.createDataFrame(
        [("s", 1.0), (None, 1.0)], "source string, weight double"
    )
    mixed = apply_mix(docs, plan_mix(docs, weights))
    assert mixed.columns == docs.columns
    assert Counter(mixed.collect()) == Counter(docs.collect()[:3] * 3)


def test_meets_targets_with_null_or_duplicate_ids(spark, as_on_a_cluster):
    texts = [f"text number {number}" for number in range(300)]
    docs = documents(spark, texts, [None, 7] * 150, ["a", "b"] * 150)
    plan = plan_mix(docs, assign_cyclic_weights(docs, (1, 2, 3)))
    assert_matches_targets(plan.collect())
    assert Counter(row.source for row in apply_mix(docs, plan).collect()) == {
        "a": 100,
        "b": 200,
    }


def test_meets_targets_with_duplicate_rows(spark, as_on_a_cluster):
    texts = ["the same words"] * 300
    ids = [*[None, 7] * 140, *range(100, 120)]
    docs = with_clashing_columns(documents(spark, texts, ids, ["a", "b"] * 150))
    docs = docs.withColumns(
        {name: F.lit(0) for name in ("place", "original", "_block")}
    )
    docs = materialize(
        docs.withColumn("tags", F.expr("map('n', monotonically_increasing_id())"))
    )
    plan = plan_mix(docs, assign_cyclic_weights(docs, (1, 2, 3)))
    assert_matches_targets(plan.collect())
    mixed, repartitioned = (apply_mix(df, plan) for df in (docs, docs.repartition(3)))
    assert mixed.columns == docs.columns
    counts, repartitioned_counts = (
        Counter(df.select("source", "tags.n").collect())
        for df in (mixed, repartitioned)
    )
    assert Counter(source for source, _ in counts.elements()) == {"a": 100, "b": 200}
    assert max(counts.values()) == 2 and counts == repartitioned_counts


def test_single_document_sources_meet_combined_target(spark):
    docs = documents(spark, ["w " * 10] * 200, sources=list(map(str, range(200))))
    plan = plan_mix(docs, assign_cyclic_weights(docs, [1]), budget=0.4)
    assert plan.selectExpr("sum(taken)").first()[0] == 800


def test_empty_input_returns_empty_plan(spark):
    docs = documents(spark, [])
    assert plan_mix(docs, assign_cyclic_weights(docs, [1])).isEmpty()


def test_job_meets_all_targets(spark, small_dir):
    plan = jobs.source_mix(spark, small_dir)
    assert_matches_targets(plan.collect())
    relative_errors = plan.groupBy("source").agg(
        F.expr("abs(sum(taken) / max(target) - 1) AS miss")
    )
    assert max(row.miss for row in relative_errors.collect()) < 0.02
