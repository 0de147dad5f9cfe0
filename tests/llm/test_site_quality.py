"""Test site posteriors against the underlying Gaussian model, and check held-out accuracy."""

from itertools import product
from urllib.parse import urlsplit

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablecontext.llm import jobs
from tablecontext.llm.classifier import fit_classifiers, predict_log_odds
from tablecontext.llm.site_quality import (
    classify_pages,
    classify_quality,
    parse_site,
    compute_site_statistics,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def undecided(spark):
    empty_df = documents(spark, [])
    return fit_classifiers(
        empty_df, empty_df.selectExpr("doc_id", "1 AS good"), ["good"]
    )["good"]


def test_recovers_variance_components(spark):
    rng = np.random.default_rng(0)
    paths = rng.integers(0, 2000, 20_000)
    effects = rng.normal(0, 0.06, 400)[paths // 5] + rng.normal(0, 0.03, 2000)[paths]
    probs = 0.5 + effects + rng.normal(0, 0.05, len(paths))
    log_odds = np.log(probs / (1 - probs))
    rows = zip((paths // 5).tolist(), (paths % 5).tolist(), log_odds.tolist())
    log_odds_df = spark.createDataFrame(rows, ["host", "path", "odds"]).withColumn(
        "even", F.lit(0.0)
    )
    (constant_stats, stats), _ = compute_site_statistics(log_odds_df, ["even", "odds"])
    assert stats == pytest.approx((0.5, 0.06**2, 0.03**2, 0.05**2), rel=0.15)
    assert constant_stats[:3] == (0.5, 0, 0)


def test_site_posterior_matches_gaussian_model_and_shifts_ambiguous_scores(
    spark, undecided
):
    sites = [
        ("fine", "a", 30, 1),
        ("fine", None, 9, 3),
        ("spam", "a", 2, 25),
        (None, "b", 0, 1),
    ]
    sites += [("spam", "b", 6, 6), ("new", "a", 0, 0)]
    rows = [
        (host, path, text)
        for host, path, n_good, n_bad in sites
        for text in ["doubtful", *["good"] * n_good, *["bad"] * n_bad]
    ]
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    docs = spark.createDataFrame(
        rows_with_ids, "doc_id long, host string, path string, text string"
    )
    classifier = undecided._replace(markers={"good": 2.0, "bad": -2.0})
    scored_df = classify_quality(
        docs, F.col("host"), F.col("path"), classifier, undecided
    )
    log_odds_df = scored_df.selectExpr(
        "host", "path", "ln(quality_text / (1 - quality_text)) AS odds"
    )
    ((stats,), _), scored_rows = (
        compute_site_statistics(log_odds_df, ["odds"]),
        scored_df.orderBy("doc_id").collect(),
    )

    same_host, same_path = np.array(
        [[[a[:n] == b[:n] for a in rows] for b in rows] for n in (1, 2)]
    )
    site_cov = stats.hosts * same_host + stats.paths * same_path
    total_cov = site_cov + stats.documents * np.eye(len(rows))
    deviations = np.array([row.quality_text for row in scored_rows]) - stats.mean
    for i, row in enumerate(scored_rows):
        others = np.arange(len(rows)) != i
        shift = site_cov[i, others] @ np.linalg.solve(
            total_cov[others][:, others], deviations[others]
        )
        assert row.quality_path == pytest.approx(stats.mean + shift)
    ambiguous_scores = {
        (r.host, r.path): r.quality for r in scored_rows if r.quality_text == 0.5
    }
    assert (
        ambiguous_scores["spam", "a"]
        < ambiguous_scores[None, "b"]
        < 0.5
        < ambiguous_scores["fine", "a"]
    )
    assert ambiguous_scores["new", "a"] == pytest.approx(0.5)


def test_untrained_classifier_gives_neutral_scores_for_edge_cases(spark, undecided):
    texts = [*EDGE_CASE_TEXTS, generate_prose(0, 30_000)]
    docs = with_clashing_columns(
        documents(spark, texts, [None] * len(texts), [None] * len(texts))
    )
    args = F.col("source"), F.col("lang"), undecided, undecided
    assert collect_sorted_rows(classify_quality(docs, *args), "kept", "quality") == [
        (True, 0.5)
    ] * len(texts)
    assert classify_quality(documents(spark, []), *args).isEmpty()


def test_every_discriminative_word_is_selected_as_marker(spark):
    words = ["".join(letters) for letters in product("abcdefgé", repeat=3)]
    texts = [f"{i} {' '.join(words[i % 2 :: 2])} neutral" for i in range(40)]
    docs = documents(spark, texts)
    models = fit_classifiers(
        docs, docs.selectExpr("doc_id", "doc_id % 2 AS odd"), ["odd"]
    )
    assert set(models["odd"].markers) == set(words)
    zero_weights = dict.fromkeys(models["odd"].measures, 0.0)
    markers_only_model = models["odd"]._replace(intercept=0.0, measures=zero_weights)
    actual = [
        log_odds
        for _, log_odds in collect_sorted_rows(
            predict_log_odds(documents(spark, words), {"odd": markers_only_model})
        )
    ]
    assert (
        actual == [markers_only_model.markers[word] for word in words]
        and actual[0] < 0 < actual[1]
    )


def test_parse_site_extracts_host_and_top_level_directory(spark):
    urls = [
        "https://WWW.Example.org/news/1?x=2",
        "http://example.org/1",
        "not a url",
        None,
    ]
    sites_df = spark.createDataFrame(zip(urls), "url string").select(
        *parse_site(F.col("url"))
    )
    assert collect_sorted_rows(sites_df) == [
        ("example.org", ""),
        ("example.org", "news"),
        *[(None, None)] * 2,
    ]


def test_ambiguous_page_is_classified_by_its_directory(spark, undecided):
    # Synthetic pages whose markup contains marker words that are not in the visible text.
    word_by_directory = {
        "a.example/news": "good",
        "a.example/ads": "bad",
        "www.b.example/news": "bad",
    }
    pages = [
        (
            f"https://{directory}/{i}",
            f"<script>'</p>good'</script><p class=bad>{word}<!-- bad",
        )
        for directory, majority_word in word_by_directory.items()
        for i, word in enumerate(["doubt<b>ful</b>", *[majority_word] * 8])
    ]
    pages += [
        (None, None),
        ("not a url", "<" * 100_000 + "<p>" * 100_000 + "<style " * 50_000),
    ]
    rows = [(page_id, *page, "extra") for page_id, page in enumerate(pages)]
    pages_df = spark.createDataFrame(
        rows, "page_id long, url string, html string, text string"
    )
    classifier = undecided._replace(markers={"good": 2.0, "bad": -2.0, "doubt": -9.0})
    scored_df = classify_pages(pages_df, classifier, undecided)
    assert (
        collect_sorted_rows(scored_df.filter("host IS NULL"), "quality_text")
        == [(0.5,)] * 2
    )
    assert collect_sorted_rows(
        scored_df.filter("quality_text = 0.5 AND host > ''"), "host", "path", "kept"
    ) == [
        ("a.example", "ads", False),
        ("a.example", "news", True),
        ("b.example", "news", False),
    ]


def test_page_job_extracts_host_for_every_page(spark, small_dir):
    hosts = {
        p["page_id"]: urlsplit(p["url"]).hostname
        for p in read_table_rows(small_dir, "pages")
    }
    scored_rows = jobs.page_quality(spark, small_dir).collect()
    assert sorted((row.page_id, row.host) for row in scored_rows) == [
        (page_id, hosts[page_id].removeprefix("www.")) for page_id in sorted(hosts)
    ]
    assert 0.5 < np.mean([row.kept for row in scored_rows]) < 1


def test_classifiers_are_accurate_on_held_out_documents(spark, small_dir):
    docs, labels = (
        jobs.read_table(spark, small_dir, name) for name in ("documents", "labels")
    )
    models = fit_classifiers(
        docs, labels.filter("doc_id % 4 > 0"), ["quality", "toxic"]
    )
    scored_df = classify_quality(docs, F.col("source"), F.col("lang"), *models.values())
    holdout_df = labels.filter("doc_id % 4 = 0").withColumnRenamed("quality", "good")
    accuracy_exprs = [
        "avg(int(int(quality >= 0.5) = good))",
        "avg(int(int(toxicity > 0.5) = toxic))",
    ]
    assert (
        min(scored_df.join(holdout_df, "doc_id").selectExpr(*accuracy_exprs).first())
        >= 0.95
    )


def test_job_keeps_only_high_quality_non_toxic_documents(spark, small_dir):
    labels = jobs.read_table(spark, small_dir, "labels")
    predictions_df = jobs.quality_classifier(spark, small_dir).select("doc_id", "kept")
    accuracy_expr = "avg(int(kept = (quality = 1 AND toxic = 0)))"
    assert (
        predictions_df.join(labels, "doc_id").selectExpr(accuracy_expr).first()[0]
        > 0.97
    )
