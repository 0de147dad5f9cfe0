"""The jobs over the exported shop: against plain SQL, or within bounds where they estimate."""

import inspect
import json
import math
from collections import Counter

import pytest

from tablecontext.jobs import (
    audits,
    catalog,
    definitions,
    graphs,
    migrations,
    rendering,
    retrieval,
    shop,
    uploads,
)
from tablecontext.jobs.plain_sql import list_sql_jobs, load_sql
from tablecontext.sinks.item_folder import ItemFolder
from tablecontext.sinks.store import DOCUMENTS, ContextStore
from tests.support import (
    assert_same_result,
    connect_duckdb,
    collect_as_dict,
    run_checks_concurrently,
    collect_sorted_rows,
)

MODULES = (
    audits,
    catalog,
    definitions,
    graphs,
    migrations,
    rendering,
    retrieval,
    shop,
    uploads,
)


@pytest.fixture(scope="module")
def compared_jobs(request, spark, tiny_dir, tmp_path_factory):
    folders = {name: tmp_path_factory.mktemp(name) for name in list_sql_jobs()}

    def compare(name):
        (job,) = [
            function
            for module in MODULES
            if (function := getattr(module, name, None))
            and function.__module__ == module.__name__
        ]
        stores = "output" in inspect.signature(job).parameters
        result = (
            job(spark, tiny_dir, str(folders[name])) if stores else job(spark, tiny_dir)
        )
        database = connect_duckdb(tiny_dir)
        assert_same_result(result, database.sql(load_sql(name)))
        assert any(folders[name].iterdir()) == stores

    return run_checks_concurrently(request, compare)


def test_written_requests_hold_every_document_once(spark, tiny_dir, tiny_db, tmp_path):
    uploads.document_ingest_batches(spark, tiny_dir, str(tmp_path))
    written = [
        (document["id"], document["text"])
        for (payload,) in spark.read.text(str(tmp_path / "document_requests")).collect()
        for document in json.loads(payload)["documents"]
    ]
    documents = (
        f"SELECT id, text FROM ({load_sql('context_corpus')}) WHERE collection IS NULL"
    )
    assert sorted(written) == sorted(tiny_db.sql(documents).fetchall())
    assert {path.suffix for path in tmp_path.glob("document_requests/part-*")} == {
        ".gz"
    }


def test_the_side_table_lists_each_dangling_link(spark, tiny_dir, tmp_path):
    counts = audits.link_resolution_audit(spark, tiny_dir, str(tmp_path)).filter(
        "dangling > 0"
    )
    listed = spark.read.parquet(str(tmp_path / "dangling_links"))
    key = ["table_name", "column_name"]
    assert collect_sorted_rows(listed.groupBy(*key).count()) == collect_sorted_rows(
        counts, *key, "dangling"
    )


def test_the_size_forecast_is_within_a_tenth(spark, small_dir, small_db):
    lines = load_sql("render_all_tables")
    sizes = f"SELECT table_name, sum(strlen(line) + 1) FROM ({lines}) GROUP BY 1"
    items = f"SELECT table_name, items FROM ({load_sql('corpus_stats')}) WHERE source_rows > 0"
    true_bytes, true_items = (
        dict(small_db.sql(query).fetchall()) for query in (sizes, items)
    )
    forecasts = audits.estimate_migration_size(spark, small_dir).collect()
    assert len(forecasts) == len(shop.TABLES)
    for name, _, row_count, sampled_rows, est_bytes, est_items in forecasts:
        assert sampled_rows <= max(row_count / 10, 5000)
        assert est_bytes == pytest.approx(true_bytes[name], rel=0.1)
        slack = true_items[name] / 10 + math.ceil(row_count / 1000)
        assert est_items == pytest.approx(true_items[name], abs=slack)


def test_link_sketches_are_within_their_bounds(spark, small_dir, small_db):
    counted = f"""SELECT table_name, column_name, histogram(target_label)
                  FROM ({load_sql("shop_links")}) GROUP BY ALL"""
    exact = {
        (table, column): links
        for table, column, links in small_db.sql(counted).fetchall()
    }
    for row in audits.approx_link_fanout(spark, small_dir).collect():
        links = exact.pop((row.table_name, row.column_name))
        assert row.links == sum(links.values())
        assert row.distinct_targets == pytest.approx(len(links), rel=0.05, abs=2)
        assert max(links.values()) - links[row.top_target] <= row.links / 100
        assert abs(row.top_links - links[row.top_target]) <= row.links / 100
    assert not exact


def test_approximate_vector_hits_are_nearly_all_true_ones(spark, medium_dir):
    database = connect_duckdb(medium_dir)
    true_hits = database.sql(load_sql("retrieve_by_vector")).fetchall()
    exact = {(row[0], row[2]): row[3] for row in true_hits}
    found = collect_sorted_rows(retrieval.retrieve_by_vector_approx(spark, medium_dir))
    good = [
        exact.get((question, product)) == pytest.approx(score)
        for question, _, product, score in found
    ]
    assert len(good) == len(exact) and sum(good) >= 0.9 * len(exact)


def test_the_learned_ranking_keeps_up_with_fusion_and_is_repeatable(
    spark, small_dir, tmp_path
):
    hits = collect_sorted_rows(
        retrieval.learn_hybrid_ranking(spark, small_dir, str(tmp_path))
    )
    rates = collect_as_dict(
        spark.read.parquet(str(tmp_path / "ranking_hit_rates")), "ranking", "hit_rate"
    )
    assert rates["learned"] >= rates["fusion"] - 0.05
    assert spark.read.parquet(str(tmp_path / "ranking_models")).count() == 20
    assert hits == collect_sorted_rows(retrieval.learn_hybrid_ranking(spark, small_dir))


def test_learned_vectors_lead_to_the_product_that_the_asker_opened(
    spark, small_dir, small_db
):
    holding = f"""
        SELECT question_id, id FROM agent_questions JOIN (
            SELECT id, unnest(regexp_extract_all(text, '\\nproducts/(\\d+) ', 1))::BIGINT AS product
            FROM ({load_sql("context_corpus")})) ON product = opened_product_id"""
    wanted = set(small_db.sql(holding).fetchall())
    found = set(
        collect_sorted_rows(
            retrieval.retrieve_learned_vectors(spark, small_dir), "question_id", "id"
        )
    )
    assert len(wanted & found) >= 0.6 * len(wanted)


def test_vectors_and_fusion_keep_up_with_keywords_in_a_large_corpus(
    spark, medium_dir, tmp_path
):
    hits = retrieval.retrieve_hybrid_documents(
        spark, medium_dir, str(tmp_path)
    ).collect()
    rates = collect_as_dict(
        spark.read.parquet(f"{tmp_path}/document_hit_rates"), "ranking", "hit_rate"
    )
    assert min(rates["vector"], rates["fusion"]) >= 0.75 * rates["keyword"] > 0.3
    stored = ContextStore(spark, str(tmp_path / "store")).read(DOCUMENTS)
    relations = collect_as_dict(stored, "id", "relations")
    assert set(Counter(hit.question_id for hit in hits).values()) == {5}
    for hit in hits:
        places = filter(None, [hit.keyword_rank, hit.vector_rank])
        assert hit.score == sum(1 / (60 + place) for place in places)
        assert hit.context_ids == ",".join(relations[hit.id])


def test_a_delivery_leaves_every_item_in_the_folder(spark, tiny_dir, tiny_db, tmp_path):
    report = uploads.deliver_to_store(spark, tiny_dir, str(tmp_path))
    items = tiny_db.sql(
        f"SELECT id, text, edge_count FROM ({load_sql('context_corpus')})"
    )
    ids, texts, edges = zip(*items.fetchall())
    delivered = ItemFolder(spark, str(tmp_path / "items")).items()
    assert collect_sorted_rows(delivered, "id", "text") == sorted(zip(ids, texts))
    assert len(list(tmp_path.rglob("*.jsonl"))) < len(ids) / 10
    totals = (
        report.groupBy()
        .sum("accepted", "edges", "relation_errors", "index_settled")
        .first()
    )
    assert totals == (
        len(ids),
        sum(edges),
        0,
        sum("::memory::" not in item for item in ids),
    )


def test_a_job_runs_twice_into_one_folder(spark, tiny_dir, tmp_path):
    first, second = (
        catalog.classify_tables(spark, tiny_dir, str(tmp_path)) for _ in range(2)
    )
    assert (
        collect_sorted_rows(first) == collect_sorted_rows(second)
        and len(list(tmp_path.iterdir())) == 2
    )
