"""Tests for local personalized PageRank against full-graph power iteration."""

import random
from collections import defaultdict
from itertools import chain, pairwise

import numpy as np
import pytest

from tablecontext.jobs import retrieval
from tablecontext.jobs.plain_sql import load_sql
from tablecontext.operators.frames import create_local_df
from tablecontext.retrieval import pagerank
from tablecontext.retrieval.walks import solve_walks
from tests.support import collect_sorted_rows


def assert_within_tolerance(result_df, labels, links, seeds, count, jump, error):
    node_ids = {label: i for i, label in enumerate(labels)}
    edges = {
        (node_ids[a], node_ids[b])
        for a, b in links
        if a != b and a in node_ids and b in node_ids
    }
    src, dst = np.array(list(edges | {(b, a) for a, b in edges})).T
    degrees = np.bincount(src, minlength=len(labels))
    rankings = defaultdict(list)
    for question_id, rank, label, score in collect_sorted_rows(result_df):
        rankings[question_id].append((-score, label))
        assert rank == len(rankings[question_id]) <= count
    assert rankings and rankings.keys() <= seeds.keys()
    for question_id, seed_labels in seeds.items():
        personalization = scores = np.bincount(
            [node_ids[s] for s in seed_labels], minlength=len(labels)
        ) / len(seed_labels)
        for _ in range(100):
            propagated = np.bincount(dst, scores[src] / degrees[src], len(labels))
            scores = jump * personalization + (1 - jump) * (
                propagated + scores * (degrees == 0)
            )
        lower_bounds, rows = scores - error * degrees - 1e-7, rankings[question_id]
        assert rows == sorted(rows) and not set(seed_labels) & {
            label for _, label in rows
        }
        assert all(
            lower_bounds[node_ids[label]] <= -s <= scores[node_ids[label]] + 1e-7
            for s, label in rows
        )
        lower_bounds[
            [node_ids[label] for label in [*seed_labels, *(label for _, label in rows)]]
        ] = 0
        assert lower_bounds.max() <= (-rows[-1][0] if len(rows) == count else 0)


def test_handles_hubs_self_loops_dangling_links_and_isolated_seeds(spark, monkeypatch):
    monkeypatch.setattr(pagerank, "EDGES_PER_SLICE", 10)
    monkeypatch.setattr(pagerank, "MAX_BROADCAST_ROWS", 20)
    rng = random.Random(0)
    labels = [f"r/{i}" for i in range(123)]
    links = [tuple(rng.choices(labels[:120], k=2)) for _ in range(150)]
    links += [(label, "r/0") for label in labels[:90]]
    links += [
        ("r/0", "r/1"),
        ("r/120", "r/121"),
        ("r/122", "r/122"),
        ("r/122", "absent/1"),
    ]
    seeds = {1: ["r/0"], 2: ["r/5", "r/100", "r/122"], 3: ["r/120"], 4: ["r/122"]}
    graph = pagerank.RecordGraph.build(
        create_local_df(spark, zip(labels * 2), "label string"),
        create_local_df(spark, links, "source_label string, target_label string"),
    )
    assert graph.edges.filter("size(edges) > 25").isEmpty()
    rows = [
        (question_id, label)
        for question_id, seed_labels in seeds.items()
        for label in seed_labels * 2
    ]
    seeds_df = create_local_df(spark, rows, "question_id long, label string")
    params = {"count": 20, "jump": 0.6, "error": 1e-4}
    result_df = graph.closest_records(seeds_df, **params)
    assert_within_tolerance(result_df, labels, links, seeds, **params)
    with pytest.raises(ValueError):
        graph.closest_records(seeds_df, jump=0)


def test_iterations_scale_with_hop_distance_and_skip_converged_questions(
    spark, monkeypatch
):
    """Cover a walk that cycles in a triangle for dozens of steps and one that barely reaches a distant hub."""
    links = [("a", "b"), ("b", "c"), ("c", "a"), *pairwise(["p", "q", "r", "s", "hub"])]
    links += [(f"leaf/{i}", "hub") for i in range(5000)]
    labels = sorted(set(chain(*links)))
    seeds = {1: ["a"], 2: ["p"]}
    edge_counts_per_iteration = []

    def spy_solve_walks(subgraph_df, *args):
        grouped_sizes = subgraph_df.selectExpr(
            "question_id", "size(edges) AS size"
        ).groupBy("question_id")
        edge_counts_per_iteration.append(dict(grouped_sizes.sum("size").collect()))
        return solve_walks(subgraph_df, *args)

    monkeypatch.setattr(pagerank, "solve_walks", spy_solve_walks)
    graph = pagerank.RecordGraph.build(
        create_local_df(spark, zip(labels), "label string"),
        create_local_df(spark, links, "source_label string, target_label string"),
    )
    seeds_df = create_local_df(
        spark, [(1, "a"), (2, "p")], "question_id long, label string"
    )
    params = {"count": 10, "jump": 0.15, "error": 1e-4}
    result_df = graph.closest_records(seeds_df, **params)
    assert_within_tolerance(result_df, labels, links, seeds, **params)
    assert edge_counts_per_iteration == [
        {1: 1, 2: 1},
        {1: 3, 2: 2},
        {1: 7, 2: 4},
        {2: 6},
        {2: 8},
    ]
    assert graph.closest_records(seeds_df.limit(0)).isEmpty()


def test_graph_context_job_ranks_shop_records(spark, tiny_dir, tiny_db):
    def fetch_rows(columns, query_name, sql_suffix=""):
        return tiny_db.sql(
            f"SELECT {columns} FROM ({load_sql(query_name)}) {sql_suffix}"
        ).fetchall()

    links = fetch_rows("source_label, target_label", "row_links")
    tables = ("customers", "categories", "products", "shop_orders")
    keys = {
        table: tiny_db.sql(f"SELECT id FROM {table}").fetchall() for table in tables
    }
    labels = {f"{table}/{key}" for table in tables for (key,) in keys[table]}
    labels = sorted(labels | {source for source, _ in links})
    seed_columns = "question_id, list('products/' || product_id)"
    seeds = fetch_rows(seed_columns, "retrieve_record_lines", "GROUP BY 1")
    result_df = retrieval.rank_graph_context(spark, tiny_dir)
    assert_within_tolerance(result_df, labels, links, dict(seeds), 10, 0.15, 0.00002)


def test_graph_stores_one_node_id_per_edge_and_exact_hub_degrees(spark, monkeypatch):
    monkeypatch.setattr(pagerank, "EDGES_PER_SLICE", 100)
    leaves = [f"leaf/{i}" for i in range(600)]
    links = [(leaf, "hub") for leaf in leaves] + [("hub", leaf) for leaf in leaves[:50]]
    graph = pagerank.RecordGraph.build(
        create_local_df(spark, zip(["hub", *leaves]), "label string"),
        create_local_df(spark, links, "source_label string, target_label string"),
    )
    edges = collect_sorted_rows(
        graph.edges.selectExpr("node", "explode(edges) AS neighbour")
    )
    assert edges == [(1, node_id) for node_id in range(2, 602)] + [
        (node_id, 1) for node_id in range(2, 602)
    ]
    assert collect_sorted_rows(graph.hubs) == [(1, 600)]
