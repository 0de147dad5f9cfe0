"""Tests that a rerun writes only the edges that changed."""

from tablecontext import Options, Table, TablePlan
from tablecontext.operators.corpus import extract_edges
from tablecontext.pipelines.storing import store_table
from tablecontext.sinks.store import DOCUMENTS, EDGES
from tests.support import collect_sorted_rows


def test_upsert_syncs_edges_with_documents_and_skips_unchanged_edges(spark, store):
    def upsert_and_get_edge_files(row_count, note, related_tables):
        plan = TablePlan("loans", ["id"], related_tables=related_tables)
        table = Table(
            plan, spark.range(0, row_count, 1, 1).selectExpr("id", f"'{note}' AS note")
        )
        store_table(store, table, Options(target_bytes=1))
        edges = store.read(EDGES)
        assert collect_sorted_rows(edges) == collect_sorted_rows(
            extract_edges(store.read(DOCUMENTS))
        )
        return set(edges.inputFiles())

    initial_files = upsert_and_get_edge_files(3, "a", ["public.members"])
    assert upsert_and_get_edge_files(3, "edited", ["public.members"]) == initial_files

    files_after_insert = upsert_and_get_edge_files(5, "edited", ["public.members"])
    assert (
        files_after_insert > initial_files
        and spark.read.parquet(*files_after_insert - initial_files).count() == 2 * 2
    )

    # One document loses an edge. The four stale documents keep theirs, two in the same files.
    assert (
        upsert_and_get_edge_files(1, "edited", []) > files_after_insert - initial_files
    )
    assert store.read(EDGES).count() == 1 + 4 * 2
