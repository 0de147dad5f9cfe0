"""Compare stable packing with a recursive reference and check how much an edit rewrites."""

import random

import pytest

from tablecontext import Options, Table, TablePlan
from tablecontext.operators import packing
from tablecontext.operators.corpus import extract_edges
from tablecontext.operators.documents import (
    explode_document_lines,
    build_first_document,
    table_documents,
)
from tablecontext.operators.frames import create_local_df
from tablecontext.operators.payloads import document_requests
from tablecontext.operators.render import render
from tablecontext.pipelines.storing import store_table
from tablecontext.sinks.store import DOCUMENTS, EDGES, PRUNED_ITEMS
from tests.support import collect_as_dict, collect_sorted_rows

SMALL_DOC_OPTIONS = Options(stable_documents=True, target_bytes=300, batch_size=100)
LENGTHS = random.Random(0).choices([1, 5, 40, 350], [20, 20, 5, 1], k=600)
NOTES = {2 * i: "é" * length for i, length in enumerate(LENGTHS)}


@pytest.fixture(autouse=True)
def many_tasks(monkeypatch):
    monkeypatch.setattr(packing, "_MIN_ROWS_PER_RUN", 10)


def create_notes_table(spark, notes):
    return Table(
        TablePlan("t", ["id"]),
        create_local_df(spark, notes.items(), "id long, note string"),
    )


def get_bodies_by_id(documents):
    return {
        doc_id: text.split("\n")[4:-1]
        for doc_id, text in collect_sorted_rows(documents, "id", "text")
    }


def reference_bodies(table):
    def split_rows(rows):
        split_index = min(range(1, len(rows)), key=lambda i: rows[i][1], default=None)
        fits = (
            sum(len(line.encode()) + 1 for _, _, line in rows)
            <= SMALL_DOC_OPTIONS.target_bytes
        )
        if (
            split_index is None
            or fits
            and (rows[split_index][1] + 2**63) / 2**64
            >= 1 / SMALL_DOC_OPTIONS.batch_size
        ):
            return [rows]
        return split_rows(rows[:split_index]) + split_rows(rows[split_index:])

    ranked_rows = collect_sorted_rows(
        render(table, keep={"id": "id", "rank": "xxhash64(id)"}), "id", "rank", "line"
    )
    return {
        f"pg::public.t::rows::key::{chunk[0][0]}": [row[2] for row in chunk]
        for chunk in split_rows(ranked_rows)
    }


@pytest.mark.usefixtures("as_on_a_cluster")
def test_distributed_packing_matches_recursive_reference(spark):
    table = create_notes_table(spark, NOTES)
    documents = table_documents(
        table.with_rows(table.rows.repartition(5)), SMALL_DOC_OPTIONS
    )
    assert get_bodies_by_id(documents) == reference_bodies(table)
    assert documents.filter(
        "coalesce(doc_index, place_in_batch, row_from, row_to) >= 0"
    ).isEmpty()
    assert collect_sorted_rows(
        build_first_document(table, SMALL_DOC_OPTIONS)
    ) == collect_sorted_rows(documents.filter("id LIKE '%::key::0'"))
    assert document_requests(documents).filter("size(ids) > 20").isEmpty()


def test_rerun_rewrites_only_affected_documents_and_files(spark, store):
    before = reference_bodies(create_notes_table(spark, NOTES))
    store_table(store, create_notes_table(spark, NOTES), SMALL_DOC_OPTIONS, run_id=1)
    file_by_id = collect_as_dict(
        store.read(DOCUMENTS, "public.t"), "id", "_metadata.file_name"
    )
    boundary_key = sorted(int(doc_id.rpartition(":")[2]) for doc_id in before)[2]
    edited_table = create_notes_table(
        spark, {k: v for k, v in (NOTES | {31: "new"}).items() if k != boundary_key}
    )
    for run_id in (2, 3):
        store_table(store, edited_table, SMALL_DOC_OPTIONS, run_id)

    after = reference_bodies(edited_table)
    stored_df = store.read(DOCUMENTS)
    changed_ids = {doc_id for doc_id in after if before.get(doc_id) != after[doc_id]}
    assert (
        get_bodies_by_id(stored_df) == after
        and stored_df.count() == len(after)
        and 0 < len(changed_ids) <= 6
    )
    assert collect_as_dict(stored_df, "id", "run_id") == {
        doc_id: 1 + (doc_id in changed_ids) for doc_id in after
    }
    assert collect_sorted_rows(store.read(PRUNED_ITEMS), "id") == sorted(
        zip(before.keys() - after.keys())
    )
    assert collect_sorted_rows(store.read(EDGES)) == collect_sorted_rows(
        extract_edges(stored_df)
    )
    affected_files = {
        file_by_id[doc_id] for doc_id in before if before[doc_id] != after.get(doc_id)
    }
    retained_files = set(
        collect_as_dict(stored_df, "id", "_metadata.file_name").values()
    ) & {*file_by_id.values()}
    assert retained_files and retained_files == {*file_by_id.values()} - affected_files


def test_colliding_or_duplicate_keys_get_distinct_document_ids(spark):
    keys = ["a b", "a  b", " a b", "c", "c", "c", None, "null"]
    df = create_local_df(spark, zip(keys, range(len(keys))), "id string, n int")
    single_row_options = Options(stable_documents=True, target_bytes=1)
    documents = table_documents(Table(TablePlan("t", ["id"]), df), single_row_options)
    assert (
        documents.select("id").distinct().count()
        == explode_document_lines(documents).count()
        == 8
    )
    assert table_documents(
        Table(TablePlan("t", ["id"]), df.limit(0)), single_row_options
    ).isEmpty()
