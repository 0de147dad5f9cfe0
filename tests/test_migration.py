"""End-to-end migration tests on the lending library dataset: store, rerun, resume, preview, verify."""

import dataclasses
import json

import pytest

from tablecontext import (
    Declared,
    Migration,
    Options,
    Table,
    TablePlan,
    migrate,
)
from tablecontext.__main__ import main
from tablecontext.operators.audits import check_row_coverage
from tablecontext.operators.profiling import compute_corpus_sizes, summarize_run
from tablecontext.pipelines import migration as migration_module
from tablecontext.pipelines.preview import preview
from tablecontext.pipelines.revising import (
    plan_rerun,
    build_revised_table,
    store_revised_table,
)
from tablecontext.pipelines.storing import store_table
from tablecontext.pipelines.verification import (
    run_probes,
    build_schema_probes,
    count_stored_rows,
)
from tablecontext.plans.table import MEMORY
from tablecontext.sinks.store import (
    DOCUMENTS,
    EDGES,
    MEMORIES,
    PRUNED_ITEMS,
    QUARANTINE,
    ContextStore,
)
from tests.support import make_lending_source, collect_as_dict, collect_sorted_rows, utc

USERS_PLAN = TablePlan("users", ["id"], layer=MEMORY)
REVISION_SCHEMA = (
    "revision_id long, changed_at timestamp, deleted boolean, id long, city string"
)


@pytest.fixture(scope="module")
def lending(spark):
    return Migration(make_lending_source(spark), "public")


@pytest.fixture(scope="module")
def migrated(spark, lending, tmp_path_factory):
    store = ContextStore(spark, str(tmp_path_factory.mktemp("store")))
    lending.run(store)
    return store


def assert_same_corpus(actual, expected):
    assert collect_sorted_rows(actual.items(), "id", "text") == collect_sorted_rows(
        expected.items(), "id", "text"
    )
    assert collect_sorted_rows(actual.edges) == collect_sorted_rows(expected.edges)


def test_each_table_is_stored_in_its_layer(lending, migrated):
    assert collect_sorted_rows(summarize_run(lending.described, migrated.corpus())) == [
        ("public.books", "knowledge", None, 2, 1, 1, 0, 7),
        ("public.loans", "episode", "created_at", 3, 1, 1, 0, 5),
        ("public.members", "memory", None, 2, 1, 0, 2, 2),
        ("public.overdue", "knowledge", None, 0, 1, 0, 0, 0),
        ("public.shelves", "knowledge", None, 2, 1, 1, 0, 3),
        ("public.wishes", "knowledge", None, 1, 1, 1, 0, 5),
        ("total", None, None, 10, 6, 4, 2, 22),
    ]
    assert collect_sorted_rows(count_stored_rows(migrated.corpus())) == [
        ("documents", 10),
        ("edges", 22),
        ("memories", 2),
    ]
    sizes_df = compute_corpus_sizes(migrated.corpus()).filter("table_name = 'members'")
    assert collect_sorted_rows(
        sizes_df, "source_layer", "items", "source_rows", "collections"
    ) == [
        ("memory", 2, 2, 2),
        ("ontology", 1, 0, 0),
    ]


def test_items_include_source_metadata(migrated):
    document = migrated.read(DOCUMENTS, "public.books").first()
    assert document.text.endswith(
        "books/9 - title: Moss.\n"
        "books/10 - title: Tides.; shelf_id: 2; price: 12. Belongs to shelves/2.\n"
    )
    source_metadata = (document.pg_table, document.pg_part, document.pg_database)
    assert source_metadata == ("books", "rows", "context")
    assert document.related_tables == [
        "public.shelves",
        "public.loans",
        "public.wishes",
    ]
    assert collect_sorted_rows(
        migrated.read(MEMORIES), "collection", "entity", "pg_part"
    ) == [
        ("members:1", "members/1", "memory"),
        ("members:2", "members/2", "memory"),
    ]


def test_every_edge_references_a_stored_definition(migrated):
    definition_ids_df = migrated.read(DOCUMENTS, "definitions").selectExpr("id AS dst")
    assert migrated.read(EDGES).join(definition_ids_df, "dst", "left_anti").isEmpty()


def test_rerun_is_idempotent_and_matches_computed_corpus(lending, migrated):
    assert lending.run(migrated) == 2
    assert_same_corpus(migrated.corpus(), lending.corpus())


def test_resume_skips_completed_tables(spark, lending, migrated, store, monkeypatch):
    def fail_on_shelves(store, table, *args):
        if table.plan.name == "shelves":
            raise InterruptedError
        store_table(store, table, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(migration_module, "store_table", fail_on_shelves)
        lending.run(store, tables_at_once=1)
    with pytest.raises(ValueError, match="other options"):
        migrate(
            make_lending_source(spark),
            "public",
            store.path,
            Options(batch_size=5),
            resume=True,
        )

    lending.run(ContextStore(spark, store.path), resume=True)
    resumed_corpus = store.corpus()
    second_run_tables = collect_sorted_rows(
        resumed_corpus.items().filter("run_id = 2"), "source_name"
    )
    assert second_run_tables == [("public.shelves",), ("public.wishes",)]
    assert_same_corpus(resumed_corpus, migrated.corpus())


def test_empty_table_selection_raises(spark):
    with pytest.raises(ValueError, match="no table is selected"):
        Migration(make_lending_source(spark), "public", Options(tables=["Books"]))


def test_invalid_options_raise():
    with pytest.raises(ValueError, match="batch_size"):
        Options(batch_size=0)
    with pytest.raises(TypeError, match="tables"):
        Options(tables="books")


def test_preview_files_match_stored_documents(lending, migrated, tmp_path):
    samples = collect_as_dict(preview(lending, str(tmp_path)), "filename", "text")
    assert {path.name: path.read_text() for path in tmp_path.glob("*.md")} == samples
    assert samples.pop("public.members (memory sample).md").startswith(
        "members/1 is a member"
    )
    assert samples == collect_as_dict(migrated.read(DOCUMENTS), "filename", "text")


def test_preview_prevents_path_traversal_via_table_name(spark, tmp_path):
    table_name = "/../../escaped"
    source = make_lending_source(spark, **{table_name: Declared(spark.range(0))})
    preview(
        Migration(source, "public", Options(tables=[table_name])),
        str(tmp_path / "a" / "b"),
    )
    assert [path.parent.name for path in tmp_path.rglob("*.md")] == ["b"]


def test_probes_report_hits_and_misses(lending, migrated):
    results_df = run_probes(
        migrated.corpus(), build_schema_probes(lending.described, entity_key="99")
    )
    assert collect_sorted_rows(
        results_df, "probe", "hit_rank", "hits", "dirty_hits"
    ) == [
        ("memory", 0, 0, 0),
        *[("relation", rank, 5, 0) for rank in (1, 2, 3)],
    ]
    assert (
        results_df.filter("hit_rank = 1").first().title
        == "public.books (table definition).md"
    )


def test_stale_documents_are_retained_unless_pruned(spark, store):
    plan = TablePlan("n", ["id"])
    single_row_options = Options(batch_size=1)
    store_table(store, Table(TablePlan("other", ["id"]), spark.range(1)))
    store_table(store, Table(plan, spark.range(3)), single_row_options, run_id=1)
    store_table(store, Table(plan, spark.range(2)), single_row_options, run_id=2)
    stored_df = store.read(DOCUMENTS, "public.n")
    assert collect_as_dict(stored_df, "doc_index", "run_id") == {0: 2, 1: 2, 2: 1}

    store_table(
        store, Table(plan, spark.range(2)), single_row_options, run_id=3, prune=True
    )
    assert (store.read(DOCUMENTS).count(), store.read(EDGES).count()) == (3, 3)
    assert collect_sorted_rows(store.read(PRUNED_ITEMS)) == [
        ("pg::public.n::rows::00002", "public.n", 3)
    ]


def test_prune_removes_items_from_previous_layer(spark, store):
    store_table(store, Table(USERS_PLAN, spark.range(2)), Options(emit_memories=False))
    store_table(store, Table(USERS_PLAN, spark.range(2)), prune=True)
    assert collect_sorted_rows(count_stored_rows(store.corpus())) == [
        ("documents", 0),
        ("edges", 0),
        ("memories", 2),
    ]


def test_rows_with_colliding_memory_ids_are_all_quarantined_once(spark, store):
    plan = dataclasses.replace(USERS_PLAN, primary_key=["a", "b"])
    df = spark.createDataFrame(
        [("x-y", "z"), ("x", "y-z "), ("X", "y-z")], "a string, b string"
    )
    for _ in range(2):
        store_table(store, Table(plan, df))
    assert collect_sorted_rows(store.read(MEMORIES), "collection") == [("users:X-y-z",)]
    quarantined_rows = store.read(QUARANTINE).collect()
    assert {row.item_id for row in quarantined_rows} == {
        "pg::public.users::memory::x-y-z"
    }
    assert sorted(json.loads(row.source_row)["a"] for row in quarantined_rows) == [
        "x",
        "x-y",
    ]

    store_table(store, Table(plan, df.filter("a != 'x'")))
    assert store.read(MEMORIES).count() == 2 and store.read(QUARANTINE).isEmpty()


def test_memory_probe_is_skipped_when_memories_are_disabled(lending):
    probes_df = build_schema_probes(lending.described, Options(emit_memories=False))
    assert collect_sorted_rows(probes_df, "probe") == [("relation",)]


def test_revisions_upsert_memories_and_retain_stale_ones(spark, store, tmp_path):
    cities = [(1, "Oslo"), (2, "Rome"), (3, "Bern"), (4, "Le Mans")]
    snapshot = Table(USERS_PLAN, spark.createDataFrame(cities, "id long, city string"))
    earlier_ts = utc(2026, 1, 1)
    later_ts = utc(2026, 1, 2)
    change_log = [
        (11, later_ts, False, 1, "Kyiv"),
        (11, later_ts, False, 1, "Kyiv"),
        (12, earlier_ts, False, 1, "Riga"),
        (13, later_ts, False, 2, "Pisa"),
        (14, later_ts, True, 2, None),
        (15, later_ts, False, 4, "Le  Mans"),
        (16, later_ts, False, 5, "Graz"),
        (17, later_ts, False, None, "Nowhere"),
    ]
    revisions_df = spark.createDataFrame(change_log, REVISION_SCHEMA)

    changes_df = plan_rerun(
        [snapshot],
        [build_revised_table(snapshot, revisions_df)],
        str(tmp_path / "send"),
    )
    change_types = [
        change for _, change in collect_sorted_rows(changes_df, "id", "change")
    ]
    assert change_types == ["changed", "stale", "unchanged", "unchanged", "added"]
    upserts_df = spark.read.parquet(str(tmp_path / "send"))
    assert collect_sorted_rows(upserts_df, "entity") == [("users/1",), ("users/5",)]

    store_table(store, snapshot)
    store_revised_table(store, snapshot, revisions_df, run_id=2)
    revision_ids = [
        revision_id
        for _, revision_id in collect_sorted_rows(
            store.read(MEMORIES), "id", "revision_id"
        )
    ]
    assert revision_ids == [11, None, None, 15, 16]
    assert collect_sorted_rows(store.read(QUARANTINE), "item_id") == [("17",)]


def test_cli_migrates_and_verifies(spark, tiny_dir, tmp_path, capsys):
    extra_args = ["--index", "--tables", "customers", "categories"]
    main(
        [
            str(tmp_path),
            "--parquet",
            tiny_dir,
            "--batch-size",
            "10",
            "--verify",
            *extra_args,
        ]
    )
    assert "What do we know about customer 1?" in capsys.readouterr().out
    documents_df = ContextStore(spark, str(tmp_path)).read(
        DOCUMENTS, "public.categories"
    )
    assert documents_df.selectExpr("max(row_count)").first()[0] == 10
