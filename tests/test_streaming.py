"""Streaming output matches batch output regardless of micro-batching, restarts and replays."""

from contextlib import contextmanager
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tablecontext import ContextStore, Options, Table, TablePlan
from tablecontext.operators import replies
from tablecontext.operators.documents import explode_document_lines, table_documents
from tablecontext.operators.frames import create_local_df
from tablecontext.pipelines.storing import store_table
from tablecontext.plans.table import EPISODE, MEMORY
from tablecontext.sinks.store import DOCUMENTS, EDGES, MEMORIES, QUARANTINE
from tablecontext.streaming import progress
from tablecontext.streaming.deliveries import read_file_stream
from tablecontext.streaming.items import start_document_stream, start_memory_stream
from tests.support import REPLIES, REPLY_SCHEMA, collect_sorted_rows, utc

NUMBERS_PLAN = TablePlan("numbers", ["id"])
SMALL_DOC_OPTIONS = Options(batch_size=10, target_bytes=150)


class CrashingStore(ContextStore):
    """Simulates a crash after a micro-batch is committed but before Spark checkpoints it."""

    @contextmanager
    def change(self):
        with super().change() as txn:
            yield txn
        raise InterruptedError("made-up crash")


@pytest.fixture
def arrive(spark, store, tmp_path):
    """Return a function that appends input and runs a stream from its checkpoint until caught up."""

    def append_and_process(df, start_stream, store_cls=ContextStore):
        df.write.mode("append").parquet(str(tmp_path / "inbox"))
        stream_df = read_file_stream(spark, str(tmp_path / "inbox"), df.schema)
        query = start_stream(
            stream_df,
            store=store_cls(spark, store.path),
            checkpoint=str(tmp_path / "state"),
        )
        query.awaitTermination()

    return append_and_process


def test_ordered_micro_batches_match_batch_run_after_replay(spark, store, arrive):
    start_stream = partial(
        start_document_stream, plan=NUMBERS_PLAN, options=SMALL_DOC_OPTIONS
    )
    arrive(spark.range(0, 20), start_stream)
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        arrive(spark.range(20, 30), start_stream, CrashingStore)
    arrive(spark.range(30, 45), start_stream)
    arrive(spark.range(0), start_stream)

    expected = table_documents(Table(NUMBERS_PLAN, spark.range(45)), SMALL_DOC_OPTIONS)
    assert collect_sorted_rows(
        store.read(DOCUMENTS), "id", "text"
    ) == collect_sorted_rows(expected, "id", "text")
    assert collect_sorted_rows(store.read(EDGES), "src") == collect_sorted_rows(
        expected, "id"
    )


def get_stored_numbers(store):
    labels = collect_sorted_rows(
        explode_document_lines(store.read(DOCUMENTS)), "row_no", "label"
    )
    return [int(label.removeprefix("numbers/")) for _, label in labels]


def test_batch_run_between_micro_batches_does_not_drop_or_duplicate_rows(
    spark, store, arrive
):
    start_stream = partial(
        start_document_stream, plan=NUMBERS_PLAN, options=SMALL_DOC_OPTIONS
    )
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        arrive(spark.range(0, 10), start_stream, CrashingStore)
    store_table(store, Table(NUMBERS_PLAN, spark.range(30)), SMALL_DOC_OPTIONS)
    arrive(spark.range(30, 40), start_stream)
    assert get_stored_numbers(store) == list(range(40))


def test_folders_scanned_per_micro_batch_stay_bounded(
    spark, store, tmp_path, monkeypatch
):
    folder_counts = []
    original_scan = store._scan
    input_dir = str(tmp_path / "inbox")
    monkeypatch.setattr(
        store,
        "_scan",
        lambda *args: folder_counts.append(len(args[1])) or original_scan(*args),
    )
    spark.range(0, 9, 1, 9).write.parquet(input_dir)
    stream_df = (
        spark.readStream.schema("id long")
        .option("maxFilesPerTrigger", 1)
        .parquet(input_dir)
    )
    start_document_stream(
        stream_df, NUMBERS_PLAN, store, str(tmp_path / "state")
    ).awaitTermination()
    assert sorted(folder_counts) == [0, *[1] * 18, *[4] * 4]
    assert (
        sorted(get_stored_numbers(store)) == list(range(9)) and folder_counts[-1] == 3
    )


def test_late_episodes_append_after_batch_migration_and_keep_event_time(
    spark, store, arrive
):
    plan = TablePlan("calls", ["id"], layer=EPISODE, time_column="at")
    schema = "id long, at timestamp"
    store_table(
        store, Table(plan, create_local_df(spark, [(1, utc(2025, 6, 1))], schema))
    )
    late_df = create_local_df(spark, [(2, None), (3, utc(2020, 1, 1))], schema)
    arrive(late_df, partial(start_document_stream, plan=plan))
    assert collect_sorted_rows(
        store.read(DOCUMENTS), "doc_index", "row_from", "row_to", "event_end"
    ) == [
        (0, 1, 1, "2025-06-01T00:00:00.000Z"),
        (1, 2, 3, "2020-01-01T00:00:00.000Z"),
    ]


def test_older_revision_does_not_overwrite_newer(spark, store, arrive):
    schema = (
        "revision_id long, changed_at timestamp, deleted boolean, id long, city string"
    )
    day1, day2, day3 = (utc(2026, 1, day) for day in (1, 2, 3))
    null_key_row = (9, day1, False, None, "Nowhere")
    batches = [
        [(2, day2, False, 1, "Rome"), (3, day1, False, 2, "Oslo"), null_key_row],
        [(4, day1, False, 1, "Riga"), (5, day1, False, 2, "Bern"), null_key_row],
        [(6, day3, True, 1, None), (7, day3, True, 3, None)],
    ]
    start_stream = partial(
        start_memory_stream, plan=TablePlan("users", ["id"], layer=MEMORY)
    )
    for batch in batches:
        arrive(create_local_df(spark, batch, schema), start_stream)
    assert collect_sorted_rows(store.read(MEMORIES), "revision_id", "text") == [
        (2, "users/1 is a user in the public dataset. Known details: city: Rome."),
        (5, "users/2 is a user in the public dataset. Known details: city: Bern."),
    ]
    assert collect_sorted_rows(store.read(QUARANTINE), "item_id") == [("9",)]


def test_colliding_keys_are_quarantined_across_micro_batches(spark, store, arrive):
    schema = (
        "revision_id long, changed_at timestamp, deleted boolean, a string, b string"
    )
    start_stream = partial(
        start_memory_stream, plan=TablePlan("users", ["a", "b"], layer=MEMORY)
    )
    for batch in (
        [(1, "a-b", "c"), (2, "x", "y")],
        [(3, "a", "b-c")],
        [(4, "a ", "b-c")],
    ):
        rows = [
            (revision_id, utc(2026, 1, 1), False, *key) for revision_id, *key in batch
        ]
        arrive(create_local_df(spark, rows, schema), start_stream)
    assert collect_sorted_rows(store.read(MEMORIES), "entity") == [("users/x-y",)]
    quarantined_df = store.read(QUARANTINE).selectExpr(
        "item_id", "json_tuple(source_row, 'revision_id')"
    )
    assert collect_sorted_rows(quarantined_df) == [
        ("pg::public.users::memory::a-b-c", n) for n in "134"
    ]


def test_index_progress_handles_polls_arriving_before_ingest_reply(
    spark, store, arrive
):
    log = create_local_df(spark, REPLIES, REPLY_SCHEMA)
    for predicate in ("reply_id >= 10", "reply_id < 4", "reply_id < 12"):
        arrive(log.filter(predicate), progress.start_index_progress_stream)
    expected = replies.summarize_indexing_progress(replies.compute_index_states(log))
    assert collect_sorted_rows(
        store.read(progress.INDEX_PROGRESS)
    ) == collect_sorted_rows(expected)


def test_replies_are_deduplicated_and_counted_by_utc_hour(spark, store, arrive):
    log = create_local_df(spark, REPLIES, REPLY_SCHEMA)
    for batch_df in (log.filter("reply_id >= 3"), log.union(log)):
        arrive(batch_df, progress.start_ingest_count_stream)
    counts = store.read(progress.HOURLY_INGESTS).selectExpr(
        "unix_seconds(hour_start) % 86400 / 3600",
        "call_kind",
        "replies",
        "failed",
        "edges",
    )
    assert collect_sorted_rows(counts) == [
        (9, "document", 6, 1, 5),
        (9, "memory", 1, 0, 0),
        (11, "document", 1, 0, 0),
    ]
