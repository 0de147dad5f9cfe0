"""Tests for indexing deadlines on a synthetic reply stream, across restarts and replays."""

import shutil
from datetime import timedelta

from tablecontext.operators.frames import create_local_df
from tablecontext.operators.replies import find_overdue_documents
from tablecontext.streaming.deadlines import (
    DEADLINE_NOTICES,
    DEADLINE_WATCHES,
    get_active_reports,
    start_deadline_stream,
)
from tablecontext.streaming.deliveries import read_file_stream
from tests.support import REPLY_SCHEMA, collect_sorted_rows, utc

ALLOWED_SECONDS = 60


def make_reply_event(offset_seconds, item_id, status=None, kind="document"):
    logged_at = utc(2026, 1, 5) + timedelta(seconds=offset_seconds)
    kind = "status" if status else kind
    return (
        round(offset_seconds * 1e6),
        1,
        logged_at,
        kind,
        item_id,
        item_id,
        None,
        None,
        None,
        status,
    )


# Each entry is a batch of replies and the new notices it is expected to produce.
DELIVERIES = [
    (
        [
            make_reply_event(10, item_id)
            for item_id in ("punctual", "silent", "slow", "vindicated")
        ]
        + [
            make_reply_event(70, "punctual", "completed"),
            make_reply_event(65, "backdated", "completed"),
        ],
        [],
    ),
    (
        [
            make_reply_event(70.000001, "someone", kind="memory"),
            make_reply_event(10, "backdated"),
            make_reply_event(10, "slow"),
        ],
        [
            (item_id, 1, "reported", "pending")
            for item_id in ("silent", "slow", "vindicated")
        ],
    ),
    (
        [
            make_reply_event(99, "slow", "completed"),
            make_reply_event(98, "slow", "errored"),
        ]
        + [make_reply_event(80, "silent", "queued")]
        + [
            make_reply_event(20, "vindicated", "graph_creation"),
            make_reply_event(0, "backdated"),
            make_reply_event(1, "ancient"),
        ],
        [
            ("slow", 2, "corrected", "failed"),
            ("vindicated", 2, "withdrawn", "settled"),
            ("backdated", 1, "reported", "settled"),
            ("ancient", 1, "reported", "pending"),
        ],
    ),
]


def test_overdue_reports_are_emitted_once_and_amended_by_late_replies(
    spark, store, tmp_path, configure
):
    configure({"spark.sql.shuffle.partitions": "2"})
    landing_dir, expected = str(tmp_path / "landing"), []

    def run_stream_and_verify(checkpoint_name):
        replies = read_file_stream(spark, landing_dir, REPLY_SCHEMA)
        query = start_deadline_stream(
            replies, store, str(tmp_path / checkpoint_name), ALLOWED_SECONDS
        )
        query.awaitTermination()
        notices = collect_sorted_rows(
            store.read(DEADLINE_NOTICES), "item_id", "notice_no", "notice", "state"
        )
        assert notices == sorted(expected)
        batch_result = find_overdue_documents(
            spark.read.parquet(landing_dir), ALLOWED_SECONDS
        )
        assert collect_sorted_rows(get_active_reports(store)) == collect_sorted_rows(
            batch_result
        )

    for batch_no, (replies, notices) in enumerate(DELIVERIES):
        create_local_df(spark, replies * 2, REPLY_SCHEMA).coalesce(2).write.parquet(
            landing_dir, "append"
        )
        expected += notices
        run_stream_and_verify("checkpoint")
        shutil.copytree(tmp_path / "checkpoint", tmp_path / f"after-{batch_no}")
    run_stream_and_verify("after-1")


def test_open_deadlines_are_persisted_without_stateful_operators(
    spark, store, tmp_path
):
    landing_dir = str(tmp_path / "landing")
    checkpoint_dir = str(tmp_path / "checkpoint")
    reply_id, _, *rest = make_reply_event(10, "runless")
    for replies in (
        [make_reply_event(10, "silent"), (reply_id, None, *rest)],
        [make_reply_event(99, "fresh")],
    ):
        create_local_df(spark, replies, REPLY_SCHEMA).write.parquet(
            landing_dir, "append"
        )
        reply_stream = read_file_stream(spark, landing_dir, REPLY_SCHEMA)
        query = start_deadline_stream(
            reply_stream, store, checkpoint_dir, ALLOWED_SECONDS
        )
        query.awaitTermination()
        assert not query.lastProgress.stateOperators
    watches = collect_sorted_rows(store.read(DEADLINE_WATCHES), "item_id", "due")
    assert watches == [("fresh", False), ("runless", True), ("silent", True)]
    assert collect_sorted_rows(get_active_reports(store), "item_id") == [
        ("runless",),
        ("silent",),
    ]
