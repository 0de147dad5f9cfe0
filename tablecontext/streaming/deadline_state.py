"""Per-document deadline state kept between micro-batches, and the rules for emitting notices.

A watch is a state row holding a document's earliest `deadline` and earliest final `poll` so far.
Both are minimums, so out-of-order and duplicate replies do not affect the result. Timestamps are
microseconds since the Unix epoch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecontext.operators.frames import is_small
from tablecontext.operators.replies import (
    IS_ACCEPTED_DOCUMENT,
    HAS_FAILED_STATUS,
    is_final_poll,
)
from tablecontext.scratch import materialize

# Sentinel for an event that has not occurred. Unlike null, it is greater than any real timestamp.
MAX_TIMESTAMP = 2**63 - 1
REPORTED = "reported"
CORRECTED = "corrected"
WITHDRAWN = "withdrawn"

# `run_key` is the run ID as a non-null string, so that joins also match replies with no run ID.
WATCH_KEY = ["run_key", "item_id"]
WATCH_SCHEMA = (
    "run_key string, item_id string, run_id bigint, deadline bigint, "
    "poll struct<decided_at: bigint, poll_id: bigint, failed: boolean>, "
    "due boolean, notice string, notice_no int"
)

_DOCUMENT_COLUMNS = [*WATCH_KEY, "run_id"]
_NO_POLL_EXPR = f"struct({MAX_TIMESTAMP} AS decided_at, 0L AS poll_id, false AS failed)"
_NOTICE_EXPR = f"""CASE
    WHEN due != coalesce(was.due, false) THEN IF(due, '{REPORTED}', '{WITHDRAWN}')
    WHEN due AND (deadline != was.deadline OR poll.decided_at != was.poll.decided_at
                  OR poll.failed != was.poll.failed) THEN '{CORRECTED}' END"""


def extract_watch_updates(replies_df: DataFrame, timeout_seconds: float) -> DataFrame:
    """Return each reply's event time (`clock`) and its update to the watch for its `item_id`.

    Rows with a null `item_id` only advance the clock.
    """
    event_time = "unix_micros(logged_at)"
    is_final = is_final_poll(require_graph=False)
    deadline = f"{event_time} + {round(timeout_seconds * 1_000_000)}"
    failed = f"coalesce({HAS_FAILED_STATUS}, false)"
    poll = f"struct({event_time} AS decided_at, bigint(reply_id) AS poll_id, {failed} AS failed)"
    return replies_df.filter("logged_at IS NOT NULL").selectExpr(
        "coalesce(string(run_id), '') AS run_key",
        f"IF({IS_ACCEPTED_DOCUMENT} OR {is_final}, nullif(item_id, ''), NULL) AS item_id",
        "bigint(run_id) AS run_id",
        f"IF({IS_ACCEPTED_DOCUMENT}, {deadline}, {MAX_TIMESTAMP}) AS deadline",
        f"IF({is_final}, {poll}, {_NO_POLL_EXPR}) AS poll",
        f"{event_time} AS clock",
    )


def compute_changed_watches(
    watches_df: DataFrame, updates_df: DataFrame, max_event_time: int
) -> DataFrame:
    """Return the watches changed by new updates or expired deadlines, with a nullable `notice`.

    `updates_df` is the output of `extract_watch_updates`.
    """
    is_overdue = f"least(poll.decided_at, {max_event_time}L) > deadline"
    columns = [*_DOCUMENT_COLUMNS, "deadline", "poll"]
    incoming_df = updates_df.filter("item_id IS NOT NULL").select(columns)
    expired_df = watches_df.filter(f"NOT due AND {is_overdue}").select(columns)
    min_aggs = [F.min(name).alias(name) for name in ("deadline", "poll")]
    affected_df = materialize(
        incoming_df.union(expired_df).groupBy(_DOCUMENT_COLUMNS).agg(*min_aggs)
    )
    if is_small(keys_df := affected_df.select(WATCH_KEY)):
        watches_df = watches_df.join(F.broadcast(keys_df), WATCH_KEY, "left_semi")
    previous_df = watches_df.selectExpr(
        *WATCH_KEY, "struct(deadline, poll, due, notice_no) AS was"
    )
    return (
        affected_df.join(previous_df, WATCH_KEY, "left")
        .withColumns(
            {name: F.least(name, f"was.{name}") for name in ("deadline", "poll")}
        )
        .withColumn("due", F.expr(is_overdue))
        .filter(
            "NOT (deadline <=> was.deadline AND poll <=> was.poll AND due <=> was.due)"
        )
        .withColumn("notice", F.expr(_NOTICE_EXPR))
        .withColumn(
            "notice_no", F.expr("coalesce(was.notice_no, 0) + int(notice IS NOT NULL)")
        )
        .drop("was")
    )
