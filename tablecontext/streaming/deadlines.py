"""Report documents that a context store has not indexed in time, from its stream of replies.

A small state row per document is persisted in a store table, along with the reply log's maximum
event time. Each micro-batch re-evaluates the documents it references and those whose deadline that
event time has passed, so a document is reported even if it gets no further replies. There is no
watermark, since late replies always count, and no state is held in memory between micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tablecontext.operators.replies import INDEXING_TIMEOUT_SECONDS
from tablecontext.scratch import scratch_scope
from tablecontext.sinks.store import (
    STREAM_COMPACTION_THRESHOLD,
    ContextStore,
    StoredTable,
)
from tablecontext.streaming.deadline_state import (
    MAX_TIMESTAMP,
    WATCH_KEY,
    WATCH_SCHEMA,
    WITHDRAWN,
    compute_changed_watches,
    extract_watch_updates,
)
from tablecontext.streaming.deliveries import start_foreach_batch

_NOTICE_SCHEMA = (
    "run_id bigint, item_id string, notice_no int, notice string, deadline timestamp, "
    "state string, decided_at timestamp"
)
# Full history of reports, corrections and withdrawals, numbered from 1 for each document.
DEADLINE_NOTICES = StoredTable(
    "deadline_notices", ["run_id", "item_id", "notice_no"], _NOTICE_SCHEMA
)
LATEST_NOTICES = StoredTable(
    "latest_deadline_notices", ["run_id", "item_id"], _NOTICE_SCHEMA
)
DEADLINE_WATCHES = StoredTable("deadline_watches", WATCH_KEY, WATCH_SCHEMA)

_REPLY_LOG = "replies"
_CLOCK_KEY = "deadline clock"


def build_deadline_notices(changed_df: DataFrame) -> DataFrame:
    """Convert `compute_changed_watches` output to a changelog of `find_overdue_documents` results.

    `notice` indicates whether a document was reported, its report was corrected, or its report
    was withdrawn by a poll that was logged before the deadline but arrived late.
    """
    return changed_df.filter("notice IS NOT NULL").selectExpr(
        "run_id",
        "item_id",
        "notice_no",
        "notice",
        "timestamp_micros(deadline) AS deadline",
        f"IF(poll.decided_at = {MAX_TIMESTAMP}, 'pending', IF(poll.failed, 'failed', 'settled')) AS state",
        f"timestamp_micros(nullif(poll.decided_at, {MAX_TIMESTAMP})) AS decided_at",
    )


def start_deadline_stream(
    replies_df: DataFrame,
    store: ContextStore,
    checkpoint_location: str,
    timeout_seconds: float = INDEXING_TIMEOUT_SECONDS,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that upserts deadline notices into the store. Batch replays are idempotent.

    Pending deadlines are committed together with the notices, so they survive a restart. Changing
    `timeout_seconds` only affects replies read after the change.
    """

    def process_batch(updates_df: DataFrame, batch_id: int) -> None:
        (batch_max_time,) = updates_df.selectExpr("max(clock)").first()
        if batch_max_time is None:
            return
        with scratch_scope(), store.change() as txn:
            stored_max_time = txn.marked(_CLOCK_KEY)
            max_event_time = (
                batch_max_time
                if stored_max_time is None
                else max(batch_max_time, stored_max_time)
            )
            changed_df = compute_changed_watches(
                txn.read(DEADLINE_WATCHES, _REPLY_LOG), updates_df, max_event_time
            )
            changed_df = txn.upsert(
                DEADLINE_WATCHES, _REPLY_LOG, changed_df, STREAM_COMPACTION_THRESHOLD
            )
            notices_df = build_deadline_notices(changed_df)
            if not notices_df.isEmpty():
                for table in (DEADLINE_NOTICES, LATEST_NOTICES):
                    txn.upsert(
                        table, _REPLY_LOG, notices_df, STREAM_COMPACTION_THRESHOLD
                    )
            txn.mark(_CLOCK_KEY, max_event_time)

    updates_df = extract_watch_updates(replies_df, timeout_seconds)
    return start_foreach_batch(
        updates_df, process_batch, checkpoint_location, trigger_interval
    )


def get_active_reports(store: ContextStore) -> DataFrame:
    """Return stored reports that have not been withdrawn, in the `find_overdue_documents` schema."""
    return (
        store.read(LATEST_NOTICES)
        .filter(f"notice != '{WITHDRAWN}'")
        .drop("notice_no", "notice")
    )
