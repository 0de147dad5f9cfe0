"""Progress tables updated incrementally from a context store's reply log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablecontext.functions.times import truncate_to_utc_hour
from tablecontext.operators.frames import lookup_join
from tablecontext.operators.replies import (
    compute_index_states,
    summarize_indexing_progress,
    count_ingest_outcomes,
)
from tablecontext.sinks.store import (
    STREAM_COMPACTION_THRESHOLD,
    ContextStore,
    StoredTable,
)
from tablecontext.streaming.deliveries import start_foreach_batch

INDEX_STATES = StoredTable(
    "index_states",
    ["run_id", "item_id"],
    "run_id bigint, item_id string, state string, graph_state string, message string, "
    "accepted_at timestamp, decided_at timestamp",
)
INDEX_PROGRESS = StoredTable(
    "index_progress",
    ["run_id"],
    "run_id bigint, documents bigint, settled bigint, failed bigint, pending bigint, "
    "slow bigint, finished boolean",
)
HOURLY_INGESTS = StoredTable(
    "hourly_ingests",
    ["hour_start", "call_kind"],
    "hour_start timestamp, call_kind string, replies bigint, accepted bigint, failed bigint, "
    "unacknowledged bigint, edges bigint, relation_errors bigint",
)

_REPLY_LOG = "replies"
_MAX_RUNS_IN_FILTER = 1000


def start_index_progress_stream(
    replies: DataFrame, store: ContextStore, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Upsert `INDEX_STATES` and recompute `INDEX_PROGRESS` for the runs in each micro-batch.

    A document's state is a minimum over log timestamps, so it is independent of arrival order.
    States are written sorted by run, so each micro-batch can skip the row groups of other runs.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with store.change() as txn:
            sorted_df = batch_df.sortWithinPartitions("run_id")
            written = txn.upsert(
                INDEX_STATES,
                _REPLY_LOG,
                sorted_df,
                merge_every=STREAM_COMPACTION_THRESHOLD,
            )
            run_states = _filter_to_changed_runs(
                txn.read(INDEX_STATES, _REPLY_LOG), written
            )
            txn.upsert(
                INDEX_PROGRESS,
                _REPLY_LOG,
                summarize_indexing_progress(run_states),
                STREAM_COMPACTION_THRESHOLD,
            )

    return start_foreach_batch(
        compute_index_states(replies), write_batch, checkpoint, every
    )


def start_ingest_count_stream(
    replies: DataFrame, store: ContextStore, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Upsert `HOURLY_INGESTS`, counting each reply once in the hour it was logged."""
    hourly = replies.selectExpr(
        "*", f"{truncate_to_utc_hour('logged_at')} AS hour_start"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with store.change() as txn:
            txn.upsert(
                HOURLY_INGESTS,
                _REPLY_LOG,
                batch_df,
                merge_every=STREAM_COMPACTION_THRESHOLD,
            )

    counts = count_ingest_outcomes(hourly, HOURLY_INGESTS.key)
    return start_foreach_batch(counts, write_batch, checkpoint, every)


def _filter_to_changed_runs(states: DataFrame, updates: DataFrame) -> DataFrame:
    """Filter states to the updated runs, using predicate pushdown for a few and a join for many."""
    runs = updates.select("run_id").distinct()
    run_ids = [run_id for (run_id,) in runs.take(_MAX_RUNS_IN_FILTER + 1)]
    if len(run_ids) > _MAX_RUNS_IN_FILTER:
        return lookup_join(states, runs, "run_id")
    return states.filter(F.col("run_id").isin(run_ids))
