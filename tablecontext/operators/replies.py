"""Derive ingest outcomes and indexing status from context store replies.

A reply log has one row per ingest result or indexing poll: `reply_id`, `run_id`, `logged_at`,
`call_kind`, `sent_id`, `item_id`, `error_text`, `relations_created`, `relations_error` and
`indexing_status`. Duplicate and out-of-order rows do not affect the results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecontext.functions.sql import is_in
from tablecontext.functions.text import has_text
from tablecontext.operators.frames import lookup_join, drop_duplicate_rows

DOCUMENT_CALL = "document"
MEMORY_CALL = "memory"
STATUS_CALL = "status"

FAILED_STATUSES = ("failed", "errored")
INDEX_STATES = ("settled", "failed", "pending")
# Maximum time allowed for the store to index a document.
INDEXING_TIMEOUT_SECONDS = 300

_IS_DOCUMENT = f"call_kind = '{DOCUMENT_CALL}'"
_HAS_RELATION_ERROR = f"({_IS_DOCUMENT} AND {has_text('relations_error')})"
# Memories are sent one per request, so a reply without an id is unambiguous. A document reply
# without an id counts as unacknowledged.
_OUTCOME = f"""CASE WHEN {has_text("error_text")} THEN 'failed'
                    WHEN call_kind = '{MEMORY_CALL}' OR {has_text("item_id")} THEN 'accepted'
                    ELSE 'unacknowledged' END"""

# SQL predicate for replies confirming that the store accepted the document `item_id`.
IS_ACCEPTED_DOCUMENT = f"({_IS_DOCUMENT} AND {_OUTCOME} = 'accepted')"
HAS_FAILED_STATUS = is_in("indexing_status", FAILED_STATUSES)


def final_statuses(require_graph: bool) -> tuple[str, ...]:
    """Return the terminal indexing statuses. A document is searchable during graph creation."""
    return (
        *FAILED_STATUSES,
        "completed",
        *(() if require_graph else ("graph_creation",)),
    )


def is_final_poll(require_graph: bool) -> str:
    """Return a SQL predicate that matches status polls with one of the `final_statuses`."""
    is_final = is_in("indexing_status", final_statuses(require_graph))
    return f"(call_kind = '{STATUS_CALL}' AND {is_final})"


def classify_ingests(replies_df: DataFrame) -> DataFrame:
    """Filter to ingest replies and add their `outcome`: accepted, failed or unacknowledged."""
    ingests_df = replies_df.filter(is_in("call_kind", [DOCUMENT_CALL, MEMORY_CALL]))
    return ingests_df.selectExpr("*", f"{_OUTCOME} AS outcome")


def count_ingest_outcomes(
    replies_df: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Count outcomes, created edges and relation errors per group. Supports streaming input."""
    outcomes_df = classify_ingests(replies_df).selectExpr(
        *dict.fromkeys(["reply_id", "run_id", *group_columns]),
        "outcome",
        f"IF({_IS_DOCUMENT}, coalesce(relations_created, 0), 0) AS edges",
        f"{_HAS_RELATION_ERROR} AS relation_error",
    )
    return (
        drop_duplicate_rows(outcomes_df)
        .groupBy(*group_columns)
        .agg(
            F.count("*").alias("replies"),
            *_count_by_value("outcome", ["accepted", "failed", "unacknowledged"]),
            F.sum("edges").alias("edges"),
            F.count_if("relation_error").alias("relation_errors"),
        )
    )


def find_ingest_errors(replies_df: DataFrame) -> DataFrame:
    """Return the distinct ingest replies that report an item or relation error."""
    errors_df = classify_ingests(replies_df).filter(
        f"outcome = 'failed' OR {_HAS_RELATION_ERROR}"
    )
    return errors_df.drop("indexing_status").distinct()


def compute_index_states(replies_df: DataFrame) -> DataFrame:
    """Compute the indexing state per run and accepted document. Supports streaming input.

    `state` is pending until the first poll with a terminal status sets it to settled or failed,
    at `decided_at`. `graph_state` is the same but also requires graph creation to finish.
    `message` holds the failure reason, and `accepted_at` is the earliest acceptance time.
    """
    poll_struct = f"""struct(
        logged_at, reply_id, IF({HAS_FAILED_STATUS}, 'failed', 'settled') AS state,
        IF({HAS_FAILED_STATUS}, coalesce(nullif(error_text, ''), 'unknown error'), NULL)
            AS message)"""
    is_final = is_final_poll(False)
    is_graph_final = is_final_poll(True)
    return (
        replies_df.filter(f"item_id != '' AND ({IS_ACCEPTED_DOCUMENT} OR {is_final})")
        .groupBy("run_id", "item_id")
        .agg(
            F.expr(f"min(IF({IS_ACCEPTED_DOCUMENT}, logged_at, NULL)) AS accepted_at"),
            F.expr(f"min(IF({is_final}, {poll_struct}, NULL)) AS deciding"),
            F.expr(f"min(IF({is_graph_final}, {poll_struct}, NULL)) AS deciding_graph"),
        )
        .filter("accepted_at IS NOT NULL")
        .selectExpr(
            "run_id",
            "item_id",
            "coalesce(deciding.state, 'pending') AS state",
            "coalesce(deciding_graph.state, 'pending') AS graph_state",
            "deciding.message",
            "accepted_at",
            "deciding.logged_at AS decided_at",
        )
    )


def find_overdue_documents(
    replies_df: DataFrame, timeout_seconds: float = INDEXING_TIMEOUT_SECONDS
) -> DataFrame:
    """Return the documents still pending at their `deadline`, with `state` and `decided_at`.

    The latest `logged_at` in the log serves as the current time. `streaming.deadlines` maintains
    the same result incrementally.
    """
    (max_logged_micros,) = replies_df.selectExpr("max(unix_micros(logged_at))").first()
    deadline = F.unix_micros("accepted_at") + round(timeout_seconds * 1_000_000)
    pending_until = F.coalesce(F.unix_micros("decided_at"), F.lit(max_logged_micros))
    overdue_df = compute_index_states(replies_df).filter(pending_until > deadline)
    return overdue_df.select(
        "run_id",
        "item_id",
        F.timestamp_micros(deadline).alias("deadline"),
        "state",
        "decided_at",
    )


def summarize_indexing_progress(
    states_df: DataFrame, slow_seconds: int = INDEXING_TIMEOUT_SECONDS
) -> DataFrame:
    """Count documents by indexing state per run, given the output of `compute_index_states`.

    `slow` counts the documents that took more than `slow_seconds` to reach a terminal state.
    """
    latency_micros = F.unix_micros("decided_at") - F.unix_micros("accepted_at")
    counts_df = states_df.groupBy("run_id").agg(
        F.count("*").alias("documents"),
        *_count_by_value("state", INDEX_STATES),
        F.count_if(latency_micros > slow_seconds * 1_000_000).alias("slow"),
    )
    return counts_df.selectExpr("*", "pending = 0 AS finished")


def find_items_to_resend(replies_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the items whose latest upload was rejected, unacknowledged or not indexed.

    `reason` says which case applies. `run_id`, `call_kind` and the `keep` columns come from the
    latest ingest reply, and `attempts` counts the item's uploads across all runs.
    """
    reply_columns = [
        "logged_at",
        "reply_id",
        "run_id",
        *keep,
        "call_kind",
        "item_id",
        "outcome",
    ]
    latest_df = (
        classify_ingests(replies_df)
        .filter("sent_id IS NOT NULL")
        .select("sent_id", *reply_columns)
        .distinct()
        .groupBy("sent_id")
        .agg(
            F.max(F.struct(*reply_columns)).alias("latest"),
            F.count("*").alias("attempts"),
        )
        .select("sent_id", "latest.*", "attempts")
        .filter(f"{_IS_DOCUMENT} OR outcome != 'accepted'")
    )
    states_df = compute_index_states(replies_df).select("run_id", "item_id", "state")
    reason = """CASE WHEN outcome = 'failed' THEN 'rejected'
                     WHEN outcome = 'unacknowledged' THEN outcome
                     WHEN state != 'settled' THEN 'index_' || state END AS reason"""
    return (
        lookup_join(latest_df, states_df, ["run_id", "item_id"], "left")
        .selectExpr("sent_id", "run_id", *keep, "call_kind", reason, "attempts")
        .filter("reason IS NOT NULL")
    )


def build_delivery_report(replies_df: DataFrame) -> DataFrame:
    """Count ingest outcomes and indexing states per run, `source_name` and `call_kind`."""
    group_columns = ["run_id", "source_name", "call_kind"]
    accepted_df = (
        replies_df.filter(IS_ACCEPTED_DOCUMENT)
        .select(*group_columns, "item_id")
        .distinct()
    )
    index_counts_df = (
        accepted_df.join(compute_index_states(replies_df), ["run_id", "item_id"])
        .groupBy(*group_columns)
        .agg(*_count_by_value("state", INDEX_STATES, prefix="index_"))
    )
    return (
        count_ingest_outcomes(replies_df, group_columns)
        .join(index_counts_df, group_columns, "left")
        .fillna(0)
    )


def _count_by_value(
    column: str, values: Sequence[str], prefix: str = ""
) -> list[Column]:
    return [
        F.expr(f"count_if({column} = '{value}') AS {prefix}{value}") for value in values
    ]
