"""Streaming ingestion of table rows into documents and memories."""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablecontext.functions.sql import identifier
from tablecontext.operators.corpus import extract_edges
from tablecontext.operators.documents import START_OFFSET, TableOffset, table_documents
from tablecontext.operators.frames import broadcast_if_small, union_all
from tablecontext.operators.memories import row_memory_id, table_memories
from tablecontext.operators.revisions import (
    REVISION_COLUMNS,
    REVISION_ORDER,
    is_missing_key,
)
from tablecontext.options import DEFAULT_OPTIONS, Options
from tablecontext.pipelines.storing import (
    ID_COLLISION,
    quarantine_rows,
    build_quarantine_entries,
    stream_mark_key,
)
from tablecontext.plans.table import Table, TablePlan
from tablecontext.scratch import materialize, scratch_scope
from tablecontext.sinks.store import (
    DOCUMENTS,
    EDGES,
    MEMORIES,
    QUARANTINE,
    STREAM_COMPACTION_THRESHOLD,
    Transaction,
    ContextStore,
)
from tablecontext.streaming.deliveries import start_foreach_batch, get_stream_id


def start_document_stream(
    rows: DataFrame,
    plan: TablePlan,
    store: ContextStore,
    checkpoint: str,
    options: Options = DEFAULT_OPTIONS,
    every: str | None = None,
) -> StreamingQuery:
    """Sort and pack each micro-batch into stored documents, resuming row and document offsets.

    Late rows go into a later document and are reflected in its time range. Offsets are committed
    together with the documents, so a replayed batch rewrites the same ids and a new batch does
    not need to read stored data. If a batch migration of the table has run since the last
    micro-batch, the stream resumes after the documents written by that run.
    """
    if options.stable_documents:
        raise ValueError(
            "stable documents need the whole table, which a stream does not have"
        )
    source = plan.qualified_name

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_key = [get_stream_id(store.spark, checkpoint), batch_id]
        with scratch_scope(), store.change() as txn:
            last_commit = txn.marked(stream_mark_key(source)) or {}
            is_replay = last_commit.get("delivery") == batch_key
            if "end" in last_commit:
                start = TableOffset(*last_commit["start" if is_replay else "end"])
            elif is_replay:
                # Already committed, and a batch migration has since reassigned its ids.
                return
            else:
                start = _compute_progress(txn.read(DOCUMENTS, source), START_OFFSET)
            documents = table_documents(Table(plan, batch_df), options, after=start)
            write = txn.upsert if is_replay else txn.append
            written = write(DOCUMENTS, source, documents)
            write(EDGES, source, extract_edges(written))
            offset_range = {"start": start, "end": _compute_progress(written, start)}
            offsets = {
                name: dataclasses.astuple(offset)
                for name, offset in offset_range.items()
            }
            txn.mark(stream_mark_key(source), {"delivery": batch_key, **offsets})

    return start_foreach_batch(rows, write_batch, checkpoint, every)


def start_memory_stream(
    revisions: DataFrame,
    plan: TablePlan,
    store: ContextStore,
    checkpoint: str,
    options: Options = DEFAULT_OPTIONS,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert one memory per entity from its latest revision, regardless of arrival order.

    Spark's state store holds the latest revision per key, so each micro-batch processes only its
    own rows. Deletes are ignored and revisions with a missing key are quarantined. As in a batch
    run, all entities whose keys render to the same memory id are also quarantined, and any
    existing memory with that id is removed.
    """
    source = plan.qualified_name
    missing_key = is_missing_key(plan.primary_key)
    memory_id = row_memory_id(Table(plan, revisions), options)

    def write_batch(states: DataFrame, batch_id: int) -> None:
        with scratch_scope(), store.change() as txn:
            states = materialize(states)
            updates = states.filter("_key IS NOT NULL").select("_row.*", "_id")
            colliding_ids = states.filter("_is_shared").select("_id")
            has_missing_keys, has_collisions = states.selectExpr(
                "count(_stray)", "any(_is_shared)"
            ).first()
            if has_missing_keys:
                missing_key_df = updates.filter(missing_key).drop("_id")
                quarantine_rows(
                    txn, source, missing_key_df, "revision without key", "revision_id"
                )
            if has_collisions:
                _quarantine_id_collisions(
                    txn, source, updates, broadcast_if_small(colliding_ids)
                )
                updates = updates.join(colliding_ids, "_id", "left_anti")
            table = Table(
                plan, updates.filter(~missing_key).drop("_id"), carried=REVISION_COLUMNS
            )
            memories = table_memories(table, options).drop("changed_at", "deleted")
            txn.upsert(
                MEMORIES, source, memories, merge_every=STREAM_COMPACTION_THRESHOLD
            )

    states = _aggregate_entity_states(revisions, plan.primary_key, memory_id)
    return start_foreach_batch(states, write_batch, checkpoint, every)


def _aggregate_entity_states(
    revisions: DataFrame, key_columns: Sequence[str], memory_id: str
) -> DataFrame:
    """Compute the latest `_row` per raw `_key` and a collision flag `_is_shared` per memory `_id`.

    Update mode allows only one aggregation, so each revision is exploded into both groupings.
    A revision with a missing key forms its own group and passes through with `_stray` set.
    """
    missing_key = is_missing_key(key_columns)
    key_struct = F.struct(*map(identifier, key_columns))
    exploded = revisions.filter(missing_key | ~F.col("deleted")).select(
        F.when(~missing_key, F.expr(memory_id)).alias("_id"),
        F.when(missing_key, F.col("revision_id")).alias("_stray"),
        F.explode(F.array(key_struct, F.lit(None))).alias("_key"),
        key_struct.alias("_own"),
        F.struct(*REVISION_ORDER).alias("_order"),
        F.struct(*map(identifier, revisions.columns)).alias("_row"),
    )
    return exploded.groupBy("_id", "_stray", "_key").agg(
        F.expr("max_by(IF(_key IS NULL, NULL, _row), _order) AS _row"),
        F.expr("min(_own) != max(_own) AS _is_shared"),
    )


def _quarantine_id_collisions(
    txn: Transaction, source: str, updates: DataFrame, colliding_ids: DataFrame
) -> None:
    """Move incoming revisions and stored memories with a colliding id to the quarantine."""
    stored = txn.read(MEMORIES, source)
    join_condition = F.expr("id = _id")
    removed = materialize(stored.join(colliding_ids, join_condition, "left_semi"))
    if not removed.isEmpty():
        txn.replace(
            MEMORIES, source, stored.join(colliding_ids, join_condition, "left_anti")
        )
    entries = [
        txn.read(QUARANTINE, source).join(
            colliding_ids, F.expr("item_id = _id"), "left_semi"
        ),
        build_quarantine_entries(
            source, removed["id", "revision_id", "text"], ID_COLLISION, "id"
        ),
        build_quarantine_entries(
            source, updates.join(colliding_ids, "_id"), ID_COLLISION, "_id"
        ),
    ]
    txn.upsert(
        QUARANTINE,
        source,
        union_all(entries).distinct(),
        merge_every=STREAM_COMPACTION_THRESHOLD,
    )


def _compute_progress(documents: DataFrame, default: TableOffset) -> TableOffset:
    doc_count, row_count = documents.agg(
        F.max("doc_index") + 1, F.max("row_to")
    ).first()
    return default if doc_count is None else TableOffset(doc_count, row_count)
