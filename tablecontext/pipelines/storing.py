"""Write a table's items to the store. Each table is committed atomically with its edges."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecontext.functions.json_text import to_json
from tablecontext.functions.sql import identifier
from tablecontext.operators.corpus import DEFINITIONS, DOCUMENT_COLUMNS, extract_edges
from tablecontext.operators.documents import uses_stable_packing, table_documents
from tablecontext.operators.frames import broadcast_if_small, union_all
from tablecontext.operators.memories import (
    row_memory_id,
    split_id_collisions,
    table_memories,
)
from tablecontext.options import DEFAULT_OPTIONS, Options
from tablecontext.plans.table import MEMORY, Table, TablePlan
from tablecontext.scratch import materialize, scratch_scope
from tablecontext.sinks.store import (
    DOCUMENTS,
    EDGES,
    MEMORIES,
    PRUNED_ITEMS,
    QUARANTINE,
    STREAM_COMPACTION_THRESHOLD,
    Transaction,
    ContextStore,
    StoredTable,
)
from tablecontext.sources.exports import EXACT_TIME_FORMATS

ID_COLLISION = "memory id collision"
CORRUPT_RECORD = "damaged record"


def yields_memories(plan: TablePlan, options: Options) -> bool:
    return plan.layer == MEMORY and options.emit_memories


def get_last_run_id(store: ContextStore, source: str) -> int | None:
    """Return the id of the last run that finished storing `source`, a qualified table name."""
    return store.mark(f"finished {source}")


def stream_mark_key(source: str) -> str:
    """Return the mark key under which a table's stream records its last delivery."""
    return f"stream {source}"


def store_definitions(
    store: ContextStore, definitions: DataFrame, run_id: int = 1
) -> None:
    """Upsert definitions by id, together with their edges."""
    with scratch_scope(), store.change() as change:
        _upsert_documents(
            change, DEFINITIONS, definitions.withColumn("run_id", F.lit(run_id))
        )


def store_table(
    store: ContextStore,
    table: Table,
    options: Options = DEFAULT_OPTIONS,
    run_id: int = 1,
    prune: bool = False,
    before_commit: Callable[[], object] = lambda: None,
) -> None:
    """Upsert a table's documents or memories, and mark the table as finished.

    Corrupt records and rows with colliding memory ids are written to `QUARANTINE` instead,
    replacing such entries from earlier runs. A failure leaves the store unchanged.

    With stable packing, only new and changed documents are written, so the rest keep their
    `run_id`. Stale documents are always pruned in that mode, since their rows have moved to others.

    Args:
        run_id: Recorded on every item written.
        prune: Also delete the table's stored items that this run does not produce, and record
            their ids in `PRUNED_ITEMS`. Otherwise they are retained.
        before_commit: Called after all writes and before the commit. It may block or raise.
    """
    source = table.plan.qualified_name
    with scratch_scope(), store.change() as change:
        if change.holds(QUARANTINE, source):
            is_revalidated = F.col("reason").isin(ID_COLLISION, CORRUPT_RECORD)
            retained_entries = change.read(QUARANTINE, source).filter(~is_revalidated)
            change.replace(QUARANTINE, source, retained_entries)
        if table.damaged is not None:
            quarantine_rows(change, source, table.damaged, CORRUPT_RECORD, "file")
        if yields_memories(table.plan, options):
            split = split_id_collisions(table, options)
            if split.refused is not None:
                memory_id_expr = row_memory_id(table, options)
                quarantine_rows(
                    change, source, split.refused, ID_COLLISION, memory_id_expr
                )
            target, items = MEMORIES, table_memories(split.accepted, options)
        else:
            target, items = DOCUMENTS, table_documents(table, options)
        items = items.withColumn("run_id", F.lit(run_id))
        is_stable = target is DOCUMENTS and uses_stable_packing(table.plan, options)
        if is_stable and change.holds(DOCUMENTS, source):
            _sync_documents(change, source, items, run_id)
        elif prune:
            _replace_items(change, source, target, items, run_id)
        elif target is DOCUMENTS:
            _upsert_documents(change, source, items)
        else:
            change.upsert(MEMORIES, source, items)
        change.mark(f"finished {source}", run_id)
        if stream_state := change.marked(stream_mark_key(source)):
            # The documents were renumbered, which invalidates the stream's saved counters.
            change.mark(stream_mark_key(source), {"delivery": stream_state["delivery"]})
        before_commit()


def quarantine_rows(
    change: Transaction, source: str, rows: DataFrame, reason: str, id_expr: str
) -> None:
    """Quarantine source rows that cannot be migrated, as JSON, for manual repair.

    Entries are upserted by reason and `item_id`, which is computed per row from `id_expr`.
    """
    entries = build_quarantine_entries(source, rows, reason, id_expr)
    change.upsert(QUARANTINE, source, entries, merge_every=STREAM_COMPACTION_THRESHOLD)


def build_quarantine_entries(
    source: str, rows: DataFrame, reason: str, id_expr: str
) -> DataFrame:
    """Convert source rows to the `QUARANTINE` schema."""
    row_struct = F.struct(*map(identifier, rows.columns))
    return rows.select(
        F.lit(source).alias("source_name"),
        F.lit(reason).alias("reason"),
        F.expr(id_expr).cast("string").alias("item_id"),
        F.to_json(row_struct, EXACT_TIME_FORMATS).alias("source_row"),
    )


def _upsert_documents(change: Transaction, source: str, documents: DataFrame) -> None:
    """Upsert documents, writing edges only for those that are new or have changed relations."""
    if not change.holds(DOCUMENTS, source):
        change.replace(
            EDGES, source, extract_edges(change.upsert(DOCUMENTS, source, documents))
        )
        return
    join_keys = ["id", "relations"]
    existing = change.read(DOCUMENTS, source).select(join_keys)
    upserted = change.upsert(DOCUMENTS, source, documents).select(join_keys)
    changed = upserted.join(existing, join_keys, "left_anti")
    if not changed.isEmpty():
        changed = materialize(changed)
        change.patch(
            EDGES, source, changed.selectExpr("id AS src"), extract_edges(changed)
        )


def _replace_items(
    change: Transaction, source: str, target: StoredTable, items: DataFrame, run_id: int
) -> None:
    """Overwrite a table's items, clearing both item types in case its routing has changed."""
    item_tables = (DOCUMENTS, MEMORIES)
    old_ids = union_all(
        change.read(item_table, source).select("id") for item_table in item_tables
    )
    for item_table in item_tables:
        change.replace(item_table, source, items if item_table is target else None)
    if target is DOCUMENTS or change.holds(EDGES, source):
        change.replace(EDGES, source, extract_edges(change.read(DOCUMENTS, source)))
    _record_pruned_items(
        change, source, old_ids.join(change.read(target, source), "id", "anti"), run_id
    )


def _sync_documents(
    change: Transaction, source: str, documents: DataFrame, run_id: int
) -> None:
    """Sync the store with `documents`, detecting changes by hash rather than by full text."""
    digest = f"unhex(sha2({to_json(f'struct({", ".join(DOCUMENT_COLUMNS)})')}, 256))"
    old_digests = change.read(DOCUMENTS, source).selectExpr("id", f"{digest} AS old")
    joined = old_digests.join(
        documents.selectExpr("id", f"{digest} AS new"), "id", "full"
    )
    diff = materialize(joined.filter("NOT old <=> new"))
    if diff.isEmpty():
        return
    upserts = documents.join(broadcast_if_small(diff.select("id")), "id", "left_semi")
    change.patch(DOCUMENTS, source, diff.select("id"), upserts)
    change.patch(EDGES, source, diff.selectExpr("id AS src"), extract_edges(upserts))
    _record_pruned_items(
        change, source, diff.filter("new IS NULL").select("id"), run_id
    )


def _record_pruned_items(
    change: Transaction, source: str, pruned_ids: DataFrame, run_id: int
) -> None:
    audit_columns = {"source_name": F.lit(source), "run_id": F.lit(run_id)}
    change.append(PRUNED_ITEMS, source, pruned_ids.withColumns(audit_columns))
