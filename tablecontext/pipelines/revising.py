"""Handle reruns after source changes: diff the resulting items and store revised tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from tablecontext.concurrency import run_concurrently
from tablecontext.operators.documents import table_documents
from tablecontext.operators.frames import union_all
from tablecontext.operators.memories import table_memories
from tablecontext.operators.revisions import (
    compare_items,
    apply_revisions,
    select_items_to_send,
    is_missing_key,
)
from tablecontext.options import DEFAULT_OPTIONS, Options
from tablecontext.pipelines.storing import quarantine_rows, store_table, yields_memories
from tablecontext.plans.table import Table
from tablecontext.scratch import materialize, save_table, scratch_scope
from tablecontext.sinks.store import ContextStore


def build_revised_table(snapshot: Table, revisions: DataFrame) -> Table:
    """Apply revisions to a snapshot. Each row carries its `revision_id`, which is not rendered."""
    rows = apply_revisions(snapshot.rows, revisions, snapshot.plan.primary_key)
    return Table(snapshot.plan, rows, carried=["revision_id"])


def plan_rerun(
    before: Sequence[Table],
    after: Sequence[Table],
    path: str,
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    """Diff two versions of the tables with `compare_items` and write the items to send to `path`."""

    def build_items(table: Table) -> DataFrame:
        build_fn = (
            table_memories if yields_memories(table.plan, options) else table_documents
        )
        return build_fn(table, options)

    tasks = [partial(build_items, table) for table in (*before, *after)]
    items = run_concurrently(after[0].rows.sparkSession, tasks)
    old_items = union_all(items[: len(before)])
    new_items = union_all(items[len(before) :])
    changes = materialize(compare_items(old_items, new_items))
    save_table(select_items_to_send(new_items, changes), path)
    return changes


def store_revised_table(
    store: ContextStore,
    snapshot: Table,
    revisions: DataFrame,
    options: Options = DEFAULT_OPTIONS,
    run_id: int = 1,
    prune: bool = False,
) -> None:
    """Store the revised table with `store_table`, quarantining revisions with a missing key."""
    missing_key_df = revisions.filter(
        is_missing_key(snapshot.plan.primary_key)
    ).distinct()
    with store.change() as change:
        source = snapshot.plan.qualified_name
        quarantine_rows(
            change, source, missing_key_df, "revision without key", "revision_id"
        )
    with scratch_scope():
        revised = build_revised_table(snapshot, revisions)
        store_table(
            store, revised.with_rows(materialize(revised.rows)), options, run_id, prune
        )
