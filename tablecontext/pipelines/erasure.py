"""Erase data subjects and their dependent records from a stored corpus.

Stored items are edited in place. Nothing is re-rendered or repacked, so other documents are
unchanged and only the files containing an affected item are rewritten.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecontext.concurrency import for_each
from tablecontext.functions.sql import identifier
from tablecontext.operators.documents import explode_document_lines, remove_lines
from tablecontext.operators.frames import broadcast_if_small, create_local_df, union_all
from tablecontext.operators.render import row_label
from tablecontext.pipelines.migration import Migration
from tablecontext.plans.table import MEMORY, ForeignKey, Table
from tablecontext.retrieval.stored import refresh_indexes
from tablecontext.scratch import materialize, scratch_scope
from tablecontext.sinks.store import (
    DOCUMENTS,
    EDGES,
    MEMORIES,
    Transaction,
    ContextStore,
    StoredTable,
)

# Audit log of the lines removed per item and whether the item was deleted. Stores no item text.
ERASED_ITEMS = StoredTable(
    "erased_items", [], "id string, table_name string, removed bigint, deleted boolean"
)

_ERASURES = "erasures"

# A child table or view name, paired with the foreign key that references its parent table.
Link = tuple[str, ForeignKey]


@dataclass(frozen=True)
class ErasureResult:
    """The result of an `erase` call.

    Attributes:
        changes: The rows appended to `ERASED_ITEMS`.
        leftovers: Replaced files and directories that still exist because an earlier run wrote
            them. They are no longer read, but erased text remains until they are deleted.
    """

    changes: DataFrame
    leftovers: list[str]


def erase(
    store: ContextStore,
    migration: Migration,
    table_name: str,
    subject_keys: DataFrame,
    extra_links: Sequence[Link] = (),
) -> ErasureResult:
    """Delete rows of a table from the store, cascading to all rows that transitively reference them.

    Other data subjects are retained, even if they reference an erased one. A document keeps its
    id, header and remaining lines, and is deleted with its edges once no lines remain. Lines are
    matched by label, so rows sharing a label are erased together. All items are updated
    atomically, then the search indexes are refreshed. Raw quarantined records are not searched.

    Args:
        migration: Provides the foreign keys and source rows used to resolve dependencies, so
            run the erasure before the dependent rows are deleted from the source.
        subject_keys: Primary keys of the subjects to erase. They need not still be in the table.
        extra_links: Dependencies not declared in the catalog, such as those of views.
    """
    with scratch_scope(), store.change() as change:
        rows_to_erase = find_dependent_rows(
            migration.tables, table_name, subject_keys, extra_links
        )

        def erase_table_rows(name: str) -> DataFrame:
            table = migration.table(name)
            labels = rows_to_erase[name].selectExpr(
                f"{row_label(table, migration.options)} AS label"
            )
            labels = broadcast_if_small(labels)
            source = table.plan.qualified_name
            erased_dfs = [create_local_df(store.spark, [], ERASED_ITEMS.schema)]
            for stored_table, erase_fn in (
                (MEMORIES, _erase_memories),
                (DOCUMENTS, _erase_lines),
            ):
                if change.holds(stored_table, source):
                    erased_dfs.append(erase_fn(change, source, labels))
            return union_all(erased_dfs).withColumn("table_name", F.lit(name))

        erasure_id = (change.marked(_ERASURES) or 0) + 1
        changes = union_all(for_each(store.spark, erase_table_rows, rows_to_erase))
        changes = change.append(ERASED_ITEMS, f"erasure {erasure_id}", changes)
        change.mark(_ERASURES, erasure_id)
    refresh_indexes(store)
    return ErasureResult(changes, store.discard_replaced())


def find_dependent_rows(
    tables: Sequence[Table], root: str, keys: DataFrame, extra_links: Sequence[Link]
) -> dict[str, DataFrame]:
    """Return the `root` rows matching `keys` and their transitive dependents, by table name.

    Foreign keys from memory tables are not followed. The breadth-first traversal joins only newly
    found rows at each step, so it terminates on cycles and self-references.
    """
    tables_by_name = {table.plan.name: table for table in tables}
    links = [(table, fk) for table in tables for fk in table.plan.foreign_keys]
    links += [(tables_by_name[name], fk) for name, fk in extra_links]
    links = [
        (t, fk) for t, fk in links if t.plan.layer != MEMORY and t.plan.name != root
    ]

    primary_key = list(tables_by_name[root].plan.primary_key)
    keys = keys.select(*map(identifier, primary_key)).dropna().distinct()
    root_rows = tables_by_name[root].rows.join(
        broadcast_if_small(keys), primary_key, "left_semi"
    )
    found = {root: [materialize(union_all([root_rows, keys]))]}
    queue = deque([(root, found[root][0])])
    while queue:
        parent, rows = queue.popleft()
        children = [(table, fk) for table, fk in links if fk.target == parent]
        find_rows = partial(_find_referencing_rows, rows, tables_by_name[parent], found)
        for (table, _), new_rows in zip(
            children, for_each(rows.sparkSession, find_rows, children)
        ):
            if not new_rows.isEmpty():
                found.setdefault(table.plan.name, []).append(new_rows)
                queue.append((table.plan.name, new_rows))
    return {name: union_all(dfs) for name, dfs in found.items()}


def _find_referencing_rows(
    rows: DataFrame,
    parent: Table,
    found: dict[str, list],
    link: tuple[Table, ForeignKey],
) -> DataFrame:
    """Return child rows that reference `rows` through `link` and are not already in `found`."""
    child, fk = link
    parent_keys = rows.select(
        *map(identifier, fk.target_columns or parent.plan.primary_key)
    )
    parent_keys = broadcast_if_small(parent_keys.toDF(*fk.columns))
    child_rows = child.rows.join(parent_keys, list(fk.columns), "left_semi")
    if child.plan.name in found:
        row_key = F.struct(*map(identifier, child.key_columns))
        visited_keys = union_all(found[child.plan.name]).select(row_key.alias("_known"))
        child_rows = child_rows.join(
            visited_keys, row_key == F.col("_known"), "left_anti"
        )
    return materialize(child_rows)


def _erase_memories(change: Transaction, source: str, labels: DataFrame) -> DataFrame:
    erased = change.read(MEMORIES, source).join(
        labels, F.expr("entity = label"), "left_semi"
    )
    erased = materialize(erased.select("id"))
    change.patch(MEMORIES, source, erased)
    return erased.selectExpr("id", "1L AS removed", "true AS deleted")


def _erase_lines(change: Transaction, source: str, labels: DataFrame) -> DataFrame:
    documents = change.read(DOCUMENTS, source)
    lines = explode_document_lines(documents, "id", "row_count")
    matched_lines = lines.join(labels, "label", "left_semi").groupBy("id", "row_count")
    matched_lines = materialize(
        matched_lines.agg(F.collect_list("line_no").alias("gone"))
    )
    erased = matched_lines.selectExpr(
        "id", "bigint(size(gone)) AS removed", "size(gone) = row_count AS deleted"
    )
    if not erased.isEmpty():
        change.edit(
            DOCUMENTS, source, matched_lines.select("id", "gone"), _remove_erased_lines
        )
        change.patch(EDGES, source, erased.filter("deleted").selectExpr("id AS src"))
    return erased


def _remove_erased_lines(documents: DataFrame) -> DataFrame:
    """Remove the lines listed in the `gone` column and drop documents with no lines left."""
    redacted = remove_lines(documents.filter("array_size(gone) < row_count"), "gone")
    return documents.filter("gone IS NULL").union(redacted).drop("gone")
