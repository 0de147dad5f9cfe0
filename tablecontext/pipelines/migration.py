"""Migrate a schema: read the catalog, route tables, then store definitions and table rows."""

from __future__ import annotations

import dataclasses
import json
import logging
from concurrent.futures import Future
from functools import partial

from pyspark.sql import DataFrame

from tablecontext.concurrency import MAX_CONCURRENT_JOBS, for_each, run_concurrently
from tablecontext.functions.sql import is_in, literal
from tablecontext.operators.corpus import (
    MEMORY_COLUMNS,
    Corpus,
    extract_edges,
    layout_to_ddl,
)
from tablecontext.operators.definitions import build_table_definitions
from tablecontext.operators.documents import table_documents
from tablecontext.operators.frames import create_local_df, union_all
from tablecontext.operators.memories import split_id_collisions, table_memories
from tablecontext.operators.render import render
from tablecontext.options import DEFAULT_OPTIONS, Options
from tablecontext.pipelines.storing import (
    get_last_run_id,
    store_definitions,
    store_table,
    yields_memories,
)
from tablecontext.plans.describe import collect_table_plans, describe_schema
from tablecontext.plans.table import Table, TablePlan
from tablecontext.scratch import checkpoint, materialize, scratch_scope
from tablecontext.sinks.store import SKIPPED_VIEWS, ContextStore
from tablecontext.sources.base import Source, ViewError, open_table

log = logging.getLogger(__name__)


def migrate(
    source: Source,
    schema: str,
    target: str,
    options: Options = DEFAULT_OPTIONS,
    prune: bool = False,
    resume: bool = False,
) -> ContextStore:
    """Migrate one schema into the store under the `target` directory. See `Migration.run`."""
    store = ContextStore(source.spark, target)
    Migration(source, schema, options).run(store, prune=prune, resume=resume)
    return store


class Migration:
    """The planned migration of one schema.

    Planning fails before anything is written if no table is selected, or if a selected table
    is missing or lacks a declared column. Unselected tables are never opened. Views that
    cannot be computed are skipped, and `run` records them in `SKIPPED_VIEWS`.

    Attributes:
        described: One row per selected table, as returned by `describe_tables`.
        tables: The selected tables with their rows, in migration order.
        skipped_views: The error message for each skipped view, keyed by view name.
    """

    def __init__(
        self, source: Source, schema: str, options: Options = DEFAULT_OPTIONS
    ) -> None:
        self.spark = source.spark
        self.schema = schema
        self.options = options
        self._is_live = source.is_live
        self.described = checkpoint(describe_schema(source.catalog(), schema, options))
        plans = collect_table_plans(self.described)
        if not plans:
            raise ValueError(f"no table is selected in schema {schema!r}")
        self.skipped_views: dict[str, str] = {}
        self.tables = list(
            filter(None, for_each(self.spark, partial(self._open, source), plans))
        )
        self.described = self.described.filter(
            f"NOT {is_in('table_name', self.skipped_views)}"
        )

    def table(self, name: str) -> Table:
        """Return the selected table with the given unqualified name."""
        return {table.plan.name: table for table in self.tables}[name]

    def row_counts(self) -> DataFrame:
        """Return each table's `table_name`, `table_order` and exact `row_count`."""
        counts = for_each(self.spark, lambda table: table.row_count, self.tables)
        names = [table.plan.name for table in self.tables]
        rows = zip(names, range(1, len(names) + 1), counts, strict=True)
        return create_local_df(
            self.spark, rows, "table_name string, table_order int, row_count bigint"
        )

    def definitions(self) -> DataFrame:
        """Build one definition per table, including its exact row count."""
        return build_table_definitions(
            self.described.join(self.row_counts(), "table_name"), self.options
        )

    def lines(self) -> DataFrame:
        """Render the rows of all tables with `render`, adding `table_name` and `layer`."""

        def render_table(table: Table) -> DataFrame:
            metadata = {
                "table_name": literal(table.plan.name),
                "layer": literal(table.plan.layer),
            }
            return render(table, self.options, keep=metadata)

        return union_all(map(render_table, self.tables))

    def documents(self) -> DataFrame:
        """Build all definitions and record documents without storing them."""

        def build_documents(table: Table) -> DataFrame:
            return table_documents(self._at_rest(table), self.options)

        doc_tables = [
            table
            for table in self.tables
            if not yields_memories(table.plan, self.options)
        ]
        return union_all(
            [*for_each(self.spark, build_documents, doc_tables), self.definitions()]
        )

    def memories(self) -> DataFrame:
        """Build all memories without storing them."""

        def build_memories(table: Table) -> DataFrame:
            split = split_id_collisions(self._at_rest(table), self.options)
            return table_memories(split.accepted, self.options)

        memory_tables = [
            table for table in self.tables if yields_memories(table.plan, self.options)
        ]
        memories = for_each(self.spark, build_memories, memory_tables)
        return union_all(
            memories or [create_local_df(self.spark, [], layout_to_ddl(MEMORY_COLUMNS))]
        )

    def corpus(self) -> Corpus:
        """Build the corpus that `run` would write to an empty store."""
        documents, memories = run_concurrently(
            self.spark, [self.documents, self.memories]
        )
        return Corpus(documents, memories, extract_edges(documents))

    def run(
        self,
        store: ContextStore,
        prune: bool = False,
        resume: bool = False,
        tables_at_once: int = MAX_CONCURRENT_JOBS,
    ) -> int:
        """Store the definitions and each table's items, and return the run id.

        Definitions are committed first so that every edge's target exists by the time the edge
        is visible. Tables are packed and written concurrently in the meantime.

        Args:
            prune: Delete stored items of the selected tables that their rows no longer produce.
            resume: If the previous run of this schema was interrupted, skip its completed work.
        """
        progress = self._begin(store, resume)
        definitions = None if progress.defined else self.definitions()
        definitions_future: Future[None] = Future()

        def write_definitions() -> None:
            try:
                if definitions is not None:
                    store_definitions(store, definitions, progress.run_id)
                progress.defined = True
                self._record(store, progress)
                definitions_future.set_result(None)
            finally:
                definitions_future.cancel()

        def write_table(table: Table) -> None:
            name = table.plan.qualified_name
            if get_last_run_id(store, name) not in range(
                progress.first_run_id, progress.run_id
            ):
                with scratch_scope():
                    snapshot = self._at_rest(table)
                    store_table(
                        store,
                        snapshot,
                        self.options,
                        progress.run_id,
                        prune,
                        definitions_future.result,
                    )
                log.info("stored %s as %s", name, table.plan.layer)

        tasks = [
            write_definitions,
            partial(for_each, self.spark, write_table, self.tables, tables_at_once),
        ]
        run_concurrently(self.spark, tasks)
        self._list_skipped_views(store)
        progress.complete = True
        self._record(store, progress)
        return progress.run_id

    def _open(self, source: Source, plan: TablePlan) -> Table | None:
        try:
            return open_table(source, plan)
        except ViewError as error:
            log.warning("skipping view %s: %s", plan.qualified_name, error)
            self.skipped_views[plan.name] = str(error)
            return None

    def _list_skipped_views(self, store: ContextStore) -> None:
        rows = [
            (f"{self.schema}.{name}", reason)
            for name, reason in self.skipped_views.items()
        ]
        skipped_df = (
            create_local_df(self.spark, rows, SKIPPED_VIEWS.schema) if rows else None
        )
        with store.change() as change:
            change.replace(SKIPPED_VIEWS, self.schema, skipped_df)

    def _at_rest(self, table: Table) -> Table:
        """Snapshot the table if its source is live, since packing reads it more than once."""
        return table.with_rows(materialize(table.rows)) if self._is_live else table

    def _begin(self, store: ContextStore, resume: bool) -> _Progress:
        options = json.dumps(dataclasses.asdict(self.options))
        saved_state = store.mark(f"migration {self.schema}")
        previous = (
            _Progress(**saved_state)
            if saved_state
            else _Progress(0, 0, options, complete=True)
        )
        run_id = previous.run_id + 1
        if previous.complete or not resume:
            return _Progress(run_id, run_id, options)
        if previous.options != options:
            raise ValueError(
                "cannot resume with other options than those of the stopped run"
            )
        return dataclasses.replace(previous, run_id=run_id)

    def _record(self, store: ContextStore, progress: _Progress) -> None:
        with store.change() as change:
            change.mark(f"migration {self.schema}", dataclasses.asdict(progress))


@dataclasses.dataclass
class _Progress:
    """The progress of one migration across runs `first_run_id` through `run_id`."""

    first_run_id: int
    run_id: int
    options: str
    defined: bool = False
    complete: bool = False
