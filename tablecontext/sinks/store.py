"""Table storage for a migration: Parquet folders with atomic commits.

Parquet has no MERGE, and overwriting a folder would expose readers to partially written data. So
every write goes to a new folder, and a versioned JSON manifest lists the active folders::

    <store>/documents/<unique name>-<tier>/part-*.parquet
    <store>/manifests/0000000007.json

Rows are partitioned by source table, so rerunning one table does not affect the others. A small
update rewrites only the files containing the affected rows, and the manifest then lists their
folder as `<folder> without <file>,<file>`. Readers ignore anything not in the latest manifest.

Small writes use tiered compaction: several folders of one tier are merged into one folder of the
next. After n writes a source has about log n folders, and each row has been rewritten about
log n times.
"""

from __future__ import annotations

import json
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecontext.files import HadoopDirectory, HadoopTempDirectory
from tablecontext.functions.sql import is_in
from tablecontext.operators.corpus import (
    DOCUMENT_COLUMNS,
    EDGE_COLUMNS,
    MEMORY_COLUMNS,
    Corpus,
    layout_to_ddl,
)
from tablecontext.operators.frames import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    is_small,
    create_local_df,
    union_all,
)
from tablecontext.scratch import COMPRESSION, SORTED_ROW_WRITE_OPTIONS, materialize


@dataclass(frozen=True)
class StoredTable:
    """A table definition. Columns of `schema` that a write omits are read as null.

    `rows_per_file`, if nonzero, limits how much `Transaction.patch` must rewrite for one row.
    `is_sorted` means rows arrive in sorted runs and are written with `SORTED_ROW_WRITE_OPTIONS`.
    """

    name: str
    key: Sequence[str]
    schema: str
    rows_per_file: int = 0
    is_sorted: bool = False


DOCUMENTS = StoredTable(
    "documents", ["id"], f"{layout_to_ddl(DOCUMENT_COLUMNS)}, run_id int", 20_000
)
MEMORIES = StoredTable(
    "memories",
    ["collection", "id"],
    f"{layout_to_ddl(MEMORY_COLUMNS)}, run_id int, revision_id bigint",
)
EDGES = StoredTable("edges", ["src", "dst"], layout_to_ddl(EDGE_COLUMNS))
PRUNED_ITEMS = StoredTable(
    "pruned_items", [], "id string, source_name string, run_id int"
)
SKIPPED_VIEWS = StoredTable(
    "skipped_views", ["source_name"], "source_name string, reason string"
)
QUARANTINE = StoredTable(
    "quarantine",
    ["reason", "item_id"],
    "source_name string, reason string, item_id string, source_row string",
)

# Number of same-tier folders a stream accumulates before they are compacted.
STREAM_COMPACTION_THRESHOLD = 4

# The folders of one source, oldest generation first. A row in a later generation supersedes the
# row with the same key in an earlier one; keys are unique within a generation.
Generations = list[list[str]]

_EXCLUDED_FILES_SEPARATOR = " without "
_FILE_NAME_COLUMN = "_metadata.file_name"


class ConcurrentWriteError(RuntimeError):
    """Another writer modified the same rows first, so the transaction was not committed."""


class ContextStore:
    """Stores documents, memories, edges and auxiliary tables under one root folder."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._manifests = HadoopDirectory(spark, f"{self.path}/manifests")
        self._lock = threading.RLock()
        self._manifest: dict[str, Any] = {"version": 0, "tables": {}, "marks": {}}
        self._own_folders: dict[str, HadoopTempDirectory] = {}

    def read(self, table: StoredTable, source: str | None = None) -> DataFrame:
        """Return a snapshot of the table, or of one source. Later writes do not affect it."""
        sources = self._latest()["tables"].get(table.name, {})
        selected_sources = (
            sources.values() if source is None else [sources.get(source, [])]
        )
        return self._current_rows(table, list(selected_sources))

    def corpus(self) -> Corpus:
        with self._lock:
            return Corpus(self.read(DOCUMENTS), self.read(MEMORIES), self.read(EDGES))

    def mark(self, name: str) -> Any:
        """Return the metadata value committed under this name, or None."""
        return self._latest()["marks"].get(name)

    def new_folder(self, kind: str, tier: int = 0) -> str:
        """Allocate a path in the store. It becomes active once a table or mark references it."""
        folder = HadoopTempDirectory(
            self.spark, f"{self.path}/{kind}", suffix=str(tier)
        )
        self._own_folders[f"{kind}/{folder.name}"] = folder
        return f"{kind}/{folder.name}"

    def unlisted_folders(self) -> list[str]:
        """List folders and files the latest manifest does not use, for a retention job to delete.

        The result includes in-progress writes, so that job should skip recent folders.
        """
        active_folders = self._listed()
        root = HadoopDirectory(self.spark, self.path)
        kinds = {
            *self._latest()["tables"],
            *(folder.partition("/")[0] for folder in active_folders),
        }
        existing_folders = [
            f"{kind}/{name}"
            for kind in sorted(kinds)
            for name in HadoopDirectory(self.spark, f"{self.path}/{kind}").names()
        ]
        excluded_files = [
            f"{folder}/{name}"
            for folder, names in active_folders.items()
            for name in sorted(names)
        ]
        unused_paths = [
            folder for folder in existing_folders if folder not in active_folders
        ]
        unused_paths += filter(root.holds, excluded_files)
        return [f"{self.path}/{path}" for path in unused_paths]

    def discard_replaced(self) -> list[str]:
        """Delete obsolete data written by this instance and return the remaining unused paths.

        DataFrames read before the last commit may fail afterwards. Must not be called while a
        transaction is in progress.
        """
        active_folders = self._listed()
        for name, folder in list(self._own_folders.items()):
            if name not in active_folders:
                self._own_folders.pop(name).remove()
            elif active_folders[name]:
                folder.remove_files(active_folders[name])
        return self.unlisted_folders()

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a transaction. Readers see all of its writes or, after an error, none."""
        transaction = Transaction(self, self._latest())
        yield transaction
        with self._lock:
            manifest = transaction.applied_to(self._latest())
            try:
                self._manifests.publish_text(
                    _manifest_file_name(manifest["version"]), json.dumps(manifest)
                )
            except FileExistsError as error:
                raise ConcurrentWriteError(str(error)) from error
            self._manifest = manifest

    def _latest(self) -> dict[str, Any]:
        with self._lock:
            version = self._manifest["version"]
            if not self._manifests.holds(_manifest_file_name(version)):
                names = self._manifests.names()
                versions = [
                    name.removesuffix(".json")
                    for name in names
                    if name.endswith(".json")
                ]
                version = max(map(int, versions), default=0)
            while self._manifests.holds(_manifest_file_name(version + 1)):
                version += 1
            if version != self._manifest["version"]:
                self._manifest = json.loads(
                    self._manifests.read_text(_manifest_file_name(version))
                )
            return self._manifest

    def _listed(self) -> dict[str, set[str]]:
        """Map each active folder to its excluded files."""
        manifest = self._latest()
        sources = [
            source for table in manifest["tables"].values() for source in table.values()
        ]
        mark_values = [
            value for value in manifest["marks"].values() if isinstance(value, str)
        ]
        return dict(
            map(
                _parse_manifest_entry,
                [
                    *mark_values,
                    *(f for source in sources for f in _flatten_generations(source)),
                ],
            )
        )

    def _scan(self, table: StoredTable, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_local_df(self.spark, [], table.schema)
        excluded_by_folder = dict(map(_parse_manifest_entry, folders))
        paths = [f"{self.path}/{folder}" for folder in excluded_by_folder]
        df = self.spark.read.schema(table.schema).parquet(*paths)
        excluded_files = [
            name for names in excluded_by_folder.values() for name in names
        ]
        return (
            df.filter(f"NOT {is_in(_FILE_NAME_COLUMN, excluded_files)}")
            if excluded_files
            else df
        )

    def _current_rows(
        self, table: StoredTable, sources: Sequence[Generations]
    ) -> DataFrame:
        """Read each source's latest generation, plus older rows that have not been superseded."""
        latest_folders = [
            folder
            for generations in sources
            for folder in _flatten_generations(generations[-1:])
        ]
        dfs = [self._scan(table, latest_folders)]
        for generations in sources:
            for index, folders in enumerate(generations[:-1]):
                newer_df = self._scan(
                    table, _flatten_generations(generations[index + 1 :])
                )
                dfs.append(
                    self._scan(table, folders).join(
                        newer_df, list(table.key), "left_anti"
                    )
                )
        return union_all(dfs)


class Transaction:
    """A set of writes that are committed atomically. Obtain one from `ContextStore.change`."""

    def __init__(self, store: ContextStore, base: dict[str, Any]) -> None:
        self._store = store
        self._base = base
        self._pending: dict[tuple[str, str], Generations] = {}
        self._marks: dict[str, Any] = {}

    def holds(self, table: StoredTable, source: str) -> bool:
        """Return whether the table has any generations for this source."""
        return bool(self._generations(table, source))

    def read(self, table: StoredTable, source: str) -> DataFrame:
        """Read the rows of one source, including this transaction's uncommitted writes."""
        return self._store._current_rows(table, [self._generations(table, source)])

    def replace(self, table: StoredTable, source: str, rows: DataFrame | None) -> None:
        """Overwrite the source with `rows`, or clear it if `rows` is None."""
        self._pending[table.name, source] = (
            [] if rows is None else [[self._write(table, rows)]]
        )

    def append(self, table: StoredTable, source: str, rows: DataFrame) -> DataFrame:
        """Append rows, whose keys must be new, and return the written rows."""
        *older_generations, latest_folders = self._generations(table, source) or [[]]
        folder = self._write(table, rows)
        latest_folders = [*latest_folders, folder]
        while tier := _next_compaction_tier(
            latest_folders, STREAM_COMPACTION_THRESHOLD
        ):
            compacted_df = self._store._scan(
                table, latest_folders[-STREAM_COMPACTION_THRESHOLD:]
            )
            latest_folders[-STREAM_COMPACTION_THRESHOLD:] = [
                self._write(table, compacted_df, tier)
            ]
        self._pending[table.name, source] = [*older_generations, latest_folders]
        return self._store._scan(table, [folder])

    def upsert(
        self, table: StoredTable, source: str, rows: DataFrame, merge_every: int = 1
    ) -> DataFrame:
        """Upsert rows, which must be unique by key, and return the written rows.

        The new rows are never shuffled. By default, unmatched existing rows are rewritten
        immediately (copy-on-write). With a larger `merge_every`, superseded rows are filtered at
        read time (merge-on-read), and generations are compacted once that many share a tier.
        """
        folder = self._write(table, rows)
        written_df = self._store._scan(table, [folder])
        generations = [*self._generations(table, source), [folder]]
        if merge_every == 1 and len(generations) > 1:
            retained_df = _anti_join_on_key(
                written_df, self.read(table, source), list(table.key)
            )
            generations = [[self._write(table, retained_df), folder]]
        while merge_every > 1 and (
            tier := _next_compaction_tier([g[0] for g in generations], merge_every)
        ):
            compacted_df = self._store._current_rows(
                table, [generations[-merge_every:]]
            )
            generations[-merge_every:] = [[self._write(table, compacted_df, tier)]]
        self._pending[table.name, source] = generations
        return written_df

    def patch(
        self,
        table: StoredTable,
        source: str,
        deletes_df: DataFrame,
        inserts_df: DataFrame | None = None,
    ) -> None:
        """Delete rows that match `deletes_df` on all of its columns, then append `inserts_df`.

        Only those columns are scanned for matches, and only files with a match are rewritten, so
        the write cost scales with the size of the change rather than the size of the table.
        """
        join_keys, generations = deletes_df.columns, []
        deletes_df = (
            broadcast_if_small(deletes_df) if self.holds(table, source) else deletes_df
        )
        for folders in self._generations(table, source):
            existing_df = self._store._scan(table, folders)
            matched_df = existing_df.select(*join_keys, "_metadata.file_path").join(
                deletes_df, join_keys, "left_semi"
            )
            files = (
                matched_df.selectExpr("substring_index(file_path, '/', -3)")
                .distinct()
                .collect()
            )
            if files := [file for (file,) in files]:
                retained_df = self._store._scan(table, files).join(
                    deletes_df, join_keys, "left_anti"
                )
                folders = [
                    *self._without_files(folders, files),
                    self._write(table, retained_df),
                ]
            generations.append(folders)
        if inserts_df is not None:
            *generations, latest_folders = generations or [[]]
            generations.append([*latest_folders, self._write(table, inserts_df)])
        self._pending[table.name, source] = generations

    def edit(
        self,
        table: StoredTable,
        source: str,
        updates_df: DataFrame,
        apply_updates: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite, once, each file containing a key of `updates_df`, which must be unique by key.

        `apply_updates` receives all rows of those files left-joined to `updates_df` and returns
        the rows to store. Files are processed in batches whose updates are small enough to
        broadcast, so the stored rows are not shuffled regardless of how many change.
        """
        if len(self._generations(table, source)) > 1:
            # Compact first; otherwise deleting a row would restore the version it superseded.
            self.replace(table, source, self.read(table, source))
        if not (folders := _flatten_generations(self._generations(table, source))):
            return
        join_keys = list(table.key)
        file_col = F.substring_index("_metadata.file_path", "/", -3).alias("_file")
        file_updates_df = materialize(
            self._store._scan(table, folders)
            .select(*join_keys, file_col)
            .join(updates_df, join_keys)
        )
        for files in _group_files_for_broadcast(
            file_updates_df.groupBy("_file").count().collect()
        ):
            batch_updates_df = broadcast_if_small(
                file_updates_df.filter(is_in("_file", files)).drop("_file")
            )
            updated_df = apply_updates(
                self._store._scan(table, files).join(
                    batch_updates_df, join_keys, "left"
                )
            )
            folders = [
                *self._without_files(folders, files),
                self._write(table, updated_df),
            ]
        self._pending[table.name, source] = [folders]

    def marked(self, name: str) -> Any:
        """Return the named metadata value as of the start of the transaction, or None."""
        return self._base["marks"].get(name)

    def mark(self, name: str, value: Any) -> None:
        """Record a small JSON value, such as a job checkpoint, to be committed with the rows."""
        self._marks[name] = value

    def applied_to(self, latest: dict[str, Any]) -> dict[str, Any]:
        """Build the next manifest by applying this transaction to `latest`."""
        tables = {name: dict(sources) for name, sources in latest["tables"].items()}
        for (name, source), generations in self._pending.items():
            sources = tables.setdefault(name, {})
            if sources.get(source) != self._base["tables"].get(name, {}).get(source):
                raise ConcurrentWriteError(
                    f"{name} of {source} changed during this write"
                )
            sources[source] = generations
        marks = {**latest["marks"], **self._marks}
        return {"version": latest["version"] + 1, "tables": tables, "marks": marks}

    def _generations(self, table: StoredTable, source: str) -> Generations:
        committed = self._base["tables"].get(table.name, {}).get(source, [])
        return self._pending.get((table.name, source), committed)

    def _write(self, table: StoredTable, rows: DataFrame, tier: int = 0) -> str:
        folder = self._store.new_folder(table.name, tier)
        file_size_options = (
            {"maxRecordsPerFile": table.rows_per_file} if table.rows_per_file else {}
        )
        writer = rows.write.options(
            **file_size_options, **(SORTED_ROW_WRITE_OPTIONS if table.is_sorted else {})
        )
        writer.parquet(f"{self._store.path}/{folder}", compression=COMPRESSION)
        return folder

    def _without_files(self, folders: list[str], files: list[str]) -> Iterator[str]:
        """Yield manifest entries with `files` excluded, dropping folders with no files left."""
        excluded_by_folder = dict(map(_parse_manifest_entry, folders))
        for folder, _, name in (file.rpartition("/") for file in files):
            excluded_by_folder[folder].add(name)
        for folder, excluded_files in excluded_by_folder.items():
            if not excluded_files:
                yield folder
                continue
            names = HadoopDirectory(
                self._store.spark, f"{self._store.path}/{folder}"
            ).names()
            if any(
                name.endswith(".parquet") and name not in excluded_files
                for name in names
            ):
                yield f"{folder}{_EXCLUDED_FILES_SEPARATOR}{','.join(sorted(excluded_files))}"


def _anti_join_on_key(
    updates_df: DataFrame, rows: DataFrame, key: list[str]
) -> DataFrame:
    """Anti-join `rows` to `updates_df`, shuffling no text if few rows are replaced or few remain."""
    if is_small(updates_df.select(*key)):
        return rows.join(F.broadcast(updates_df.select(*key)), key, "left_anti")
    retained_keys_df = rows.select(*key).join(updates_df, key, "left_anti")
    return rows.join(broadcast_if_small(retained_keys_df), key, "left_semi")


def _group_files_for_broadcast(counts: Sequence[tuple[str, int]]) -> list[list[str]]:
    """Group files into batches whose total row count fits within the broadcast limit."""
    batches, batch_row_count = [], MAX_BROADCAST_ROWS
    for file, count in sorted(counts):
        if batch_row_count + count > MAX_BROADCAST_ROWS:
            batches.append([])
            batch_row_count = 0
        batches[-1].append(file)
        batch_row_count += count
    return batches


def _next_compaction_tier(folders: list[str], count: int) -> int | None:
    """Return the tier to compact into if the last `count` folders share a tier, else None."""
    tiers = [
        int(_parse_manifest_entry(folder)[0].partition("-")[2] or 0)
        for folder in folders[-count:]
    ]
    return tiers[0] + 1 if tiers == tiers[:1] * count else None


def _parse_manifest_entry(entry: str) -> tuple[str, set[str]]:
    """Split a manifest entry into its folder and the names of its excluded files."""
    folder, _, excluded_files = entry.partition(_EXCLUDED_FILES_SEPARATOR)
    return folder, set(excluded_files.split(",")) - {""}


def _flatten_generations(generations: Generations) -> list[str]:
    return [folder for folders in generations for folder in folders]


def _manifest_file_name(version: int) -> str:
    return f"{version:010d}.json"
