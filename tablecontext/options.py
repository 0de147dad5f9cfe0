"""Migration configuration."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

MAX_VALUE_CHARS = 400


@dataclass(frozen=True)
class Options:
    """Table selection, routing and size limits for a migration.

    Table names in the four lists are unqualified and use exact, case-sensitive matching.

    Attributes:
        tables: Allow list. Empty means every table.
        skip_tables: Tables to exclude, even if they are in the allow list.
        memory_tables: Tables stored as one memory per row.
        episode_tables: Tables stored as time-ordered episodes, unless they are memory tables.
            Setting either routing list disables automatic routing for all tables.
        emit_memories: If false, the rendered rows of memory tables are packed into documents.
        batch_size: Rows per batch. Documents never span batches, so this affects document ids.
        target_bytes: UTF-8 byte budget for a document's lines, excluding the header.
        stable_documents: For tables with a primary key, derive document boundaries and ids from
            row keys instead of row positions. This roughly doubles the document count, but a rerun
            rewrites only documents near a changed row. `batch_size` becomes the mean batch size.
        max_value_chars: Longer values are truncated to this many code points.
        request_size: Maximum number of documents per ingest request.
        database: Name of the target database in the context store.
        collection: Optional collection for all documents. Each memory always has its own.
        declare_metadata: Whether the context store has a declared metadata schema.
        source_system: Display name of the source system, used in headers and definitions.
        store_name: Display name of the context store, used in definitions.
    """

    tables: Sequence[str] = ()
    skip_tables: Sequence[str] = ()
    memory_tables: Sequence[str] = ()
    episode_tables: Sequence[str] = ()
    emit_memories: bool = True
    batch_size: int = 1000
    target_bytes: int = 24000
    stable_documents: bool = False
    max_value_chars: int = MAX_VALUE_CHARS
    request_size: int = 20
    database: str = "context"
    collection: str | None = None
    declare_metadata: bool = False
    source_system: str = "PostgreSQL"
    store_name: str = "the context store"

    def __post_init__(self) -> None:
        for name in ("batch_size", "target_bytes", "max_value_chars", "request_size"):
            if getattr(self, name) < 1:
                raise ValueError(
                    f"{name} must be at least 1, got {getattr(self, name)}"
                )
        for name in ("tables", "skip_tables", "memory_tables", "episode_tables"):
            if isinstance(getattr(self, name), str):
                raise TypeError(f"{name} takes a list of table names, not one string")


DEFAULT_OPTIONS = Options()
