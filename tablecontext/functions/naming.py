"""Deterministic IDs for stored items. IDs are stable across reruns, which enables upserts."""

from __future__ import annotations

from collections.abc import Iterable


def record_key(values: Iterable[str]) -> str:
    """Join formatted key values with hyphens, using the string `null` for null values."""
    parts = [f"coalesce({value}, 'null')" for value in values]
    return parts[0] if len(parts) == 1 else "concat(" + ", '-', ".join(parts) + ")"


def definition_id(qualified_name: str) -> str:
    return f"concat('pg::', {qualified_name}, '::table')"


def document_id(qualified_name: str, part: str, index: str) -> str:
    """Build a document ID with the index zero-padded to at least five digits."""
    return f"concat('pg::', {qualified_name}, '::', {part}, format_string('::%05d', {index}))"


def stable_document_id(qualified_name: str, part: str, first_key: str) -> str:
    return f"concat('pg::', {qualified_name}, '::', {part}, '::key::', {first_key})"


def memory_id(qualified_name: str, key: str) -> str:
    return f"concat('pg::', {qualified_name}, '::memory::', {key})"


def entity_collection(table_name: str, key: str) -> str:
    return f"concat({table_name}, ':', {key})"
