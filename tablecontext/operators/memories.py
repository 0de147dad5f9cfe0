"""Build memories: one sentence per entity, each in its own collection."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tablecontext.functions.naming import entity_collection, memory_id
from tablecontext.functions.sql import literal
from tablecontext.operators.corpus import (
    MEMORY_COLUMNS,
    conform_to_layout,
    origin_metadata,
)
from tablecontext.operators.frames import broadcast_if_small
from tablecontext.operators.printing import record_key_sql
from tablecontext.operators.render import render
from tablecontext.options import DEFAULT_OPTIONS, Options
from tablecontext.plans.table import MEMORY, Table


@dataclass(frozen=True)
class CollisionSplit:
    """A memory table split into rows with unique ids and rejected rows, if any ids collide."""

    accepted: Table
    refused: DataFrame | None


def table_memories(
    table: Table,
    options: Options = DEFAULT_OPTIONS,
    keep: Mapping[str, str] | None = None,
) -> DataFrame:
    """Build one memory per row, with `MEMORY_COLUMNS` followed by `table.carried` and `keep`."""
    plan = table.plan
    return conform_to_layout(
        render(table, options, keep),
        MEMORY_COLUMNS,
        *table.carried,
        *(keep or ()),
        id=memory_id(literal(plan.qualified_name), "record_key"),
        collection=entity_collection(literal(plan.name), "record_key"),
        entity="label",
        text="line",
        **origin_metadata(plan, MEMORY, options),
    )


def row_memory_id(table: Table, options: Options = DEFAULT_OPTIONS) -> str:
    """Return the SQL expression for a source row's memory id."""
    key_sql = record_key_sql(table.rows, table.key_columns, options)
    return memory_id(literal(table.plan.qualified_name), key_sql)


def split_id_collisions(
    table: Table, options: Options = DEFAULT_OPTIONS
) -> CollisionSplit:
    """Reject all rows that share a memory id, since one would overwrite the others.

    Distinct keys can render to the same string because cleaning removes whitespace and hyphens
    are not escaped.
    """
    with_ids = table.rows.selectExpr(
        "*", f"{row_memory_id(table, options)} AS _memory_id"
    )
    duplicate_ids = with_ids.groupBy("_memory_id").count().filter("count > 1")
    if duplicate_ids.isEmpty():
        return CollisionSplit(table, None)
    duplicate_ids = broadcast_if_small(duplicate_ids)
    accepted, rejected = (
        with_ids.join(duplicate_ids, "_memory_id", how).drop("_memory_id")
        for how in ("anti", "semi")
    )
    return CollisionSplit(table.with_rows(accepted), rejected)
