"""Render rows as plain-language lines using only projections, with no shuffle or parent lookup.

Each layer has its own sentence template::

    products/7 - sku: A-7; category_id: 2. Belongs to categories/2.
    On 2025-03-04 09:15:07Z, orders/9 was recorded with status: open.
    users/3 is a user in the public dataset. Known details: full_name: Ada.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tablecontext.functions.naming import record_key
from tablecontext.functions.sql import identifier, literal, string_array
from tablecontext.functions.text import optional_clause
from tablecontext.functions.times import format_readable_time
from tablecontext.functions.values import time_format_steps
from tablecontext.operators.frames import union_all
from tablecontext.operators.printing import (
    record_key_sql,
    build_format_recipe,
    select_stepwise,
)
from tablecontext.options import DEFAULT_OPTIONS, Options
from tablecontext.plans.table import EPISODE, MEMORY, ForeignKey, Table, TablePlan


def render(
    table: Table,
    options: Options = DEFAULT_OPTIONS,
    keep: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return each source row's `record_key`, `label`, `event_time`, `line` and passthrough columns.

    Args:
        keep: Additional output columns, mapping each name to a SQL expression over the source row.
    """
    plan = table.plan
    keep = {**{name: name for name in table.carried}, **(keep or {})}
    excluded_columns = {*plan.primary_key, plan.time_column, *table.carried}
    field_names = [name for name in table.rows.columns if name not in excluded_columns]
    formatted_df, aliases = _format_values(table, field_names, options, keep)

    fields_sql = "".join(
        f", {literal(f'{name}: ')} || {aliases[name]}" for name in field_names
    )
    links_sql = "".join(
        f", {_target_label_sql(key, aliases)}" for key in plan.foreign_keys
    )
    parts_df = formatted_df.selectExpr(
        *keep,
        "event_time",
        f"{record_key(aliases[name] for name in table.key_columns)} AS record_key",
        f"concat_ws('; '{fields_sql}) AS _fields",
        f"concat_ws(' and '{links_sql}) AS _links",
    )
    label_sql = _label_sql(plan.name, "record_key")
    return parts_df.selectExpr(
        *keep,
        "record_key",
        f"{label_sql} AS label",
        "event_time",
        f"{_sentence_sql(plan, label_sql)} AS line",
    )


def extract_record_links(table: Table, options: Options = DEFAULT_OPTIONS) -> DataFrame:
    """Extract one row per foreign key reference in the table's rendered lines.

    Returns `source_label`, `column_name` (the comma-separated foreign key columns), `link_no` and
    `target_label`.
    """
    foreign_keys = table.plan.foreign_keys
    formatted_df, aliases = _format_values(table, [], options, {})
    source_key_sql = record_key(aliases[name] for name in table.key_columns)
    targets_sql = ", ".join(_target_label_sql(key, aliases) for key in foreign_keys)
    null_offset_sql = "".join(
        f" - IF(place > {i} AND targets[{i}] IS NULL, 1, 0)"
        for i in range(len(foreign_keys) - 1)
    )
    return (
        formatted_df.selectExpr(
            f"{_label_sql(table.plan.name, source_key_sql)} AS source_label",
            f"CAST(array({targets_sql}) AS array<string>) AS targets",
        )
        .selectExpr("*", "posexplode_outer(targets) AS (place, target_label)")
        .filter("target_label IS NOT NULL")
        .selectExpr(
            "source_label",
            f"{string_array(','.join(key.columns) for key in foreign_keys)}[place] AS column_name",
            f"place + 1{null_offset_sql} AS link_no",
            "target_label",
        )
    )


def extract_all_links(
    tables: Sequence[Table], options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Union `extract_record_links` across tables, adding the referencing table's `table_name`."""
    return union_all(
        extract_record_links(table, options).selectExpr(
            "*", f"{literal(table.plan.name)} AS table_name"
        )
        for table in tables
    )


def row_label(table: Table, options: Options = DEFAULT_OPTIONS) -> str:
    """Return the SQL expression for each source row's label, `{table}/{key}`."""
    return _label_sql(
        table.plan.name, record_key_sql(table.rows, table.key_columns, options)
    )


def _format_values(
    table: Table, field_names: Sequence[str], options: Options, keep: Mapping[str, str]
) -> tuple[DataFrame, dict[str, str]]:
    """Format key, foreign key and field columns as text, and add `event_time`.

    Returns the DataFrame and a mapping from source column names to their formatted column aliases.
    """
    df = table.rows
    time_column = table.plan.time_column
    foreign_key_columns = [
        name for key in table.plan.foreign_keys for name in key.columns
    ]
    column_names = dict.fromkeys(
        [*table.key_columns, *field_names, *foreign_key_columns]
    )
    aliases = {name: f"_value_{i}" for i, name in enumerate(column_names)}
    recipes = {name: (expression, []) for name, expression in keep.items()}
    recipes |= {
        alias: build_format_recipe(df, name, options) for name, alias in aliases.items()
    }
    if time_column is None:
        recipes["event_time"] = literal(None), []
    else:
        time_type = df.schema[time_column].dataType
        recipes["event_time"] = identifier(time_column), time_format_steps(time_type)
    return select_stepwise(df, recipes), aliases


def _label_sql(table_name: str, key_sql: str) -> str:
    return f"{literal(f'{table_name}/')} || {key_sql}"


def _target_label_sql(foreign_key: ForeignKey, aliases: Mapping[str, str]) -> str:
    """Return SQL for the referenced row's label, which is null if any formatted key value is null."""
    return _label_sql(
        foreign_key.target,
        " || '-' || ".join(aliases[name] for name in foreign_key.columns),
    )


def _sentence_sql(plan: TablePlan, label_sql: str) -> str:
    suffix = "IF(_links = '', '', '. Belongs to ') || _links || '.'"
    if plan.layer == MEMORY:
        intro = literal(
            f" is a {plan.entity} in the {plan.schema} dataset. Known details: "
        )
        return f"{label_sql} || {intro} || IF(_fields = '', 'none recorded', _fields) || {suffix}"
    if plan.layer == EPISODE:
        time_prefix = optional_clause(
            f"'On ' || {format_readable_time('event_time')} || ', '"
        )
        verb = "IF(_fields = '', ' was recorded', ' was recorded with ')"
        return f"{time_prefix} || {label_sql} || {verb} || _fields || {suffix}"
    return f"""CASE WHEN _fields != '' THEN {label_sql} || ' - ' || _fields || {suffix}
                    WHEN _links != '' THEN {label_sql} || ' links ' || _links || '.'
                    ELSE {label_sql} || ' has no additional fields.' END"""
