"""A source for tables without a catalog: columns come from the data, keys from the caller."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tablecontext.functions.sql import identifier, literal, string_array
from tablecontext.operators.frames import create_local_df, union_all
from tablecontext.plans.catalog import (
    COLUMNS_SCHEMA,
    CONSTRAINTS_SCHEMA,
    RELATIONS_SCHEMA,
    Catalog,
)
from tablecontext.plans.keys import PRIMARY, UNIQUE, complete_keys
from tablecontext.plans.table import ForeignKey, TablePlan, require_columns
from tablecontext.sources.base import Source


@dataclass(frozen=True)
class Declared:
    """A DataFrame and its declared keys. It is treated as a view if `view_sql` is set.

    `types` overrides column type names, for example to mark a string column as `jsonb`.
    """

    rows: DataFrame
    primary_key: Sequence[str] = ()
    foreign_keys: Sequence[ForeignKey] = ()
    unique_keys: Sequence[Sequence[str]] = ()
    comment: str | None = None
    view_sql: str | None = None
    types: Mapping[str, str] | None = None


class DeclaredSource(Source):
    """A source backed by DataFrames. Fails fast if a key references an unknown table or column."""

    is_live = False

    def __init__(
        self,
        spark: SparkSession,
        tables: Mapping[str, Declared],
        schema: str = "public",
    ) -> None:
        self.spark = spark
        self._tables = tables
        self._schema = schema
        self._ids = {name: rel_id for rel_id, name in enumerate(tables, 1)}
        self._constraints = [
            row for name in tables for row in self._constraints_of(name)
        ]

    def catalog(self) -> Catalog:
        relations, columns = [], []
        for name, table in self._tables.items():
            rel_id = self._ids[name]
            relkind = "r" if table.view_sql is None else "v"
            relations.append(
                (
                    rel_id,
                    self._schema,
                    name,
                    relkind,
                    False,
                    table.comment,
                    table.view_sql,
                    None,
                )
            )
            for ordinal, field in enumerate(table.rows.schema, 1):
                data_type = (table.types or {}).get(
                    field.name, field.dataType.simpleString()
                )
                nullable = "YES" if field.nullable else "NO"
                columns.append((rel_id, ordinal, field.name, data_type, nullable, None))
        constraints = [
            (constraint_id, *row)
            for constraint_id, row in enumerate(self._constraints, 1)
        ]
        return Catalog(
            create_local_df(self.spark, relations, RELATIONS_SCHEMA),
            create_local_df(self.spark, columns, COLUMNS_SCHEMA),
            create_local_df(self.spark, constraints, CONSTRAINTS_SCHEMA),
        )

    def rows(self, plan: TablePlan) -> DataFrame:
        return self._tables[plan.name].rows

    def _constraints_of(self, name: str) -> list[tuple]:
        """Build a table's constraint rows, numbered so that sorting by name keeps declared order."""
        table = self._tables[name]
        rel_id = self._ids[name]
        key_constraints = [(f"{name}_pkey", "p", table.primary_key)]
        key_constraints += [
            (f"{name}_key_{index:04d}", "u", key)
            for index, key in enumerate(table.unique_keys)
        ]
        rows = [
            (
                rel_id,
                constraint_name,
                contype,
                self._ordinals(name, columns),
                None,
                None,
                None,
            )
            for constraint_name, contype, columns in key_constraints
        ]
        for index, key in enumerate(table.foreign_keys):
            if key.target not in self._tables:
                raise ValueError(
                    f"a foreign key of {name} names the unknown table {key.target!r}"
                )
            target_columns = key.target_columns or self._tables[key.target].primary_key
            if len(target_columns) != len(key.columns):
                raise ValueError(
                    f"{name}{list(key.columns)} does not pair up with {key.target}"
                )
            target = (self._ids[key.target], self._ordinals(key.target, target_columns))
            ordinals = self._ordinals(name, key.columns)
            rows.append(
                (rel_id, f"{name}_fkey_{index:04d}", "f", ordinals, *target, None)
            )
        return rows

    def _ordinals(self, name: str, columns: Sequence[str]) -> list[int]:
        df = self._tables[name].rows
        require_columns(df, columns, name)
        return [df.columns.index(column) + 1 for column in columns]


def with_inferred_keys(tables: Mapping[str, DataFrame]) -> dict[str, Declared]:
    """Declare each table with the keys `complete_keys` infers, ready to adjust or migrate as is."""
    keys = complete_keys(tables)

    def declare_table(name: str) -> Declared:
        table_keys = [key for key in keys if key.table == name]
        primary_key = next(
            (key.columns for key in table_keys if key.kind == PRIMARY), ()
        )
        foreign_keys = [
            ForeignKey(k.columns, k.target, k.target_columns)
            for k in table_keys
            if k.target
        ]
        return Declared(
            tables[name],
            primary_key,
            foreign_keys,
            [k.columns for k in table_keys if k.kind == UNIQUE],
        )

    return {name: declare_table(name) for name in tables}


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's columns, Spark types, and exact row and null counts from one scan."""

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        types = [field.dataType.simpleString().lower() for field in df.schema]
        count_exprs = ", ".join(f"count({identifier(column)})" for column in df.columns)
        return (
            df.selectExpr("count(*) AS row_count", f"array({count_exprs}) AS counts")
            .selectExpr("row_count", "posexplode_outer(counts) AS (at, filled)")
            .selectExpr(
                f"{literal(name)} AS table_name",
                "at + 1 AS ordinal",
                f"{string_array(df.columns)}[at] AS column_name",
                f"{string_array(types)}[at] AS data_type",
                "row_count",
                "row_count - filled AS null_count",
            )
        )

    return union_all(profile_table(name, df) for name, df in tables.items())
