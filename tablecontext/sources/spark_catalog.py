"""Source for a database in a Spark catalog: a metastore, the session catalog or a plugin."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NullType, StructField, StructType
from pyspark.sql.catalog import Table as ListedTable

from tablecontext.concurrency import for_each
from tablecontext.functions.sql import identifier
from tablecontext.operators.frames import create_local_df
from tablecontext.plans.catalog import (
    COLUMNS_SCHEMA,
    CONSTRAINTS_SCHEMA,
    RELATIONS_SCHEMA,
    Catalog,
    get_table_structures,
)
from tablecontext.plans.keys import FOREIGN, PRIMARY, Key, complete_keys
from tablecontext.plans.relations import foreign_keys
from tablecontext.plans.table import TablePlan
from tablecontext.scratch import checkpoint
from tablecontext.sources.base import Source
from tablecontext.sources.views import materialize_view, to_view_error


@dataclass(frozen=True)
class _Relation:
    """A table or view. If Spark can no longer resolve a view, `error` is set instead of `rows`."""

    fields: StructType
    rows: DataFrame | None = None
    comment: str | None = None
    view_sql: str | None = None
    error: AnalysisException | None = None


class SparkCatalogSource(Source):
    """Reads the tables and views of one database, with their columns, comments and view SQL.

    Temporary views and other databases are not listed, though a view may read from other
    databases. The listing is cached, so tables created afterwards are not visible.

    Args:
        database: The database name as written in SQL, such as `sales` or `lake.sales`.
        keys: Key constraints. A table with no primary key here is migrated as a keyless table.
        schema: The schema name to migrate under. Defaults to `database`.
        is_live: Whether the tables may have concurrent writers. If so, each is copied first.
        infer_keys: Whether to infer additional keys from the tables using `complete_keys`.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        keys: Iterable[Key] = (),
        schema: str | None = None,
        is_live: bool = False,
        infer_keys: bool = False,
    ) -> None:
        self.spark, self.is_live = spark, is_live
        self._database = database
        self._schema = schema or database
        self._keys = list(keys)
        if infer_keys:
            tables = {
                name: r.rows
                for name, r in self._relations.items()
                if r.view_sql is None
            }
            self._keys = complete_keys(tables, self._keys)

    def catalog(self) -> Catalog:
        """Build the catalog. Raises `ValueError` if a key references a missing table or column."""
        relations = {
            (self._schema, name): relation for name, relation in self._relations.items()
        }
        relations |= self._outside_targets()
        relation_rows, column_rows = [], []
        for rel_id, (full_name, relation) in enumerate(relations.items()):
            relkind = "r" if relation.view_sql is None else "v"
            relation_rows.append(
                (
                    rel_id,
                    *full_name,
                    relkind,
                    False,
                    relation.comment,
                    relation.view_sql,
                    None,
                )
            )
            column_rows += [
                (rel_id, i, *_describe_column(field))
                for i, field in enumerate(relation.fields, 1)
            ]
        rel_ids = {full_name: rel_id for rel_id, full_name in enumerate(relations)}

        def resolve_columns(
            key: Key, full_name: tuple[str, str], columns: Sequence[str]
        ) -> tuple[int, list]:
            if full_name not in relations:
                raise ValueError(
                    f"key {key.name} names {full_name[1]}, which {self._database} lacks"
                )
            table_columns = relations[full_name].fields.names
            if (
                len(columns) != len(key.columns)
                or not columns
                or set(columns) - set(table_columns)
            ):
                raise ValueError(
                    f"key {key.name} does not fit the columns of {full_name[1]}"
                )
            return rel_ids[full_name], [
                table_columns.index(name) + 1 for name in columns
            ]

        constraint_rows = []
        primary_keys = {
            (self._schema, k.table): k.columns for k in self._keys if k.kind == PRIMARY
        }
        for constraint_id, key in enumerate(self._keys):
            rel_id, ordinals = resolve_columns(
                key, (self._schema, key.table), key.columns
            )
            target = None, None
            if key.kind == FOREIGN:
                full_name = key.target_schema or self._schema, key.target
                target = resolve_columns(
                    key,
                    full_name,
                    key.target_columns or primary_keys.get(full_name, ()),
                )
            constraint_rows.append(
                (constraint_id, rel_id, key.name, key.kind, ordinals, *target, None)
            )
        return Catalog(
            create_local_df(self.spark, relation_rows, RELATIONS_SCHEMA),
            create_local_df(self.spark, column_rows, COLUMNS_SCHEMA),
            create_local_df(self.spark, constraint_rows, CONSTRAINTS_SCHEMA),
        )

    def rows(self, plan: TablePlan) -> DataFrame:
        """Return a relation's rows. Views are materialized because packing reads them repeatedly."""
        relation = self._relations[plan.name]
        if relation.error is not None:
            raise to_view_error(relation.error) from relation.error
        return (
            relation.rows
            if relation.view_sql is None
            else materialize_view(relation.rows)
        )

    @cached_property
    def _relations(self) -> dict[str, _Relation]:
        tables = [
            t
            for t in self.spark.catalog.listTables(self._database)
            if not t.isTemporary
        ]
        return dict(
            zip(
                (table.name for table in tables),
                for_each(self.spark, self._open, tables),
            )
        )

    def _open(self, table: ListedTable) -> _Relation:
        name = f"{self._database}.{identifier(table.name)}"
        view_sql = None
        if table.tableType == "VIEW":
            (metadata_json,) = self.spark.sql(
                f"DESCRIBE EXTENDED {name} AS JSON"
            ).first()
            view_sql = json.loads(metadata_json)["view_text"]
        try:
            df = self.spark.table(name)
            return _Relation(df.schema, df, table.description, view_sql)
        except AnalysisException as error:
            if view_sql is None:
                raise
            return _Relation(StructType(), None, table.description, view_sql, error)

    def _outside_targets(self) -> dict[tuple[str, str], _Relation]:
        """Return stubs for foreign key targets in other schemas, with only the referenced columns."""
        referenced_columns: dict[tuple[str, str], set[str]] = {}
        for key in self._keys:
            if key.target_schema not in (None, self._schema):
                columns = referenced_columns.setdefault(
                    (key.target_schema, key.target), set()
                )
                columns.update(key.target_columns)
        return {
            full_name: _Relation(
                StructType([StructField(n, NullType()) for n in columns])
            )
            for full_name, columns in referenced_columns.items()
        }


def get_declared_keys(catalog: Catalog, schema: str) -> list[Key]:
    """Return the keys declared for `schema` in another catalog, such as the original database's."""
    structures_df = checkpoint(get_table_structures(catalog.around(schema)))
    in_schema = F.col("schema_name") == schema
    keys_df = structures_df.filter(in_schema).selectExpr("table_name", "inline(keys)")
    foreign_keys_df = (
        foreign_keys(structures_df)
        .filter(in_schema)
        .withColumn("contype", F.lit(FOREIGN))
    )
    common_cols = ["table_name", "constraint_name", "contype", "key_columns"]
    target_cols = ["target_name", "target_columns", "target_schema"]
    return [
        Key(*row)
        for row in keys_df[common_cols].collect()
        + foreign_keys_df[common_cols + target_cols].collect()
    ]


def _describe_column(field: StructField) -> tuple[str, str, str, str | None]:
    data_type = field.dataType.simpleString().lower()
    nullable = "YES" if field.nullable else "NO"
    return field.name, data_type, nullable, field.metadata.get("CURRENT_DEFAULT")
