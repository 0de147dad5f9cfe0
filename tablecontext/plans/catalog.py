"""Extract tables, columns and keys from a database catalog, for any number of schemas at once.

A table's columns and constraints are aggregated into one row, which is bounded by that table's DDL
(PostgreSQL allows at most 1,600 columns). Metadata that grows with the warehouse, such as the
tables in a schema and incoming foreign keys, stays in separate rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecontext.functions.sql import is_in
from tablecontext.functions.text import strip_spaces
from tablecontext.operators.frames import union_all
from tablecontext.operators.ordering import number_within_groups
from tablecontext.options import Options

RELATIONS_SCHEMA = (
    "rel_id bigint, schema_name string, table_name string, relkind string, is_partition boolean, "
    "table_comment string, view_sql string, row_estimate bigint"
)
COLUMNS_SCHEMA = (
    "rel_id bigint, ordinal int, column_name string, data_type string, is_nullable string, "
    "column_default string"
)
CONSTRAINTS_SCHEMA = (
    "constraint_id bigint, rel_id bigint, constraint_name string, contype string, "
    "key_ordinals array<int>, target_rel_id bigint, target_ordinals array<int>, delete_code string"
)

# Within a schema: partitioned tables (p), ordinary tables (r), then views (v), each sorted by name.
MIGRATION_ORDER = ("relkind", "table_name", "rel_id")

_COLUMN_STRUCT_SQL = """struct(ordinal, column_name AS name, data_type, is_nullable = 'YES' AS nullable,
                    column_default) AS one_column"""
_CONSTRAINT_STRUCT_SQL = """struct(constraint_name, constraint_id, contype, key_ordinals, target_rel_id,
                        target_ordinals, delete_code) AS one_constraint"""


@dataclass(frozen=True)
class Catalog:
    """A PostgreSQL-style catalog whose DataFrames follow the three schemas defined above."""

    relations: DataFrame
    columns: DataFrame
    constraints: DataFrame

    def around(self, schema: str) -> Catalog:
        """Filter the catalog to one schema and the tables its foreign keys reference."""
        schema_ids = self.relations.filter(F.col("schema_name") == schema).select(
            "rel_id"
        )
        target_ids = self.constraints.join(schema_ids, "rel_id", "left_semi").select(
            "target_rel_id"
        )
        rel_ids = schema_ids.union(target_ids)
        dfs = (self.relations, self.columns, self.constraints)
        return Catalog(*[df.join(rel_ids, "rel_id", "left_semi") for df in dfs])


def list_tables(catalog: Catalog) -> DataFrame:
    """List the tables and views to migrate, excluding partitions, which are read via their parent."""
    return catalog.relations.filter(
        "relkind IN ('p', 'r', 'v') AND NOT is_partition"
    ).selectExpr(
        "rel_id",
        "schema_name",
        "table_name",
        "schema_name || '.' || table_name AS qualified_name",
        "relkind",
        "IF(relkind = 'v', 'view', 'table') AS kind",
        "table_comment",
        f"CASE relkind WHEN 'v' THEN {strip_spaces('view_sql')} END AS view_sql",
        "row_estimate",
    )


def with_table_order(tables: DataFrame) -> DataFrame:
    """Add `table_order`, each table's 1-based position in its schema's migration order."""
    numbered = number_within_groups(
        tables, ["schema_name"], MIGRATION_ORDER, "table_order"
    )
    return numbered.withColumn("table_order", F.col("table_order").cast("int"))


def table_filter_expr(table_name: str, options: Options) -> str:
    """Return a SQL predicate that filters tables by the allow and skip lists."""
    is_allowed = is_in(table_name, options.tables) if options.tables else "true"
    return f"({is_allowed} AND NOT {is_in(table_name, options.skip_tables)})"


def get_table_structures(catalog: Catalog) -> DataFrame:
    """Return the output of `list_tables` with each table's columns and keys added.

    - `columns`: structs of ordinal, name, data_type, nullable and column_default, sorted by ordinal.
    - `keys`: structs of constraint_name, constraint_id, contype and key_columns, sorted by name.
    - `primary_key` and `unique_keys`: column names in declared order, empty if there are none.
    - `declared_links`: the table's unresolved foreign keys, as declared in the catalog.
    """
    # Union and aggregate the three catalog tables in one shuffle; joins would need three.
    catalog_dfs = [
        list_tables(catalog).selectExpr("rel_id", "struct(*) AS relation"),
        catalog.columns.selectExpr("rel_id", _COLUMN_STRUCT_SQL),
        catalog.constraints.selectExpr("rel_id", _CONSTRAINT_STRUCT_SQL),
    ]
    aggregated = (
        union_all(catalog_dfs)
        .groupBy("rel_id")
        .agg(
            F.expr("first(relation, true) AS relation"),
            F.expr("sort_array(collect_list(one_column)) AS columns"),
            F.expr("sort_array(collect_list(one_constraint)) AS constraints"),
        )
        .filter("relation IS NOT NULL")
    )
    keys_expr = f"""transform(
        filter(constraints, k -> k.contype IN ('p', 'u')),
        k -> struct(k.constraint_name, k.constraint_id, k.contype,
                    array_compact({column_names_expr("k.key_ordinals", "columns")}) AS key_columns))"""
    return aggregated.selectExpr(
        "relation.*",
        "columns",
        f"filter({keys_expr}, k -> size(k.key_columns) > 0) AS keys",
        "filter(constraints, k -> k.contype = 'f') AS declared_links",
    ).selectExpr(
        "*",
        "coalesce(get(filter(keys, k -> k.contype = 'p'), 0).key_columns, array()) AS primary_key",
        "filter(keys, k -> k.contype = 'u').key_columns AS unique_keys",
    )


def column_names_expr(ordinals: str, columns: str) -> str:
    """Return a SQL expression mapping ordinals to column names, with null for unknown ordinals."""
    position = f"CAST(array_position({columns}.ordinal, wanted) AS int)"
    return f"transform({ordinals}, wanted -> get({columns}, {position} - 1).name)"


def column_default_expr(default: str) -> str:
    """Return a SQL expression describing a column default, with casts and outer quotes stripped."""
    without_casts = f"regexp_replace({default}, '::[A-Za-z ]+', '')"
    unquoted = rf"regexp_replace({without_casts}, r'\A\x27|\x27\z', '')"
    return f"""CASE WHEN contains({default}, 'nextval(') THEN 'auto-generated'
                    WHEN {default} != '' THEN 'defaults to ' || {unquoted} END"""
