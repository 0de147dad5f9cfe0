"""Relationships between tables, derived from their foreign keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecontext.options import DEFAULT_OPTIONS, Options
from tablecontext.plans.catalog import table_filter_expr, column_names_expr

# PostgreSQL's ON DELETE action codes; any other code means NO ACTION.
DELETE_ACTIONS = {"r": "RESTRICT", "c": "CASCADE", "n": "SET NULL", "d": "SET DEFAULT"}

# Sort order of a table's foreign key endpoints: outgoing first, then incoming.
ENDPOINT_SORT_COLUMNS = ("incoming", "constraint_name", "child_name", "constraint_id")

# The many-to-many relations for a row of `with_relations`. A junction table has one for each
# ordered pair of its outgoing foreign keys; other tables have none.
JUNCTION_PAIRS_EXPR = """flatten(transform(
    IF(junction, outgoing, array()),
    a -> transform(
        filter(outgoing, b -> b.constraint_id != a.constraint_id),
        b -> struct(a.key_columns AS local_columns, b.other_table AS target_table,
                    b.target_columns AS target_columns))))"""


def foreign_keys(structures_df: DataFrame) -> DataFrame:
    """Return one row per valid foreign key between the tables from `get_table_structures`.

    `key_columns` and `target_columns` correspond by position. If the key references the target's
    primary key, both follow the primary key's column order so that links match the target's label.
    """
    table_columns = ["rel_id", "schema_name", "table_name", "qualified_name"]
    declared_df = structures_df.selectExpr(
        *table_columns, "columns", "inline_outer(declared_links)"
    ).selectExpr(
        "* EXCEPT (columns)", f"{column_names_expr('key_ordinals', 'columns')} AS own"
    )
    targets_df = structures_df.selectExpr(
        "rel_id AS target_rel_id",
        "struct(schema_name, table_name, qualified_name, columns, primary_key) AS target",
    )
    column_pairs_expr = """sort_array(transform(theirs, (name, at) -> struct(
        IF(sort_array(theirs) = sort_array(target.primary_key),
           array_position(target.primary_key, name), 0) AS place_in_key,
        at AS declared_at, get(own, at) AS own, name AS theirs)))"""
    action_cases = " ".join(
        f"WHEN '{code}' THEN '{action}'" for code, action in DELETE_ACTIONS.items()
    )
    return (
        declared_df.filter(
            "size(key_ordinals) > 0 AND size(key_ordinals) = size(target_ordinals)"
        )
        .join(targets_df, "target_rel_id")
        .selectExpr(
            "*", f"{column_names_expr('target_ordinals', 'target.columns')} AS theirs"
        )
        .filter("forall(own || theirs, name -> name IS NOT NULL)")
        .selectExpr("*", f"{column_pairs_expr} AS pairs")
        .selectExpr(
            "constraint_id",
            "constraint_name",
            *table_columns,
            "pairs.own AS key_columns",
            "target_rel_id",
            "target.schema_name AS target_schema",
            "target.table_name AS target_name",
            "target.qualified_name AS target_table",
            "pairs.theirs AS target_columns",
            f"CASE delete_code {action_cases} ELSE 'NO ACTION' END AS on_delete",
        )
    )


def get_foreign_key_endpoints(foreign_keys_df: DataFrame) -> DataFrame:
    """Return one row per foreign key endpoint, where `rel_id` is the table at that endpoint.

    The referencing table always gets a row. The target gets an `incoming` row only if it is in the
    same schema, because a migration covers one schema and is unaware of child tables in others.
    """
    direction_expr = "explode(IF(schema_name = target_schema, array(false, true), array(false))) AS incoming"
    return foreign_keys_df.selectExpr("*", direction_expr).selectExpr(
        "IF(incoming, target_rel_id, rel_id) AS rel_id",
        "IF(incoming, target_name, table_name) AS table_name",
        "incoming",
        "constraint_name",
        "table_name AS child_name",
        "constraint_id",
        "IF(incoming, rel_id, target_rel_id) AS other_rel_id",
        "IF(incoming, table_name, target_name) AS other_name",
        "IF(incoming, qualified_name, target_table) AS other_table",
        "schema_name = target_schema AS same_schema",
        "rel_id = target_rel_id AS to_itself",
        "key_columns",
        "target_columns",
    )


def get_related_tables(
    endpoints_df: DataFrame, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return one row per table and distinct related table, with `first_end` as the sort key."""
    return (
        endpoints_df.alias("e")
        .filter(_is_related_table_expr("e", options))
        .groupBy("rel_id", "other_rel_id", "other_table")
        .agg(F.min(F.struct(*ENDPOINT_SORT_COLUMNS)))
        .toDF("rel_id", "related_rel_id", "related_table", "first_end")
    )


def with_relations(
    structures_df: DataFrame,
    endpoints_df: DataFrame,
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    """Add each table's foreign key endpoints and the columns derived from them.

    Adds the sorted arrays `outgoing`, `incoming` and `related_tables`, and the flags `junction`
    and `self_referencing`. Pass incoming endpoints only when they must be collected into a single
    row, as for a table definition; otherwise keep them as separate rows.
    """
    fields = ", ".join(dict.fromkeys([*ENDPOINT_SORT_COLUMNS, *endpoints_df.columns]))
    sorted_endpoints = F.expr(f"sort_array(collect_list(struct({fields}))) AS ends")
    grouped_df = endpoints_df.groupBy("rel_id").agg(sorted_endpoints)

    def filter_endpoints_expr(condition: str) -> str:
        return f"filter(coalesce(ends, array()), e -> {condition})"

    related_expr = filter_endpoints_expr(_is_related_table_expr("e", options))
    pk_covered_by_fks = (
        "size(array_except(primary_key, flatten(outgoing.key_columns))) = 0"
    )
    return (
        structures_df.join(grouped_df, "rel_id", "left")
        .selectExpr(
            "* EXCEPT (ends)",
            f"{filter_endpoints_expr('NOT e.incoming')} AS outgoing",
            f"{filter_endpoints_expr('e.incoming')} AS incoming",
            f"array_distinct({related_expr}.other_table) AS related_tables",
        )
        .selectExpr(
            "*",
            f"size(primary_key) > 1 AND size(outgoing) > 1 AND {pk_covered_by_fks} AS junction",
            "array_contains(outgoing.to_itself, true) AS self_referencing",
        )
    )


def _is_related_table_expr(endpoint: str, options: Options) -> str:
    is_selected = table_filter_expr(f"{endpoint}.other_name", options)
    return f"{endpoint}.same_schema AND NOT {endpoint}.to_itself AND {is_selected}"
