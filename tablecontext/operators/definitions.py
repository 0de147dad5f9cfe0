"""Build table definitions: a Markdown document per table describing its columns and relationships.

The SQL expressions in this module operate on the output of `describe_tables`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablecontext.functions.naming import definition_id
from tablecontext.functions.sql import literal
from tablecontext.operators.corpus import (
    DEFINITION_LAYER,
    DEFINITIONS,
    DOCUMENT_COLUMNS,
    conform_to_layout,
)
from tablecontext.operators.frames import union_all
from tablecontext.operators.ordering import number_within_groups
from tablecontext.options import DEFAULT_OPTIONS, Options
from tablecontext.plans.catalog import column_default_expr
from tablecontext.plans.relations import (
    ENDPOINT_SORT_COLUMNS,
    JUNCTION_PAIRS_EXPR,
    with_relations,
)
from tablecontext.plans.table import EPISODE, MEMORY

# An array with one description line per column, followed by one per unique key.
COLUMN_LINES_SQL = f"""concat(
    transform(columns, c -> concat('- ', c.name, ' (', c.data_type, ') - ', concat_ws(', ',
        CASE WHEN array_contains(primary_key, c.name) THEN 'primary key' END,
        get(transform(
            filter(outgoing, e -> array_contains(e.key_columns, c.name)),
            e -> concat('references ', e.other_table, '.', array_join(e.target_columns, ', '))), 0),
        IF(c.nullable, 'optional', 'required'),
        {column_default_expr("c.column_default")}), '.')),
    transform(unique_keys, k -> concat('- Unique constraint on ', array_join(k, ' and '), '.')))"""

_KEY_SENTENCE_SQL = """IF(
    e.incoming,
    format_string('- Each %s row can have many %s rows, linked by %2$s.%s.',
                  e.table_name, e.other_table, array_join(e.key_columns, ', ')),
    format_string('- Each %s row belongs to one %s row, linked by %1$s.%s to %2$s.%s.',
                  e.table_name, e.other_table, array_join(e.key_columns, ', '),
                  array_join(e.target_columns, ', ')))"""

_STRUCTURE_SQL = """struct(
    primary_key, size(primary_key) > 1 AS composite_key,
    transform(unique_keys, k -> array_join(k, ',')) AS unique_keys, columns.name AS column_names,
    junction, self_referencing, row_count, layer AS rows_stored_as)"""


def build_relationship_lines(
    tables_df: DataFrame, endpoints_df: DataFrame
) -> DataFrame:
    """Return each definition's relationships section as rows of `rel_id`, `line_no` and `line`.

    Child tables are never collected into an array here, so a table can have any number of them.
    """
    linked_tables = endpoints_df.selectExpr("rel_id", "true AS linked").distinct()
    closing_lines = (
        with_relations(tables_df, endpoints_df.filter("NOT incoming"))
        .join(linked_tables, "rel_id", "left")
        .selectExpr(
            "rel_id",
            f"posexplode({_closing_lines_sql('linked IS NOT NULL')}) AS (at, line)",
        )
    )
    key_lines = endpoints_df.alias("e").selectExpr(
        "rel_id", *ENDPOINT_SORT_COLUMNS, f"{_KEY_SENTENCE_SQL} AS line"
    )
    # Closing lines have null endpoint sort columns, so they sort last.
    lines = union_all([key_lines, closing_lines])
    numbered = number_within_groups(
        lines, ["rel_id"], [*ENDPOINT_SORT_COLUMNS, "at"], "line_no"
    )
    return numbered.selectExpr("rel_id", "CAST(line_no AS int) AS line_no", "line")


def definition_markdown(row_count_expr: str, options: Options = DEFAULT_OPTIONS) -> str:
    """Return the SQL expression for the full Markdown text of a table's definition."""
    primary_key_expr = """IF(
        size(primary_key) = 0,
        'Rows have no primary key.',
        concat('Each row is identified by ', IF(size(primary_key) > 1, 'the composite key ', ''),
               array_join(primary_key, ' and '), '.'))"""
    layer_expr = f"""CASE layer WHEN '{MEMORY}' THEN 'memories, one per entity'
                          WHEN '{EPISODE}' THEN 'time-ordered episodes'
                          ELSE 'knowledge records' END"""
    return rf"""concat_ws('\n',
        '# ' || qualified_name,
        '',
        concat(qualified_name, ' is a ', {literal(options.source_system)}, ' ', kind,
               ' holding ', coalesce({row_count_expr}, 0), ' rows. ', {primary_key_expr}),
        nullif(table_comment, ''),
        concat('Its rows are stored in ', {literal(options.store_name)}, ' as ', {layer_expr}, '.'),
        '',
        '## Columns',
        {COLUMN_LINES_SQL},
        '',
        '## Relationships',
        transform(outgoing || incoming, e -> {_KEY_SENTENCE_SQL}),
        {_closing_lines_sql("size(outgoing) + size(incoming) > 0")},
        '\n## Definition\n' || nullif(view_sql, ''),
        '')"""


def build_table_definitions(
    metadata_df: DataFrame, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Build one definition document per table, with the `DOCUMENT_COLUMNS` schema.

    The input must have the columns of `describe_tables`, plus `row_count` and `table_order`.
    """
    return conform_to_layout(
        metadata_df,
        DOCUMENT_COLUMNS,
        id=definition_id("qualified_name"),
        filename="qualified_name || ' (table definition).md'",
        collection=literal(options.collection),
        text=definition_markdown("row_count", options),
        source_name=literal(DEFINITIONS),
        pg_schema="schema_name",
        pg_table="table_name",
        pg_kind="kind",
        pg_part=literal(DEFINITION_LAYER),
        pg_database=literal(options.database),
        source_layer=literal(DEFINITION_LAYER),
        related_tables="related_tables",
        relations=f"transform(related_tables, name -> {definition_id('name')})",
        doc_index="table_order - 1L",
        place_in_batch="table_order - 1",
        rel_id="rel_id",
        definition=_STRUCTURE_SQL,
    )


def _closing_lines_sql(has_foreign_keys: str) -> str:
    """Return SQL for the lines after the foreign keys: many-to-many relations and a final note."""
    return f"""concat(
        transform({JUNCTION_PAIRS_EXPR}, pair -> format_string(
            '- %s connects to %s in a many-to-many relationship through %s.',
            table_name, pair.target_table, qualified_name)),
        array_compact(array('- ' || table_name || CASE
            WHEN self_referencing THEN ' references itself, forming a hierarchy.'
            WHEN NOT ({has_foreign_keys}) THEN ' has no foreign key relationships.' END)))"""
