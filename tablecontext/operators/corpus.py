"""The three output tables of a migration, and their schemas and shared columns."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tablecontext.functions.sql import literal, string_array
from tablecontext.options import Options
from tablecontext.plans.table import TablePlan

DEFINITIONS = "definitions"
DEFINITION_LAYER = "ontology"

# The fields that a context store can match on.
MATCH_FIELDS = ("pg_schema", "pg_table", "pg_kind", "pg_part", "pg_database")

_ORIGIN_COLUMNS = {
    "source_name": "string",
    **dict.fromkeys(MATCH_FIELDS, "string"),
    "source_layer": "string",
    "related_tables": "array<string>",
}
DOCUMENT_COLUMNS = {
    "id": "string",
    "filename": "string",
    "collection": "string",
    "text": "string",
    **_ORIGIN_COLUMNS,
    "relations": "array<string>",
    "doc_index": "bigint",
    "place_in_batch": "int",
    "row_from": "bigint",
    "row_to": "bigint",
    "row_count": "bigint",
    "event_start": "string",
    "event_end": "string",
    "line_times": "array<string>",
    "label_sizes": "array<int>",
    "rel_id": "bigint",
    "definition": (
        "struct<primary_key:array<string>,composite_key:boolean,unique_keys:array<string>,"
        "column_names:array<string>,junction:boolean,self_referencing:boolean,"
        "row_count:bigint,rows_stored_as:string>"
    ),
}
MEMORY_COLUMNS = {
    "id": "string",
    "collection": "string",
    "entity": "string",
    "text": "string",
    **_ORIGIN_COLUMNS,
}
EDGE_COLUMNS = {"src": "string", "dst": "string", "edge_no": "int"}


@dataclass(frozen=True)
class Corpus:
    """Documents (including table definitions), memories, and the edges between documents."""

    documents: DataFrame
    memories: DataFrame
    edges: DataFrame

    def items(self) -> DataFrame:
        """Return the union of documents and memories, with an unqualified `table_name` column."""
        items = self.documents.unionByName(self.memories, allowMissingColumns=True)
        return items.selectExpr("*", "pg_table AS table_name")


def extract_edges(documents: DataFrame) -> DataFrame:
    """Return one row per link from a document to a table definition, numbered per document."""
    exploded_df = documents.selectExpr(
        "id AS src", "posexplode(relations) AS (at, dst)"
    )
    return exploded_df.selectExpr("src", "dst", "at + 1 AS edge_no")


def origin_metadata(plan: TablePlan, part: str, options: Options) -> dict[str, str]:
    """Return SQL expressions for the source metadata of every item built from a table's rows."""
    return {
        "source_name": literal(plan.qualified_name),
        "pg_schema": literal(plan.schema),
        "pg_table": literal(plan.name),
        "pg_kind": literal(plan.kind),
        "pg_part": literal(part),
        "pg_database": literal(options.database),
        "source_layer": literal(plan.layer),
        "related_tables": string_array(plan.related_tables),
    }


def conform_to_layout(
    rows: DataFrame, layout: dict[str, str], *keep: str, **exprs: str
) -> DataFrame:
    """Select `exprs` as the columns of `layout`, filling missing columns with typed nulls."""
    columns = [
        f"{exprs.get(name, f'CAST(NULL AS {data_type})')} AS {name}"
        for name, data_type in layout.items()
    ]
    return rows.selectExpr(*columns, *keep)


def layout_to_ddl(layout: dict[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in layout.items())
