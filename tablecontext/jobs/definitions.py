"""Jobs that generate a plain-language definition for every table in a warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecontext.jobs.catalog import listed, warehouse_shapes
from tablecontext.jobs.outputs import open_output_store
from tablecontext.operators import definitions
from tablecontext.operators.corpus import DEFINITIONS
from tablecontext.operators.payloads import document_envelope
from tablecontext.pipelines.storing import store_definitions
from tablecontext.plans.catalog import with_table_order
from tablecontext.plans.describe import describe_tables
from tablecontext.plans.relations import (
    foreign_keys,
    get_foreign_key_endpoints,
    with_relations,
)
from tablecontext.sinks.store import DOCUMENTS


def definition_column_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one sentence per column and unique key."""
    structures = warehouse_shapes(spark, data_dir)
    outgoing_keys = get_foreign_key_endpoints(foreign_keys(structures)).filter(
        "NOT incoming"
    )
    lines_expr = f"posexplode({definitions.COLUMN_LINES_SQL}) AS (at, line)"
    lines_df = with_relations(structures, outgoing_keys).selectExpr(
        "rel_id", lines_expr
    )
    return lines_df.selectExpr("rel_id", "at + 1 AS line_no", "line")


def definition_relationship_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one sentence per relationship for every table."""
    structures = warehouse_shapes(spark, data_dir)
    return definitions.build_relationship_lines(
        structures, get_foreign_key_endpoints(foreign_keys(structures))
    )


def definition_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each table and view definition as Markdown, using the catalog's row estimate."""
    markdown = F.expr(definitions.definition_markdown("row_estimate"))
    return describe_tables(warehouse_shapes(spark, data_dir)).select(
        "rel_id", markdown.alias("text")
    )


def definition_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store a definition with structural metadata and relations for every table."""
    store = open_output_store(spark, output)
    store_definitions(store, _build_all_definitions(spark, data_dir))
    return store.read(DOCUMENTS, DEFINITIONS).select(
        "rel_id",
        "id",
        "filename",
        "text",
        "definition.rows_stored_as",
        "definition.row_count",
        F.array_join("definition.primary_key", ",").alias("primary_key"),
        "definition.junction",
        "definition.self_referencing",
        listed("relations"),
    )


def definition_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each definition's metadata envelope: keys, columns, flags and related definitions."""
    envelope_expr = f"{document_envelope(declared=False)} AS envelope"
    return _build_all_definitions(spark, data_dir).selectExpr(
        "rel_id", "id", envelope_expr
    )


def _build_all_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    descriptions = describe_tables(with_table_order(warehouse_shapes(spark, data_dir)))
    return definitions.build_table_definitions(
        descriptions.selectExpr("*", "row_estimate AS row_count")
    )
