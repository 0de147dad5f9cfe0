"""Jobs that read a warehouse's catalog: its tables, keys, relationships and routing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecontext.functions.sql import is_in
from tablecontext.jobs.outputs import save_output
from tablecontext.jobs.shop import shop_source, load_shop_tables
from tablecontext.operators.ordering import number_within_groups
from tablecontext.options import Options
from tablecontext.plans import catalog, relations, routing
from tablecontext.plans.discovery import suggest_keys
from tablecontext.plans.unique_columns import build_key_report
from tablecontext.sources.declared import profile_columns

SKIP_WORKING_TABLES_OPTIONS = Options(skip_tables=["scratch", "import_rows", "users"])
BILLING_WITHOUT_PAYMENTS_OPTIONS = Options(
    tables=["invoices", "invoice_lines", "payments", "refunds"],
    skip_tables=["payments"],
)
ROUTING_OVERRIDE_OPTIONS = Options(
    memory_tables=["users", "staff", "payments"],
    episode_tables=["payments", "visits", "regions", "audit_trail"],
)


def warehouse_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the structure of every table in every schema."""
    return catalog.get_table_structures(shop_source(spark, data_dir).catalog())


def listed(column_name: str, separator: str = ",") -> Column:
    """Join an array column into a delimited string, keeping the column name."""
    return F.array_join(column_name, separator).alias(column_name)


def catalog_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables and views of every schema with migration order, comments and view SQL."""
    tables = catalog.list_tables(shop_source(spark, data_dir).catalog())
    return catalog.with_table_order(tables).select(
        "rel_id",
        "schema_name",
        "table_name",
        "kind",
        "table_order",
        "table_comment",
        "view_sql",
    )


def catalog_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each table's columns, numbered consecutively, with nullability and formatted default."""
    columns = warehouse_shapes(spark, data_dir).selectExpr(
        "rel_id", "posexplode(columns) AS (at, c)"
    )
    return columns.selectExpr(
        "rel_id",
        "at + 1 AS column_no",
        "c.name AS column_name",
        "c.data_type",
        "c.nullable",
        f"{catalog.column_default_expr('c.column_default')} AS default_text",
    )


def catalog_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every primary and unique key with its column names in declared order."""
    keys = warehouse_shapes(spark, data_dir).selectExpr("rel_id", "inline_outer(keys)")
    return keys.filter("constraint_id IS NOT NULL").select(
        "constraint_id",
        "rel_id",
        "constraint_name",
        "contype",
        listed("key_columns"),
        F.expr("size(key_columns) > 1 AS composite"),
    )


def catalog_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List foreign keys as many-to-one relations with column mappings and ON DELETE actions."""
    key_window = Window.partitionBy("rel_id").orderBy(
        "constraint_name", "constraint_id"
    )
    return relations.foreign_keys(warehouse_shapes(spark, data_dir)).select(
        "constraint_id",
        "rel_id",
        F.row_number().over(key_window).alias("key_no"),
        "constraint_name",
        listed("key_columns"),
        "target_rel_id",
        "target_table",
        listed("target_columns"),
        "on_delete",
    )


def catalog_from_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Profile the raw files to build a column catalog with exact row and null counts."""
    return save_output(
        profile_columns(_load_raw_tables(spark, data_dir)), output, "file_catalog"
    )


def suggest_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest keys for files that have no catalog, based only on column values."""
    return suggest_keys(_load_raw_tables(spark, data_dir))


def discover_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every candidate key (minimal unique column combination) of each raw file."""
    line_items = shop_source(spark, data_dir).table("lineitem")
    return build_key_report(
        _load_raw_tables(spark, data_dir) | {"lineitem": line_items}
    )


def select_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each table passes the allow and skip lists, or why it is excluded."""
    options = BILLING_WITHOUT_PAYMENTS_OPTIONS
    verdict_expr = f"""CASE WHEN {catalog.table_filter_expr("table_name", options)} THEN 'selected'
                       WHEN {is_in("table_name", options.skip_tables)} THEN 'skipped'
                       ELSE 'not allowed' END AS verdict"""
    tables = catalog.list_tables(shop_source(spark, data_dir).catalog())
    return tables.selectExpr("rel_id", "qualified_name", verdict_expr)


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per selected table with its columns, keys and view SQL."""
    table_filter = catalog.table_filter_expr("table_name", SKIP_WORKING_TABLES_OPTIONS)
    unique_keys = F.transform(
        "unique_keys", lambda key_columns: F.array_join(key_columns, ",")
    )
    return (
        warehouse_shapes(spark, data_dir)
        .filter(table_filter)
        .select(
            "rel_id",
            "qualified_name",
            "kind",
            F.array_join("columns.name", ",").alias("column_names"),
            listed("primary_key"),
            (F.size("primary_key") > 1).alias("composite_key"),
            F.array_join(unique_keys, ";").alias("unique_keys"),
            "view_sql",
        )
    )


def detect_time_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's best event-time column and the number of candidate columns."""
    return warehouse_shapes(spark, data_dir).selectExpr(
        "rel_id",
        f"{routing.time_column_expr()} AS time_column",
        f"size({routing.TEMPORAL_COLUMNS_EXPR}) AS temporal_columns",
    )


def detect_person_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag tables whose rows represent people, based on the table name or its columns."""
    flags = warehouse_shapes(spark, data_dir).selectExpr(
        "rel_id",
        f"{routing.HAS_PERSON_NAME_EXPR} AS by_name",
        f"{routing.HAS_PERSON_COLUMN_EXPR} AS by_column",
    )
    return flags.selectExpr("*", "by_name OR by_column AS person_like")


def classify_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Route every table to the knowledge, episode or memory layer and write the result."""
    routed_df = routing.with_routing(warehouse_shapes(spark, data_dir))
    columns = ["rel_id", "qualified_name", "layer", "time_column", "entity"]
    return save_output(routed_df.select(*columns), output, "routing")


def classify_with_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route tables using explicit overrides and flag differences from automatic routing."""
    routed_df = routing.with_routing(
        warehouse_shapes(spark, data_dir), ROUTING_OVERRIDE_OPTIONS
    )
    comparison_df = routed_df.selectExpr(
        "rel_id", "layer", "time_column", f"{routing.layer()} AS automatic_layer"
    )
    return comparison_df.selectExpr("*", "layer != automatic_layer AS differs")


def one_to_many(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each table's incoming foreign keys from the same schema as one-to-many relations."""
    endpoints = relations.get_foreign_key_endpoints(
        relations.foreign_keys(warehouse_shapes(spark, data_dir))
    )
    incoming_keys = endpoints.filter("incoming")
    return number_within_groups(
        incoming_keys, ["rel_id"], relations.ENDPOINT_SORT_COLUMNS, "child_no"
    ).select(
        "constraint_id",
        "rel_id",
        F.col("child_no").cast("int"),
        F.col("other_rel_id").alias("child_rel_id"),
        F.col("other_table").alias("child_table"),
        F.array_join("key_columns", ",").alias("child_columns"),
        F.array_join("target_columns", ",").alias("local_columns"),
    )


def junction_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag junction tables and self-referencing tables."""
    return _load_tables_with_outgoing_keys(spark, data_dir).select(
        "rel_id",
        F.size("outgoing").alias("outgoing_keys"),
        "junction",
        "self_referencing",
    )


def many_to_many(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the many-to-many relations defined by each junction table."""
    pairs = F.posexplode(F.expr(relations.JUNCTION_PAIRS_EXPR)).alias("at", "pair")
    return (
        _load_tables_with_outgoing_keys(spark, data_dir)
        .select("rel_id", "qualified_name", pairs)
        .select(
            "rel_id",
            (F.col("at") + 1).alias("pair_no"),
            F.col("qualified_name").alias("through_table"),
            F.array_join("pair.local_columns", ",").alias("local_columns"),
            "pair.target_table",
            F.array_join("pair.target_columns", ",").alias("target_columns"),
        )
    )


def related_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct tables, parents first, whose definitions a table's documents link to."""
    endpoints = relations.get_foreign_key_endpoints(
        relations.foreign_keys(warehouse_shapes(spark, data_dir))
    )
    related_df = relations.get_related_tables(endpoints)
    return number_within_groups(
        related_df, ["rel_id"], ["first_end"], "related_no"
    ).select(
        "rel_id", "related_rel_id", F.col("related_no").cast("int"), "related_table"
    )


def _load_raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {table.plan.name: table.rows for table in load_shop_tables(spark, data_dir)}


def _load_tables_with_outgoing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    structures = warehouse_shapes(spark, data_dir)
    endpoints = relations.get_foreign_key_endpoints(relations.foreign_keys(structures))
    return relations.with_relations(structures, endpoints.filter("NOT incoming"))
