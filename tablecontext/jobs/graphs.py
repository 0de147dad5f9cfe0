"""Jobs that run multi-hop traversals of the foreign key graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecontext.jobs import shop
from tablecontext.jobs.outputs import save_output
from tablecontext.jobs.shop import build_shop_migration, shop_source, shop_table
from tablecontext.operators import graph
from tablecontext.operators.frames import lookup_join
from tablecontext.operators.navigation import links_between_items
from tablecontext.operators.render import extract_all_links, row_label
from tablecontext.plans.catalog import Catalog, list_tables, get_table_structures
from tablecontext.plans.relations import (
    foreign_keys,
    get_foreign_key_endpoints,
    get_related_tables,
)
from tablecontext.scratch import materialize

BILLING_TABLES = ("invoices", "invoice_lines", "payments")
CONTEXT_HOPS = 3


def hierarchy_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's root and full path, or the reason they cannot be resolved."""
    categories = shop_table(spark, data_dir, shop.CATEGORIES)
    node_exprs = ["id", "parent_id AS parent", f"{row_label(categories)} AS label"]
    return graph.find_paths_to_root(categories.rows.selectExpr(*node_exprs))


def item_links(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write links from each document and memory to the items holding the records it references."""
    migration = build_shop_migration(spark, data_dir)
    links = links_between_items(migration.corpus(), extract_all_links(migration.tables))
    return save_output(links, output, "item_links")


def linked_table_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tables into connected components that can be migrated without breaking foreign keys."""
    catalog = shop_source(spark, data_dir).catalog()
    tables = list_tables(catalog).selectExpr("rel_id AS id", "schema_name")
    components = materialize(
        graph.connected_components(tables, _build_foreign_key_edges(catalog))
    )
    component_stats = components.groupBy("component").agg(
        F.min("id").alias("group_id"),
        F.count("*").alias("group_tables"),
        F.count_distinct("schema_name").alias("group_schemas"),
    )
    assignments = components.selectExpr("id AS rel_id", "component")
    return lookup_join(assignments, component_stats, "component").drop("component")


def selection_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the billing tables and their transitive foreign key dependencies."""
    catalog = shop_source(spark, data_dir).catalog()
    tables = list_tables(catalog).withColumnRenamed("rel_id", "id")
    seed_tables = tables.filter(F.col("table_name").isin(*BILLING_TABLES))
    reachable_tables = graph.find_nearest_seeds(
        seed_tables, _build_foreign_key_edges(catalog)
    )
    return reachable_tables.join(tables, "id").selectExpr(
        "id AS rel_id", "qualified_name", "distance", "seed AS needed_by"
    )


def graph_context_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each table, list the tables within three hops and the first hop on the path to each."""
    structures = get_table_structures(shop_source(spark, data_dir).catalog())
    related_df = get_related_tables(get_foreign_key_endpoints(foreign_keys(structures)))
    edges = related_df.selectExpr("rel_id AS src", "related_rel_id AS dst")
    return graph.find_pairs_within_hops(edges, CONTEXT_HOPS).selectExpr(
        "src AS rel_id", "dst AS context_rel_id", "hops", "via AS via_rel_id"
    )


def _build_foreign_key_edges(catalog: Catalog) -> DataFrame:
    return foreign_keys(get_table_structures(catalog)).selectExpr(
        "rel_id AS src", "target_rel_id AS dst"
    )
