"""Jobs that migrate individual tables or a whole schema and return the stored output."""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecontext.concurrency import for_each
from tablecontext.jobs import shop
from tablecontext.jobs.outputs import next_output_path, open_output_store, save_output
from tablecontext.jobs.shop import (
    build_shop_migration,
    read_shop_rows,
    shop_source,
    shop_table,
)
from tablecontext.operators.corpus import DEFINITION_LAYER, extract_edges
from tablecontext.operators.frames import broadcast_if_small, latest_per_key, union_all
from tablecontext.operators.memories import row_memory_id
from tablecontext.operators.profiling import summarize_run
from tablecontext.operators.revisions import REVISION_COLUMNS, REVISION_ORDER
from tablecontext.options import DEFAULT_OPTIONS, Options
from tablecontext.pipelines.erasure import Link, erase
from tablecontext.pipelines.migration import Migration, migrate
from tablecontext.pipelines.preview import preview
from tablecontext.pipelines.revising import store_revised_table
from tablecontext.pipelines.storing import store_table
from tablecontext.plans.table import ForeignKey, Table, TablePlan
from tablecontext.sinks.store import DOCUMENTS, MEMORIES, ContextStore, StoredTable
from tablecontext.sources.declared import Declared, DeclaredSource, with_inferred_keys

PLAIN_FILE_OPTIONS = Options(source_system="Spark")
PARTIAL_MIGRATION_OPTIONS = Options(
    tables=[
        "categories",
        "customers",
        "products",
        "product_tags",
        "shop_orders",
        "Order_Items",
    ],
    skip_tables=["product_tags"],
    memory_tables=["products"],
    episode_tables=["categories", "customers", "products"],
)
DECLARED_FOREIGN_KEYS = {
    "region": [],
    "nation": [ForeignKey(["n_regionkey"], "region")],
    "customer": [ForeignKey(["c_nationkey"], "nation")],
    "orders": [ForeignKey(["o_custkey"], "customer")],
    "documents": [],
}
LINE_ITEMS = TablePlan(
    "lineitem",
    foreign_keys=[
        ForeignKey(["l_orderkey"], "orders"),
        ForeignKey(["l_partkey"], "part"),
        ForeignKey(["l_suppkey"], "supplier"),
    ],
)

_PLACEMENT_COLUMNS = ["id", "doc_index", "filename", "row_from", "row_to", "row_count"]


def context_corpus(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Migrate the full shop catalog and data into definitions, documents and memories."""
    target_path = open_output_store(spark, output).path
    return read_stored_items(
        migrate(shop_source(spark, data_dir), shop.SCHEMA, target_path)
    )


def migrate_with_options(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Migrate a subset of the shop tables using allow and skip lists and routing overrides."""
    source = shop_source(spark, data_dir)
    target_path = open_output_store(spark, output).path
    return read_stored_items(
        migrate(source, shop.SCHEMA, target_path, PARTIAL_MIGRATION_OPTIONS)
    )


def migrate_declared_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Migrate Parquet tables that have no catalog, using each first column as the primary key."""
    source_dfs = for_each(
        spark, shop_source(spark, data_dir).table, DECLARED_FOREIGN_KEYS
    )
    tables = {
        name: Declared(df, primary_key=df.columns[:1], foreign_keys=foreign_keys)
        for (name, foreign_keys), df in zip(
            DECLARED_FOREIGN_KEYS.items(), source_dfs, strict=True
        )
    }
    target_path = open_output_store(spark, output).path
    items = (
        migrate(
            DeclaredSource(spark, tables), "public", target_path, PLAIN_FILE_OPTIONS
        )
        .corpus()
        .items()
    )
    source_row_count = F.coalesce("row_count", F.lit(1)).alias("row_count")
    return items.filter(F.col("source_layer") != DEFINITION_LAYER).select(
        "id", "table_name", "source_layer", source_row_count, "text"
    )


def migrate_undeclared_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Migrate the raw shop files, inferring primary and foreign keys from names and values."""
    raw_tables = {
        table.plan.name: table.rows for table in shop.load_shop_tables(spark, data_dir)
    }
    source = DeclaredSource(spark, with_inferred_keys(raw_tables))
    store = open_output_store(spark, output)
    return read_stored_items(
        migrate(source, shop.SCHEMA, store.path, PLAIN_FILE_OPTIONS)
    )


def migrate_knowledge_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    """Store the order items as record documents of bounded size with stable IDs."""
    order_items = shop_table(spark, data_dir, shop.ORDER_ITEMS)
    return _write_and_read_back(order_items, DOCUMENTS, output, options).select(
        *_PLACEMENT_COLUMNS, "text"
    )


def migrate_episode_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the orders as episode documents, oldest first, each with its time range."""
    stored_df = _write_and_read_back(
        shop_table(spark, data_dir, shop.SHOP_ORDERS), DOCUMENTS, output
    )
    return stored_df.select(*_PLACEMENT_COLUMNS, "event_start", "event_end", "text")


def migrate_memory_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store one memory per customer, each in its own collection."""
    stored_df = _write_and_read_back(
        shop_table(spark, data_dir, shop.CUSTOMERS), MEMORIES, output
    )
    return stored_df.select("id", "collection", "entity", "text")


def migrate_view(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the order summary view and store its rows as record documents."""
    view = shop_table(spark, data_dir, shop.ORDER_SUMMARY)
    return _write_and_read_back(view, DOCUMENTS, output).select(
        *_PLACEMENT_COLUMNS, "text"
    )


def migrate_keyless_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store a large table that has no primary key, without dropping or duplicating rows."""
    line_items = shop_table(spark, data_dir, LINE_ITEMS)
    return _write_and_read_back(
        line_items, DOCUMENTS, output, PLAIN_FILE_OPTIONS
    ).select(*_PLACEMENT_COLUMNS, "text")


def memories_as_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the customers with memories disabled, packing their rendered lines into documents."""
    customers = shop_table(spark, data_dir, shop.CUSTOMERS)
    stored_df = _write_and_read_back(
        customers, DOCUMENTS, output, Options(emit_memories=False)
    )
    return stored_df.select(*_PLACEMENT_COLUMNS, "text", "source_layer")


def quarantine_memory_collisions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store customers keyed by email, rejecting all rows whose sanitized emails collide."""
    email_keyed_plan = dataclasses.replace(shop.CUSTOMERS, primary_key=["email"])
    customers = shop_table(spark, data_dir, email_keyed_plan)
    stored_df = _write_and_read_back(customers, MEMORIES, output).selectExpr(
        "id AS memory_id", "text"
    )
    return (
        customers.rows.selectExpr(
            "id AS customer_id", f"{row_memory_id(customers)} AS memory_id"
        )
        .join(stored_df, "memory_id", "left")
        .select(
            "customer_id",
            "memory_id",
            F.col("text").isNotNull().alias("accepted"),
            "text",
        )
    )


def upsert_memories(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the customer snapshot, then upsert memories from the change log."""
    customers = shop_table(spark, data_dir, shop.CUSTOMERS)
    store = open_output_store(spark, output)
    store_table(store, customers, run_id=1)
    store_revised_table(
        store,
        customers,
        read_shop_rows(spark, data_dir, "customer_revisions"),
        run_id=2,
    )
    return store.read(MEMORIES).select("id", "collection", "revision_id", "text")


def erase_people(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Migrate the shop, then erase deleted customers, cascading to their orders and order items.

    Returns each original item with its removed line count and current text (null if deleted).
    """
    migration = build_shop_migration(spark, data_dir)
    store = open_output_store(spark, output)
    migration.run(store)
    revisions = read_shop_rows(spark, data_dir, "customer_revisions").select(
        "id", *REVISION_COLUMNS
    )
    deleted_customers = latest_per_key(revisions, ["id"], REVISION_ORDER).filter(
        "deleted"
    )
    view_link = shop.ORDER_SUMMARY.name, ForeignKey(["order_id"], shop.SHOP_ORDERS.name)
    links = [view_link, *_find_missing_foreign_keys(migration)]
    changes = erase(
        store, migration, shop.CUSTOMERS.name, deleted_customers, links
    ).changes
    remaining_df = (
        store.corpus().items().filter(F.col("source_layer") != DEFINITION_LAYER)
    )
    joined_df = remaining_df.join(
        broadcast_if_small(changes.select("id", "removed")), "id", "left"
    )
    result_df = union_all([joined_df.fillna({"removed": 0}), changes.filter("deleted")])
    return result_df.select("id", "table_name", "removed", "text")


def preview_sample(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Dry run: write each table's definition and first item as Markdown, bypassing the store."""
    return preview(
        build_shop_migration(spark, data_dir),
        next_output_path(spark, output, "preview"),
    )


def migration_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Summarize the migration output per table, with totals for the run."""
    migration = build_shop_migration(spark, data_dir)
    return save_output(
        summarize_run(migration.described, migration.corpus()), output, "run_report"
    )


def document_edges(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the edges that link every document to its own and related table definitions."""
    return save_output(
        extract_edges(build_shop_migration(spark, data_dir).documents()),
        output,
        "edges",
    )


def _find_missing_foreign_keys(migration: Migration) -> list[Link]:
    """Return the expected shop foreign keys that are missing from the catalog.

    Erasure must still cascade to a customer's orders when the catalog is corrupt or incomplete.
    """
    catalog_keys = {
        (t.plan.name, *key.columns)
        for t in migration.tables
        for key in t.plan.foreign_keys
    }
    expected_keys = [
        (plan.name, key) for plan in shop.TABLES for key in plan.foreign_keys
    ]
    return [
        (name, key)
        for name, key in expected_keys
        if (name, *key.columns) not in catalog_keys
    ]


def _write_and_read_back(
    table: Table,
    kind: StoredTable,
    output: str | None,
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    store = open_output_store(table.rows.sparkSession, output)
    store_table(store, table, options)
    return store.read(kind, table.plan.qualified_name)


def read_stored_items(store: ContextStore) -> DataFrame:
    """Return every item in the store with its outgoing edge count."""
    edge_count = (
        F.coalesce(F.array_size("relations"), F.lit(0))
        .cast("bigint")
        .alias("edge_count")
    )
    columns = [
        "id",
        "table_name",
        "source_layer",
        "filename",
        "collection",
        "text",
        edge_count,
    ]
    return store.corpus().items().select(*columns)
