"""The shop schema: its tables, their keys and one view that is computed rather than stored."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecontext.concurrency import for_each
from tablecontext.options import DEFAULT_OPTIONS, Options
from tablecontext.pipelines.migration import Migration
from tablecontext.plans.table import EPISODE, MEMORY, ForeignKey, Table, TablePlan
from tablecontext.sources.parquet import ParquetSource

SCHEMA = "public"

CUSTOMERS = TablePlan(
    "customers", ["id"], [ForeignKey(["referred_by"], "customers")], MEMORY
)
CATEGORIES = TablePlan("categories", ["id"], [ForeignKey(["parent_id"], "categories")])
PRODUCTS = TablePlan("products", ["id"], [ForeignKey(["category_id"], "categories")])
PRODUCT_TAGS = TablePlan(
    "product_tags",
    ["product_id", "tag_id"],
    [ForeignKey(["product_id"], "products"), ForeignKey(["tag_id"], "tags")],
)
SHOP_ORDERS = TablePlan(
    "shop_orders",
    ["id"],
    [
        ForeignKey(["customer_id"], "customers"),
        ForeignKey(["gift_sku"], "products", ["sku"]),
    ],
    EPISODE,
    time_column="placed_at",
)
ORDER_ITEMS = TablePlan(
    "order_items",
    ["order_id", "product_id"],
    [ForeignKey(["order_id"], "shop_orders"), ForeignKey(["product_id"], "products")],
)
ORDER_SUMMARY = TablePlan("order_summary", kind="view")

TABLES = (CUSTOMERS, CATEGORIES, PRODUCTS, PRODUCT_TAGS, SHOP_ORDERS, ORDER_ITEMS)


def shop_source(spark: SparkSession, data_dir: str) -> ParquetSource:
    return ParquetSource(spark, data_dir, views={ORDER_SUMMARY.name: _summarise_orders})


def read_shop_rows(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return shop_source(spark, data_dir).table(name)


def shop_table(spark: SparkSession, data_dir: str, plan: TablePlan) -> Table:
    """Load a table with the keys declared above, for jobs that do not need the catalog."""
    return Table(plan, read_shop_rows(spark, data_dir, plan.name))


def load_shop_tables(
    spark: SparkSession, data_dir: str, plans: Iterable[TablePlan] = TABLES
) -> list[Table]:
    return for_each(spark, partial(shop_table, spark, data_dir), plans)


def build_shop_migration(
    spark: SparkSession, data_dir: str, options: Options = DEFAULT_OPTIONS
) -> Migration:
    """Build a migration of the whole schema, with keys and routing taken from the catalog."""
    return Migration(shop_source(spark, data_dir), SCHEMA, options)


def order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer name, item count and total for each order with a matching customer."""
    return read_shop_rows(spark, data_dir, ORDER_SUMMARY.name)


def _summarise_orders(source: ParquetSource) -> DataFrame:
    """Build the order summary, aggregating items before the join so a large order is one row.

    The customer join is skewed because the guest customer has a large share of all orders. Both
    sides of that join are plain scans, which lets adaptive query execution split the hot key.
    """
    orders = source.table("shop_orders").selectExpr(
        "id AS order_id", "customer_id", "status"
    )
    customers = source.table("customers").selectExpr(
        "id AS customer_id", "full_name AS customer"
    )
    line_total_cents = F.col("quantity").cast("bigint") * F.col("unit_cents")
    totals = (
        source.table("order_items")
        .groupBy("order_id")
        .agg(
            F.count("*").alias("item_count"),
            F.sum(line_total_cents).alias("total_cents"),
        )
    )
    return (
        orders.join(customers, "customer_id")
        .join(totals, "order_id", "left")
        .select("order_id", "customer", "status", "item_count", "total_cents")
        .fillna(0, ["item_count", "total_cents"])
    )
