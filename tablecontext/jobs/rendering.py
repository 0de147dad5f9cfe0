"""Jobs that expose each stage of rendering typed rows as lines and packing them into documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecontext.concurrency import for_each
from tablecontext.functions.times import format_readable_time
from tablecontext.functions.values import time_format_steps
from tablecontext.jobs import shop
from tablecontext.jobs.shop import (
    build_shop_migration,
    read_shop_rows,
    shop_table,
    load_shop_tables,
)
from tablecontext.operators.frames import union_all
from tablecontext.operators.packing import assign_lines, compute_row_positions
from tablecontext.operators.printing import build_format_recipe, select_stepwise
from tablecontext.operators.render import extract_all_links, render
from tablecontext.options import DEFAULT_OPTIONS, MAX_VALUE_CHARS, Options
from tablecontext.plans.table import ForeignKey, TablePlan

FREE_TEXT_COLUMNS = {
    "customers": "notes",
    "products": "description",
    "shop_orders": "note",
}
TYPED_COLUMNS = {
    "products": [
        "sku",
        "price_cents",
        "weight_kg",
        "tax_rate",
        "in_stock",
        "keywords",
        "thumbnail",
    ],
    "customers": ["created_at", "born_on", "newsletter"],
}
REPLY_LOG = TablePlan(
    "store_replies",
    foreign_keys=[
        ForeignKey(["rel_id"], "db_relations"),
        ForeignKey(["run_id", "item_id"], "uploads"),
    ],
)
SMALL_DOCUMENT_OPTIONS = Options(batch_size=250, target_bytes=512)


def clean_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize whitespace in the shop's free-text columns and truncate long values."""

    def clean_column(table: str, column: str) -> DataFrame:
        truncated_expr = f"(length({column}) > {MAX_VALUE_CHARS}) IS TRUE"
        return _format_table_columns(spark, data_dir, table, [column]).selectExpr(
            "table_name", "id", f"{column} AS cleaned", f"{truncated_expr} AS truncated"
        )

    return union_all(
        clean_column(table, column) for table, column in FREE_TEXT_COLUMNS.items()
    )


def stringify_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format typed columns as they appear in rendered lines, unpivoted to one row per value."""

    def format_and_unpivot(table: str, columns: list[str]) -> DataFrame:
        formatted_df = _format_table_columns(spark, data_dir, table, columns)
        return formatted_df.unpivot(
            ["table_name", "id"], columns, "column_name", "value_text"
        )

    return union_all(
        format_and_unpivot(table, columns) for table, columns in TYPED_COLUMNS.items()
    )


def render_nested_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the products' array and object columns as compact JSON within the length limit."""
    nested_columns = ["keywords", "specs", "embedding"]
    formatted_df = _format_table_columns(spark, data_dir, "products", nested_columns)
    return formatted_df.selectExpr(
        "id", *[f"{name} AS {name}_text" for name in nested_columns]
    )


def event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the orders' free-text delivery dates as UTC times, with null for invalid values."""
    orders = read_shop_rows(spark, data_dir, "shop_orders")
    steps = time_format_steps(orders.schema["promised_for"].dataType)
    parsed_df = select_stepwise(
        orders, {"iso_time": ("promised_for", steps)}, keep=["id"]
    )
    return parsed_df.selectExpr(
        "*", f"{format_readable_time('iso_time')} AS readable_time"
    )


def row_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive record-to-record links from foreign key values, without joining to parent tables."""
    return extract_all_links(load_shop_tables(spark, data_dir)).drop("table_name")


def render_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each row of the lookup and junction tables as one line."""
    tables = load_shop_tables(
        spark, data_dir, [shop.CATEGORIES, shop.PRODUCTS, shop.PRODUCT_TAGS]
    )
    return union_all(render(table).select("label", "line") for table in tables)


def render_keyless_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the reply log, which has duplicate rows, a composite foreign key and no primary key."""
    return render(shop_table(spark, data_dir, REPLY_LOG)).select("label", "line")


def render_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each order as one timestamped sentence."""
    orders = shop_table(spark, data_dir, shop.SHOP_ORDERS)
    return render(orders, keep={"id": "id"}).select("id", "event_time", "line")


def render_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the whole schema as one DataFrame of lines, formatting each table for its layer."""
    lines = build_shop_migration(spark, data_dir).lines()
    return lines.select("label", "table_name", "layer", "event_time", "line")


def row_ordinals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical sort position and batch of each order and order item in its table."""

    def compute_ordinals(plan: TablePlan) -> DataFrame:
        positions_df = compute_row_positions(shop_table(spark, data_dir, plan))
        return positions_df.select(F.lit(plan.name).alias("table_name"), "*")

    return union_all(
        for_each(spark, compute_ordinals, [shop.SHOP_ORDERS, shop.ORDER_ITEMS])
    )


def pack_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each order to a document and line, for the default and a much smaller target size."""
    orders = shop_table(spark, data_dir, shop.SHOP_ORDERS)

    def compute_assignments(options: Options) -> DataFrame:
        assignments_df = assign_lines(orders, {"id": "id"}, options)
        return assignments_df.selectExpr(f"{options.target_bytes} AS target_bytes", "*")

    return union_all(
        for_each(spark, compute_assignments, [DEFAULT_OPTIONS, SMALL_DOCUMENT_OPTIONS])
    )


def _format_table_columns(
    spark: SparkSession, data_dir: str, table: str, columns: Sequence[str]
) -> DataFrame:
    df = read_shop_rows(spark, data_dir, table).withColumn("table_name", F.lit(table))
    format_recipes = {name: build_format_recipe(df, name) for name in columns}
    return select_stepwise(df, format_recipes, keep=["table_name", "id"])
