"""Migration tests on a small synthetic shop dataset with hand-computed expected results."""

from datetime import timedelta

import pytest

from tablecontext import (
    Declared,
    DeclaredSource,
    ForeignKey,
    Migration,
    Options,
    Table,
    TablePlan,
)
from tablecontext.jobs.shop import order_summary
from tablecontext.operators.audits import check_edge_resolution
from tablecontext.operators.documents import explode_document_lines
from tablecontext.operators.frames import create_local_df
from tablecontext.operators.packing import assign_lines
from tablecontext.plans.relations import JUNCTION_PAIRS_EXPR
from tablecontext.retrieval.context import get_linked_definitions
from tests.support import collect_as_dict, collect_sorted_rows, utc

NOW = utc(2026, 8, 6, 14, 46, 1)
BUYERS = ["Ada Quill", "Bo Marsh", "Ines Vale"]
PRODUCT_NAMES = ["Garden Hose", "Nimbus Headphones", "Wool Blanket"]
STATUSES = ["pending", "packed", "received"]
ITEM_SCHEMA = "order_id int, product_id int, quantity int, unit_cents int"


@pytest.fixture(scope="module")
def migration(spark):
    def make_table(schema, rows, primary_key=("id",), **references):
        foreign_keys = [
            ForeignKey([column], target) for column, target in references.items()
        ]
        return Declared(create_local_df(spark, rows, schema), primary_key, foreign_keys)

    order_items = {
        (order_id, 1 + order_id * k % 30): (k, 250 * order_id)
        for order_id in range(1, 121)
        for k in (3, 2, 1)
    }
    tables = {
        "customers": make_table(
            "id int, email string, full_name string",
            [(n, f"b{n}@example.org", f"{BUYERS[n % 3]} {n}") for n in range(1, 41)],
        ),
        "categories": make_table(
            "id int, parent_id int",
            enumerate([None, None, 1, 1, 2], 1),
            parent_id="categories",
        ),
        "products": make_table(
            "id int, sku string, name string, price_cents int, category_id int",
            [
                (
                    n,
                    f"SKU-{n:04d}",
                    f"{PRODUCT_NAMES[n % 3]} v{n}",
                    10_037 * n,
                    3 + n % 3,
                )
                for n in range(1, 31)
            ],
            category_id="categories",
        ),
        "tags": make_table("id int, label string", enumerate("abcd", 1)),
        "product_tags": make_table(
            "product_id int, tag_id int",
            {(n, 1 + n * k % 4) for n in range(1, 31) for k in (1, 2)},
            ["product_id", "tag_id"],
            product_id="products",
            tag_id="tags",
        ),
        "orders": make_table(
            "id int, customer_id int, status string, placed_at timestamp",
            [
                (n, 1 + n % 40, STATUSES[n % 3], NOW - timedelta(hours=n))
                for n in range(1, 121)
            ],
            customer_id="customers",
        ),
        "order_items": make_table(
            ITEM_SCHEMA,
            [(*key, *values) for key, values in order_items.items()],
            ["order_id", "product_id"],
            order_id="orders",
            product_id="products",
        ),
    }
    summary_view = Declared(
        tables["orders"].rows.select("id"), view_sql="SELECT id FROM orders"
    )
    return Migration(
        DeclaredSource(spark, {**tables, "order_summary": summary_view}), "public"
    )


@pytest.fixture(scope="module")
def corpus(migration):
    return migration.corpus()


def test_renders_record_episode_and_junction_rows_as_sentences(corpus):
    lines = collect_as_dict(explode_document_lines(corpus.documents), "label", "line")
    assert [
        lines[label] for label in ("products/1", "orders/120", "product_tags/1-2")
    ] == [
        "products/1 - sku: SKU-0001; name: Nimbus Headphones v1; price_cents: 10037; "
        "category_id: 4. Belongs to categories/4.",
        "On 2026-08-01 14:46:01Z, orders/120 was recorded with customer_id: 1; status: pending. "
        "Belongs to customers/1.",
        "product_tags/1-2 links products/1 and tags/2.",
    ]


def test_document_memory_and_edge_counts(corpus):
    relation_counts_df = corpus.documents.selectExpr(
        "pg_part = 'ontology' AS defines", "size(relations) AS n"
    )
    assert collect_sorted_rows(relation_counts_df.groupBy("defines").count()) == [
        (False, 8),
        (True, 8),
    ]
    assert collect_sorted_rows(relation_counts_df.groupBy("defines").sum("n")) == [
        (False, 21),
        (True, 12),
    ]
    assert (corpus.memories.count(), corpus.edges.count()) == (40, 33)


def test_hits_expand_to_definitions_one_hop_away(spark, corpus):
    hit_rows = [
        (7, 1, "pg::public.tags::table"),
        (7, 2, "pg::public.tags::rows::00000"),
    ]
    hits_df = create_local_df(
        spark, hit_rows, "question_id long, hit_rank int, id string"
    )
    definitions_df = get_linked_definitions(hits_df, corpus.documents)
    assert collect_sorted_rows(
        definitions_df, "definition_id", "best_hit_rank", "hit_count", "is_hit"
    ) == [
        ("pg::public.product_tags::table", 1, 2, False),
        ("pg::public.tags::table", 2, 1, True),
    ]


def test_junction_table_relations_are_bidirectional(migration):
    pairs_df = migration.described.selectExpr(
        "table_name", f"inline({JUNCTION_PAIRS_EXPR})"
    )
    assert collect_sorted_rows(pairs_df) == [
        ("order_items", ["order_id"], "public.products", ["id"]),
        ("order_items", ["product_id"], "public.orders", ["id"]),
        ("product_tags", ["product_id"], "public.tags", ["id"]),
        ("product_tags", ["tag_id"], "public.products", ["id"]),
    ]


def test_edge_is_dangling_when_target_definition_is_rejected(spark):
    tables_df = create_local_df(
        spark, enumerate("abc"), "rel_id long, qualified_name string"
    )
    neighbours_df = create_local_df(
        spark,
        [(0, 1, "b", 1), (0, 2, "c", 2), (2, 0, "a", 1)],
        "rel_id long, related_rel_id long, related_table string, first_end int",
    )
    responses_df = tables_df.selectExpr(
        "'document' AS call_kind",
        "'pg::' || qualified_name || '::table' AS item_id",
        "IF(rel_id = 2, 'refused', NULL) AS error_text",
    )
    assert collect_sorted_rows(
        check_edge_resolution(tables_df, neighbours_df, responses_df).drop("id")
    ) == [(0, 2, 1, 1, "pg::c::table"), (1, 0, 0, 0, None)]


def test_line_numbers_restart_in_each_document(spark):
    table = Table(TablePlan("t", ["id"]), spark.range(5))
    options = Options(batch_size=3, target_bytes=60)
    assert collect_sorted_rows(assign_lines(table, {"id": "id"}, options)) == [
        (0, 0, 1, 30),
        (1, 0, 2, 30),
        (2, 1, 1, 30),
        (3, 2, 1, 30),
        (4, 2, 2, 30),
    ]


def test_order_summary_avoids_overflow_and_drops_orphaned_orders(spark, tmp_path):
    orders = [(1, 1, "a"), (2, 1, "b"), (3, 9, "c")]
    tables = {
        "customers": ([(1, "Ada")], "id int, full_name string"),
        "shop_orders": (orders, "id int, customer_id int, status string"),
        "order_items": (
            [(1, 1, 3, 2 * 10**9), (1, 2, -1, 5), (3, 1, 1, 1)],
            ITEM_SCHEMA,
        ),
    }
    for name, (rows, schema) in tables.items():
        create_local_df(spark, rows, schema).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert collect_sorted_rows(order_summary(spark, str(tmp_path))) == [
        (1, "Ada", "a", 2, 5_999_999_995),
        (2, "Ada", "b", 0, 0),
    ]
