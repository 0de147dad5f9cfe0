"""Tests comparing keys inferred from column names and values with the tables' known keys."""

import pytest

from tablecontext.jobs import migrations, shop
from tablecontext.jobs.plain_sql import load_sql
from tablecontext.operators.frames import create_local_df
from tablecontext.plans.keys import FOREIGN, PRIMARY, UNIQUE, Key, complete_keys
from tests.support import collect_as_dict


def get_key_signatures(keys):
    return {(key.table, key.kind, *key.columns, key.target) for key in keys}


@pytest.fixture(scope="module")
def tables(spark):
    table_specs = {
        "Classes": (
            "room_no int, ID long, ParentID int",
            [(7, 1, None), (8, 2, 1), (9, 3, 1)],
        ),
        "lessons": (
            "class_id int, no int, at int",
            [(1, 1, 10), (1, 2, 11), (2, 1, 12)],
        ),
        "notes": ("lesson_no long, class_id long", [(2, 1), (2, 1), (1, 2), (None, 3)]),
        # Each value of the composite key (2, 2) exists in lessons, but the pair does not.
        "wishes": ("id int, class_id int, lesson_no int", [(1, 2, 2), (2, 2, 2)]),
        "doors": (
            "id int, room_no int, class_id string",
            [(1, 7, "1"), (None, 7, "1")],
        ),
        "plans": ("id int, wish_id int", []),
        "odd `names`": ("`?` string, `a.b` double", [("x", 1.0)]),
    }
    return {
        name: create_local_df(spark, rows, schema)
        for name, (schema, rows) in table_specs.items()
    }


def test_keys_are_inferred_from_names_and_validated_against_values(tables):
    assert get_key_signatures(complete_keys(tables)) == {
        ("Classes", PRIMARY, "ID", None),
        ("Classes", UNIQUE, "room_no", None),
        ("Classes", FOREIGN, "ParentID", "Classes"),
        ("lessons", PRIMARY, "class_id", "no", None),
        ("lessons", FOREIGN, "class_id", "Classes"),
        ("notes", FOREIGN, "class_id", "Classes"),
        ("notes", FOREIGN, "class_id", "lesson_no", "lessons"),
        ("wishes", PRIMARY, "id", None),
        ("wishes", FOREIGN, "class_id", "Classes"),
        ("doors", FOREIGN, "room_no", "Classes"),
        ("plans", PRIMARY, "id", None),
    }
    assert complete_keys({}) == []


def test_declared_keys_take_precedence(tables):
    declared_keys = [
        Key("Classes", "by_room", PRIMARY, ["room_no"]),
        Key("Classes", "guardian", FOREIGN, ["ParentID"], "parents", ["id"], "people"),
    ]
    assert complete_keys({"Classes": tables["Classes"]}, declared_keys) == declared_keys


def test_migration_with_inferred_keys_matches_migration_with_catalog(
    spark, tiny_dir, tiny_db
):
    """Inference misses only `referred_by` (names no table) and the link to the absent tags table."""
    plans = (shop.CATEGORIES, shop.PRODUCTS, shop.SHOP_ORDERS, shop.ORDER_ITEMS)
    predicate = (
        f"source_layer != 'ontology' AND table_name IN {tuple(p.name for p in plans)}"
    )
    select_clause = "SELECT id, replace(text, 'a PostgreSQL table', 'a Spark table')"
    expected = tiny_db.sql(
        f"{select_clause} FROM ({load_sql('context_corpus')}) WHERE {predicate}"
    )
    actual = migrations.migrate_undeclared_tables(spark, tiny_dir)
    assert (
        collect_as_dict(actual.filter(predicate), "id", "text")
        == dict(expected.fetchall())
        != {}
    )
    ((customer_count,),) = tiny_db.sql("SELECT count(*) FROM customers").fetchall()
    assert actual.filter("source_layer = 'memory'").count() == customer_count
