"""Tests for keys, relationships, routing and definitions on a synthetic catalog of edge cases."""

import pytest

from tablecontext import Options
from tablecontext.operators.definitions import (
    definition_markdown,
    build_relationship_lines,
)
from tablecontext.operators.frames import create_local_df
from tablecontext.plans import catalog, relations, routing
from tablecontext.plans.describe import (
    collect_table_plans,
    describe_schema,
    describe_tables,
)
from tablecontext.scratch import materialize
from tests.support import collect_as_dict, collect_sorted_rows

RELATIONS = [
    (1, "a.b", "Users", "r", False, None, None, 7),
    (2, "a.b", "seats", "p", False, "", None, None),
    (3, "a.b", "seats_2025", "r", True, None, None, None),
    (4, "a.b", "bookings", "r", False, "One\nper seat.", None, 12),
    (5, "a.b", "users", "v", False, None, "\xa0SELECT  1\n", None),
    (6, "other", "bookings", "r", False, None, "not a view", None),
    (7, "other", "bare", "r", False, None, None, None),
    (8, "other", "an_index", "i", False, None, None, None),
]
COLUMNS = [
    (1, 1, "id", "bigint", "NO", "nextval('s'::regclass)"),
    (1, 4, "boss", "bigint", "YES", ""),
    (2, 1, "row", "text", "NO", "'A'::character varying"),
    (2, 2, "no, really", "integer", "NO", None),
    (2, 3, "Email", "text", "yes", "'{}'::text[]"),
    (4, 1, "who", "bigint", "NO", None),
    (4, 2, "seat_no", "integer", "NO", None),
    (4, 3, "seat_row", "text", "NO", None),
    (4, 4, "occurred_at", "text", "YES", None),
    (4, 5, "updated_at", "date", "YES", None),
    (4, 6, "Created_At", "TIMESTAMP", "YES", "now()"),
    (6, 1, "id", "bigint", "NO", None),
]
CONSTRAINTS = [
    (1, 1, "pk", "p", [1], None, None, " "),
    (2, 1, "boss_fk", "f", [4], 1, [1], "n"),
    (3, 2, "b_pk", "p", [3], None, None, None),
    (4, 2, "a_pk", "p", [1, None, 9, 2], None, None, None),
    (5, 4, "pk", "p", [1, 2, 3], None, None, None),
    (6, 4, "seat_fk", "f", [2, 3], 2, [2, 1], "c"),
    (7, 4, "who_fk", "f", [1], 1, [1], None),
    (8, 4, "to_partition", "f", [1], 3, [1], "a"),
    (9, 4, "unequal", "f", [1, 2], 1, [1], "a"),
    (10, 4, "unmatched", "f", [1], 1, [2], "a"),
    (11, 4, "empty", "f", [], 1, [], "a"),
    (12, 4, "vanished", "u", [99], None, None, None),
    (13, 6, "abroad", "f", [1], 4, [1], "?"),
    (14, 6, "no_target", "f", [1], None, None, None),
]


@pytest.fixture(scope="module")
def untidy(spark):
    return catalog.Catalog(
        create_local_df(spark, RELATIONS, catalog.RELATIONS_SCHEMA),
        create_local_df(spark, COLUMNS, catalog.COLUMNS_SCHEMA),
        create_local_df(spark, CONSTRAINTS, catalog.CONSTRAINTS_SCHEMA),
    )


@pytest.fixture(scope="module")
def shapes(untidy):
    return materialize(catalog.get_table_structures(untidy))


def test_orders_partitioned_tables_first_and_views_last(untidy):
    tables = catalog.with_table_order(catalog.list_tables(untidy))
    assert collect_as_dict(tables, "rel_id", "table_order") == {
        2: 1,
        1: 2,
        4: 3,
        5: 4,
        7: 1,
        6: 2,
    }
    assert collect_sorted_rows(tables.filter("view_sql IS NOT NULL"), "view_sql") == [
        ("SELECT  1",)
    ]


def test_skips_unknown_key_columns_and_uses_first_primary_key(shapes):
    primary_keys = collect_as_dict(shapes, "rel_id", "primary_key")
    assert (primary_keys[2], primary_keys[7]) == (["row", "no, really"], [])
    assert collect_as_dict(shapes, "rel_id", "unique_keys")[4] == []


def test_drops_invalid_foreign_keys_and_orders_columns_by_target_key(shapes):
    foreign_keys = relations.foreign_keys(shapes)
    assert collect_sorted_rows(
        foreign_keys, "constraint_id", "key_columns", "target_columns", "on_delete"
    ) == [
        (2, ["boss"], ["id"], "SET NULL"),
        (6, ["seat_row", "seat_no"], ["row", "no, really"], "CASCADE"),
        (7, ["who"], ["id"], "NO ACTION"),
        (13, ["id"], ["who"], "NO ACTION"),
    ]


def test_related_tables_exclude_other_schemas(shapes):
    columns = ["rel_id", "related_tables", "junction", "self_referencing"]
    assert collect_sorted_rows(
        describe_tables(shapes).filter("rel_id IN (1, 4, 6)"), *columns
    ) == [
        (1, ["a.b.bookings"], False, True),
        (4, ["a.b.seats", "a.b.Users"], True, False),
        (6, [], False, False),
    ]


def test_automatic_routing(shapes):
    routed = routing.with_routing(shapes).filter("schema_name = 'a.b'")
    assert collect_sorted_rows(routed, "rel_id", "layer", "time_column", "entity") == [
        (1, "memory", None, "User"),
        (2, "knowledge", None, "seat"),
        (4, "episode", "Created_At", "booking"),
        (5, "knowledge", None, "user"),
    ]


def test_explicit_routing_list_disables_automatic_routing(shapes):
    options = Options(
        memory_tables=["seats", "bare"], episode_tables=["seats", "Users"]
    )
    layers = collect_as_dict(routing.with_routing(shapes, options), "rel_id", "layer")
    assert [layers[rel_id] for rel_id in (1, 2, 4, 7)] == [
        "episode",
        "memory",
        "knowledge",
        "knowledge",
    ]


def test_skipped_tables_remain_foreign_key_targets_but_not_related_tables(untidy):
    plans = collect_table_plans(
        describe_schema(untidy, "a.b", Options(skip_tables=["seats"]))
    )
    assert [plan.name for plan in plans] == ["Users", "bookings", "users"]
    assert [key.target for key in plans[1].foreign_keys] == ["seats", "Users"]
    assert plans[1].related_tables == ["a.b.Users"]


def test_renders_definition_markdown(shapes):
    descriptions = describe_tables(shapes)
    definitions = dict(
        descriptions.selectExpr("rel_id", definition_markdown("row_estimate")).collect()
    )
    assert definitions[1] == (
        "# a.b.Users\n\n"
        "a.b.Users is a PostgreSQL table holding 7 rows. Each row is identified by id.\n"
        "Its rows are stored in the context store as memories, one per entity.\n\n"
        "## Columns\n"
        "- id (bigint) - primary key, required, auto-generated.\n"
        "- boss (bigint) - references a.b.Users.id, optional.\n\n"
        "## Relationships\n"
        "- Each Users row belongs to one a.b.Users row, linked by Users.boss to a.b.Users.id.\n"
        "- Each Users row can have many a.b.Users rows, linked by a.b.Users.boss.\n"
        "- Each Users row can have many a.b.bookings rows, linked by a.b.bookings.who.\n"
        "- Users references itself, forming a hierarchy.\n"
    )
    assert definitions[5].endswith(
        "## Columns\n\n## Relationships\n- users has no foreign key relationships.\n\n"
        "## Definition\nSELECT  1\n"
    )
    assert "- row (text) - primary key, required, defaults to A.\n" in definitions[2]
    assert "- Email (text) - required, defaults to {}'[].\n" in definitions[2]
    assert (
        "the composite key who and seat_no and seat_row.\nOne\nper seat.\nIts rows"
        in definitions[4]
    )

    endpoints = relations.get_foreign_key_endpoints(relations.foreign_keys(shapes))
    for rel_id, line_no, line in build_relationship_lines(shapes, endpoints).collect():
        assert (
            definitions[rel_id].split("## Relationships")[1].split("\n")[line_no]
            == line
        )
