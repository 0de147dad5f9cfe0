"""Tests for using a Spark catalog database as a migration source."""

import pytest

from tablecontext import Key, Migration, SparkCatalogSource
from tablecontext.concurrency import for_each
from tablecontext.plans.keys import FOREIGN, PRIMARY
from tablecontext.sinks.store import DOCUMENTS, SKIPPED_VIEWS
from tablecontext.sources.spark_catalog import get_declared_keys
from tests.support import (
    make_lending_source,
    make_lending_tables,
    collect_as_dict,
    collect_sorted_rows,
)

LATE_LOANS_SQL = "SELECT id AS loan_id\nFROM lending.loans WHERE created_at IS NULL"


@pytest.fixture(scope="module")
def keys(spark, tmp_path_factory):
    """Register the lending database plus views that must be ignored, and yield its keys."""
    for database in ("lending", "elsewhere"):
        spark.sql(
            f"CREATE DATABASE {database} LOCATION '{tmp_path_factory.mktemp(database)}'"
        )
    tables = {
        name: t.rows
        for name, t in make_lending_tables(spark).items()
        if t.view_sql is None
    }
    for_each(
        spark, lambda name: tables[name].write.saveAsTable(f"lending.{name}"), tables
    )
    spark.sql("COMMENT ON TABLE lending.shelves IS 'Where books stand.'")
    spark.sql(
        "CREATE TABLE lending.fines (cents int DEFAULT 50) PARTITIONED BY (desk string)"
    )
    spark.sql(f"CREATE VIEW lending.late AS {LATE_LOANS_SQL}")
    spark.sql("CREATE VIEW elsewhere.decoy AS SELECT 1 AS id")
    spark.sql("CREATE VIEW elsewhere.gone AS SELECT 1 AS id")
    spark.sql("CREATE VIEW lending.orphan AS SELECT id FROM elsewhere.gone")
    spark.sql("DROP VIEW elsewhere.gone")
    spark.range(1).createTempView("books")
    yield get_declared_keys(make_lending_source(spark).catalog(), "public")
    spark.catalog.dropTempView("books")


def test_catalog_source_migration_matches_declared_source(spark, store, keys):
    cross_schema_key = Key(
        "fines", "fines_desk", FOREIGN, ["desk"], "desks", ["code"], "staff"
    )
    Migration(
        SparkCatalogSource(spark, "lending", [*keys, cross_schema_key], "public"),
        "public",
    ).run(store)
    table_filter = "source_layer != 'ontology' AND pg_kind = 'table'"
    expected = (
        Migration(make_lending_source(spark), "public")
        .corpus()
        .items()
        .filter(table_filter)
    )
    columns = ["id", "text", "relations"]
    assert collect_sorted_rows(
        store.corpus().items().filter(table_filter), *columns
    ) == collect_sorted_rows(expected, *columns)

    definitions = collect_as_dict(
        store.read(DOCUMENTS, "definitions"), "pg_table", "text"
    )
    assert (
        sorted(definitions) == "books fines late loans members shelves wishes".split()
    )
    assert "\nWhere books stand.\n" in definitions["shelves"]
    assert "- Unique constraint on email." in definitions["members"]
    assert "- cents (int) - optional, defaults to 50.\n" in definitions["fines"]
    assert (
        "- desk (string) - references staff.desks.code, optional.\n"
        in definitions["fines"]
    )
    assert definitions["late"].endswith(f"## Definition\n{LATE_LOANS_SQL}\n")
    assert (
        store.read(DOCUMENTS, "public.late")
        .first()
        .text.endswith("\nlate/2 - loan_id: 2.\n")
    )
    ((skipped_view, reason),) = collect_sorted_rows(store.read(SKIPPED_VIEWS))
    assert skipped_view == "public.orphan" and "gone" in reason


@pytest.mark.usefixtures("keys")
@pytest.mark.parametrize(
    "key",
    [
        Key("decoy", "wrong", PRIMARY, ["id"]),
        Key("books", "wrong", PRIMARY, ["isbn"]),
        Key("books", "wrong", FOREIGN, ["shelf_id"], "rooms", ["id"]),
        Key("books", "wrong", FOREIGN, ["shelf_id"], "shelves", ["id", "name"]),
    ],
)
def test_rejects_key_that_does_not_match_schema(spark, key):
    with pytest.raises(ValueError, match="key wrong"):
        SparkCatalogSource(spark, "lending", [key]).catalog()


def test_infers_primary_and_foreign_keys(spark, tmp_path):
    spark.sql(f"CREATE DATABASE bare LOCATION '{tmp_path}'")
    spark.sql("CREATE TABLE bare.boxes AS SELECT id FROM range(3)")
    spark.sql(
        "CREATE TABLE bare.slots AS SELECT id % 3 AS box_id, id div 3 AS no FROM range(6)"
    )
    spark.sql("CREATE VIEW bare.used AS SELECT DISTINCT box_id FROM bare.slots")
    constraints = (
        SparkCatalogSource(spark, "bare", infer_keys=True).catalog().constraints
    )
    assert collect_as_dict(constraints, "constraint_name", "key_ordinals") == {
        "boxes_pkey": [1],
        "slots_pkey": [1, 2],
        "slots_box_id_fkey": [1],
    }
