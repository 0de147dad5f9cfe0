"""Tests that each audit detects the defects injected into its input."""

import pytest
from pyspark.sql import functions as F

from tablecontext import (
    Declared,
    DeclaredSource,
    ForeignKey,
    Migration,
    Options,
    Table,
    TablePlan,
)
from tablecontext.operators import audits, constraints, profiling
from tablecontext.operators.documents import table_documents
from tablecontext.operators.render import extract_all_links, render
from tablecontext.plans.table import EPISODE, MEMORY
from tests.support import collect_as_dict, collect_sorted_rows

ITEMS_PLAN = TablePlan(
    "items", ["id"], [ForeignKey(["part_of"], "items"), ForeignKey(["tag"], "tags")]
)


def test_dirty_markers_are_matched_literally(spark):
    # Synthetic texts that deliberately contain dirty markers.
    texts = ['html_base64 and \\"', '{"tenant_id": 1}', 'tenant_id HTML_BASE64 \\ "']
    items = spark.createDataFrame(enumerate(texts), "id int, text string")
    flags = audits.flag_dirty_items(
        items.selectExpr("*", "'t' AS table_name", "'memory' AS source_layer")
    )
    assert collect_sorted_rows(audits.count_dirty(flags)) == [
        ("t", "memory", 3, 2, 1, 1, 1)
    ]


def test_counts_dangling_links(spark):
    rows = [(1, None, 5), (2, 1, 5), (3, 10, None), (4, 9, None), (5, 9, None)]
    table = Table(
        ITEMS_PLAN, spark.createDataFrame(rows, "id int, part_of int, tag int")
    )
    assert collect_sorted_rows(
        audits.count_dangling(audits.summarize_link_targets([table]))
    ) == [
        ("items", "part_of", 4, 1, 3, 2, "items/10"),
        ("items", "tag", 2, 0, 2, 1, "tags/5"),
    ]


def test_keys_that_render_identically_collide(spark):
    rows = [
        (1, "a-b", "c"),
        (2, "a", "b-c\n"),
        (3, "A", "b-c"),
        (4, None, "null"),
        (5, " ", None),
    ]
    collisions = audits.find_key_collisions(
        spark.createDataFrame(rows, "id int, x string, y string"), "xy", "id"
    )
    assert collect_sorted_rows(collisions) == [
        ("a-b-c", 2, 1, 2),
        ("null-null", 2, 4, 5),
    ]


def test_counts_value_losses_per_column(spark):
    rows = [(1, None, b""), (2, " ", None), (3, "a     b", b"x"), (4, "abcdef", None)]
    table = Table(
        TablePlan("t", ["id"]),
        spark.createDataFrame(rows, "id int, v string, b binary"),
    )
    assert collect_sorted_rows(
        audits.value_losses(table, Options(max_value_chars=3))
    ) == [
        ("t", "b", 2, 2, 0, 0, 0),
        ("t", "id", 0, 0, 0, 4, 0),
        ("t", "v", 1, 1, 1, 1, 3),
    ]
    empty_table_losses = audits.value_losses(table.with_rows(table.rows.limit(0)))
    assert collect_sorted_rows(empty_table_losses)[0] == ("t", "b", 0, 0, 0, 0, 0)


def test_row_coverage_ignores_labels_inside_values(spark):
    plan = TablePlan("t", ["id"], layer=EPISODE)
    rows = [(1, "see t/3 was recorded"), (2, "twice"), (2, "twice"), (4, "purged")]
    documents = table_documents(
        Table(plan, spark.createDataFrame(rows, "id int, v string"))
    )
    expected_counts = [("t/1", 1), ("t/2", 1), ("t/3", 1), ("t/4", 0), ("t/5", 0)]
    coverage = audits.check_row_coverage(
        spark.createDataFrame(expected_counts, "label string, expected int"), documents
    )
    verdicts = [
        verdict for _, verdict in collect_sorted_rows(coverage, "label", "verdict")
    ]
    assert verdicts == ["ok", "duplicated", "missing", "stale", "ok"]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_finds_constraint_violations(spark):
    rows = [
        (1, "a", None),
        (1, "A", 1),
        (None, "b", 7),
        (2, "b", 2),
        (3, None, None),
        (4, None, 1),
    ]
    df = spark.createDataFrame(rows, "id int, code string, parent int")
    declared = Declared(
        df, ["id"], [ForeignKey(["parent"], "t")], unique_keys=[["code"]]
    )
    migration = Migration(DeclaredSource(spark, {"t": declared}), "public")
    rules = constraints.get_declared_rules(migration.described)
    rules.append(constraints.Rule("t", "required", "code", ["code"]))
    rules.append(constraints.Rule("t", "foreign", "abroad", ["parent"]))
    tables = {"t": migration.tables[0]}
    violations = constraints.find_violations(rules, tables)
    assert collect_sorted_rows(
        violations.filter("rule_kind = 'unique'"), "record_key"
    ) == [("2",), ("null",)]
    counts = constraints.count_violations(rules, tables, violations)
    assert collect_as_dict(counts, "rule_name", "violations") == {
        "t_pkey": 3,
        "t_key_0000": 2,
        "t_fkey_0000": 1,
        "code": 2,
        "abroad": None,
    }


@pytest.mark.parametrize("key", [["id"], []])
def test_sampled_size_forecast_is_within_tolerance(spark, key):
    df = spark.range(80_500).selectExpr(
        "id", "repeat('x', IF(id % 7 = 0, 390, 3)) AS v"
    )
    table = Table(TablePlan("t", key), df)
    forecast = profiling.size_forecast(table).first()
    assert forecast.row_count == 80_500 and 5000 < forecast.sampled_rows <= 8050
    actual_bytes = render(table).selectExpr("sum(octet_length(line) + 1)").first()[0]
    assert forecast.est_bytes == pytest.approx(actual_bytes, rel=0.1)
    assert forecast.est_items == pytest.approx(table_documents(table).count(), rel=0.1)
    assert forecast == profiling.size_forecast(table).first()


def test_size_forecast_for_memory_layer_and_empty_tables(spark):
    memory_table = Table(TablePlan("t", ["id"], layer=MEMORY), spark.range(7))
    assert profiling.size_forecast(memory_table).first().est_items == 7
    empty_table = Table(TablePlan("t", ["id"]), spark.range(0))
    assert collect_sorted_rows(profiling.size_forecast(empty_table)) == [
        ("t", "knowledge", 0, 0, 0, 0)
    ]


def test_line_size_percentiles(spark):
    lines = spark.range(200).selectExpr(
        "'t' AS table_name", "repeat('é', CAST(id AS int)) AS line"
    )
    assert collect_sorted_rows(profiling.profile_line_sizes(lines)) == [
        ("t", 200, 1, 399, 199, 359, 395)
    ]


def test_fanout_estimates_for_skewed_and_uniform_links(spark):
    df = spark.range(300_000).withColumns(
        {"part_of": F.expr("IF(id % 3 = 0, 0, id)"), "tag": F.col("id")}
    )
    skewed, uniform = collect_sorted_rows(
        profiling.estimate_link_fanout(extract_all_links([Table(ITEMS_PLAN, df)]))
    )
    assert skewed[2:] == (
        300_000,
        pytest.approx(200_001, 0.05),
        "items/0",
        pytest.approx(100_000, 0.01),
    )
    assert uniform[2:4] == (300_000, pytest.approx(300_000, 0.05))
    assert uniform[4].startswith("tags/") and 1 <= uniform[5] <= 3000
