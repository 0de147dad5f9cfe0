"""Tests for rendering knowledge, episode and memory rows as text and extracting record links."""

import re

import pytest

from tablecontext import ForeignKey, Table, TablePlan
from tablecontext.operators.render import extract_record_links, render
from tablecontext.plans.table import EPISODE, MEMORY
from tests.support import get_physical_plan, collect_sorted_rows, utc


def lines(spark, plan, schema, *rows):
    return [
        row.line
        for row in render(Table(plan, spark.createDataFrame(rows, schema))).collect()
    ]


def test_knowledge_lines_omit_null_and_blank_fields(spark):
    plan = TablePlan("bins", ["id"], [ForeignKey(["room"], "rooms")])
    schema = "id int, note string, used boolean, room int"
    assert lines(spark, plan, schema, (1, "Full.", False, 0), (2, " ", None, None)) == [
        "bins/1 - note: Full.; used: false; room: 0. Belongs to rooms/0.",
        "bins/2 has no additional fields.",
    ]


def test_key_only_row_renders_links_to_parents(spark):
    plan = TablePlan(
        "pairs", ["a", "b"], [ForeignKey(["a"], "lefts"), ForeignKey(["b"], "rights")]
    )
    assert lines(spark, plan, "a int, b string", (1, "x"), (2, None)) == [
        "pairs/1-x links lefts/1 and rights/x.",
        "pairs/2-null links lefts/2.",
    ]


def test_keyless_table_uses_first_column_as_label_and_field(spark):
    plan = TablePlan("log", foreign_keys=[ForeignKey(["n", "part"], "parts")])
    assert lines(spark, plan, "n int, part string", (5, "a"), (5, "\t")) == [
        "log/5 - n: 5; part: a. Belongs to parts/5-a.",
        "log/5 - n: 5.",
    ]


def test_renders_episode_lines(spark):
    plan = TablePlan("visits", ["id"], [ForeignKey(["who"], "guests")], EPISODE, "at")
    rows = [(1, utc(2025, 3, 4, 9, 15, 7, 900000), 8), (2, None, None)]
    assert lines(spark, plan, "id int, at timestamp, who int", *rows) == [
        "On 2025-03-04 09:15:07Z, visits/1 was recorded with who: 8. Belongs to guests/8.",
        "visits/2 was recorded.",
    ]


def test_renders_memory_lines(spark):
    plan = TablePlan("accounts", ["id"], layer=MEMORY, schema="crm")
    assert lines(spark, plan, "id int, city string", (1, "Oslo"), (2, None)) == [
        "accounts/1 is a account in the crm dataset. Known details: city: Oslo.",
        "accounts/2 is a account in the crm dataset. Known details: none recorded.",
    ]


def test_special_table_and_column_names_render_verbatim(spark):
    plan = TablePlan("it's \\ ${x}", ["a.b"], [ForeignKey(["line"], "%s")])
    schema = "`a.b` int, `x``y z` string, line int, event_time string, label int"
    assert lines(spark, plan, schema, (1, "v", 2, "soon", 3)) == [
        "it's \\ ${x}/1 - x`y z: v; line: 2; event_time: soon; label: 3. Belongs to %s/2."
    ]


def test_links_are_numbered_without_gaps(spark):
    plan = TablePlan("t", ["id"], [ForeignKey([name], name * 2) for name in "abc"])
    df = spark.createDataFrame(
        [(1, 5, " ", 7), (2, None, None, None)], "id int, a int, b string, c int"
    )
    assert collect_sorted_rows(extract_record_links(Table(plan, df))) == [
        ("t/1", "a", 1, "aa/5"),
        ("t/1", "c", 2, "cc/7"),
    ]
    assert extract_record_links(Table(TablePlan("t", ["id"]), df)).isEmpty()


def test_render_avoids_shuffles_and_python_udfs_and_prunes_binary_columns(
    spark, tmp_path
):
    spark.createDataFrame(
        [(1, b"x", "y")], "id int, photo binary, v string"
    ).write.parquet(str(tmp_path / "t"))
    plan = get_physical_plan(
        render(Table(TablePlan("t", ["id"]), spark.read.parquet(str(tmp_path / "t"))))
    )
    assert "Exchange" not in plan and "Python" not in plan
    assert "ReadSchema: struct<id:int,v:string>" in plan


def test_codegen_methods_stay_under_jit_size_limit(spark):
    data_types = ["double", "string", "timestamp"] * 5
    df = spark.range(1).selectExpr(
        *[
            f"CAST(id + {i} AS {data_type}) AS c{i}"
            for i, data_type in enumerate(data_types)
        ]
    )
    query_execution = render(Table(TablePlan("t"), df))._jdf.queryExecution()
    codegen_output = spark._jvm.PythonSQLUtils.explainString(query_execution, "codegen")
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", codegen_output))) < 8000


def test_invalid_table_plan_raises(spark):
    with pytest.raises(ValueError, match="public.t has no column 'code'"):
        Table(TablePlan("t", ["code"]), spark.range(1))
    with pytest.raises(ValueError, match="needs a primary key"):
        TablePlan("t", layer=MEMORY)
