"""Tests that packing within sorted partitions yields the same documents as repartitioning."""

import pytest

from tablecontext import Options, Table, TablePlan
from tablecontext.operators import packing
from tablecontext.operators.documents import table_documents
from tablecontext.operators.frames import create_local_df
from tablecontext.operators.gathering import collect_batches
from tablecontext.plans.table import EPISODE
from tests.support import collect_sorted_rows, table_size_bytes

VISITS_PLAN = TablePlan("visits", ["id"], layer=EPISODE, time_column="at")


def test_run_ends_at_gap_or_split_batch(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    batch_numbers = [4, 4, 5, 5, 0, 0, 1, 2, 2, 1]
    df = create_local_df(
        spark, enumerate(batch_numbers), "at int, _batch long"
    ).coalesce(1)
    batches = collect_batches(df, 2).select("_run", "_batch", "batch.at").collect()
    complete_batches = [tuple(row) for row in batches if len(row.at) == 2]
    assert complete_batches == [
        (4, 4, [0, 1]),
        (4, 5, [2, 3]),
        (0, 0, [4, 5]),
        (2, 2, [7, 8]),
    ]
    assert [row[1:] for row in batches if len(row.at) < 2] == [(1, [6]), (1, [9])]


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    ("plan", "batch_size"),
    [(VISITS_PLAN, 7), (VISITS_PLAN, 1), (VISITS_PLAN, 400), (TablePlan("log"), 30)],
)
def test_large_table_is_not_reshuffled(spark, monkeypatch, plan, batch_size):
    df = spark.range(1000).selectExpr(
        "nullif(id, 5) AS id",
        "timestamp_seconds(nullif(id % 97, 0)) AS at",
        "repeat('é', id % 40) AS note",
    )
    table = Table(plan, df)
    options = Options(batch_size=batch_size, target_bytes=300)
    expected = table_documents(table, options)
    monkeypatch.setattr(packing, "MAX_ROWS_TO_DEAL_OUT", 999)
    monkeypatch.delattr(packing, "_into_runs")
    actual = table_documents(table, options)
    assert actual.dtypes == expected.dtypes
    assert actual.orderBy("id").collect() == expected.orderBy("id").collect()


def test_passthrough_columns_stay_aligned_with_lines(spark, monkeypatch):
    monkeypatch.setattr(packing, "MAX_ROWS_TO_DEAL_OUT", 10)
    table = Table(TablePlan("notes", ["id"]), spark.range(95))
    assigned_lines = packing.assign_lines(table, {"key": "id"}, Options(batch_size=10))
    expected = [(key, key // 10, key % 10 + 1) for key in range(95)]
    assert (
        collect_sorted_rows(assigned_lines, "key", "doc_index", "line_no") == expected
    )


def test_sort_tasks_scale_with_keyed_table_size_and_write_compact_output(
    spark, monkeypatch
):
    monkeypatch.setattr(packing, "MAX_LINES_PER_SORT", 20_000)
    table = Table(TablePlan("t", ["id"]), spark.range(400_000))
    lines = packing._load_numbered_lines(table, Options(), {})
    assert len(lines.inputFiles()) == 20 and table_size_bytes(lines) < 100_000
    assert (
        lines.filter("startswith(line, 't/' || (_ordinal - 1) || ' ')").count()
        == 400_000
    )


def test_all_data_types_round_trip_through_sorted_table(spark, monkeypatch):
    value_exprs = [
        "IF(id % 2 = 0, 9223372036854775807 - id, -9223372036854775808 + id)",
        "CAST(xxhash64(id) AS decimal(38, 6))",
        "CAST(id / 7 AS decimal(8, 2))",
        "smallint(id)",
        "id % 3 = 0",
        "date_add(DATE '1500-01-01', int(id) * 999)",
        "timestamp_micros(id * 987654321987)",
        "unhex(md5(string(id)))",
        "array(repeat('é', id % 9) || id, NULL)",
        "named_struct('a', id / 3, 'b', string(NULL))",
    ]
    columns = [
        f"IF(id % 11 = {i}, NULL, {expr}) AS c{i}" for i, expr in enumerate(value_exprs)
    ]
    table = Table(TablePlan("t", ["id"]), spark.range(300).selectExpr("id", *columns))
    expected = collect_sorted_rows(
        table_documents(table, Options(batch_size=50)), "id", "text"
    )
    monkeypatch.setattr(packing, "MAX_ROWS_TO_DEAL_OUT", 10)
    assert (
        collect_sorted_rows(
            table_documents(table, Options(batch_size=50)), "id", "text"
        )
        == expected
    )
