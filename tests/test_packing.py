"""Tests for row ordering and document packing against a sequential reference implementation."""

import random

import pytest
from pyspark.sql import functions as F

from tablecontext import Options, Table, TablePlan
from tablecontext.operators import packing
from tablecontext.operators.documents import (
    TableOffset,
    explode_document_lines,
    build_first_document,
    table_documents,
)
from tablecontext.operators.ordering import ORDINAL, number_rows, number_within_groups
from tablecontext.operators.timelines import explode_documents_by_day
from tablecontext.plans.table import EPISODE
from tests.support import collect_sorted_rows, utc

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

NOTES_PLAN = TablePlan("notes", ["id"])
VISITS_PLAN = TablePlan("visits", ["id"], layer=EPISODE, time_column="at")


def reference_greedy_pack(lines, options):
    documents, used_bytes = [], 0
    for index, line in enumerate(lines):
        line_bytes = len(line.encode()) + 1
        if (
            index % options.batch_size == 0
            or used_bytes + line_bytes > options.target_bytes
        ):
            documents.append([])
            used_bytes = 0
        documents[-1].append(line)
        used_bytes += line_bytes
    return documents


def get_document_bodies(documents_df):
    rows = documents_df.orderBy("doc_index").collect()
    assert [row.doc_index for row in rows] == list(range(len(rows)))
    assert [row.row_from for row in rows[1:]] == [row.row_to + 1 for row in rows[:-1]]
    return [row.text.split("\n")[4:-1] for row in rows]


@pytest.mark.parametrize(
    ("batch_size", "target_bytes"),
    [(1000, 24000), (7, 100), (4001, 300), (9000, 24000)],
)
def test_documents_match_sequential_packing(spark, batch_size, target_bytes):
    rng = random.Random(batch_size)
    rows = [
        (key, "é" * rng.choice([1, 5, 20, 200]))
        for key in rng.sample(range(-9000, 9000), 9000)
    ]
    options = Options(batch_size=batch_size, target_bytes=target_bytes)
    table = Table(NOTES_PLAN, spark.createDataFrame(rows, "id long, v string"))
    expected = reference_greedy_pack(
        [f"notes/{key} - v: {text}." for key, text in sorted(rows)], options
    )
    documents_df = table_documents(table, options)
    assert get_document_bodies(documents_df) == expected
    assert (
        build_first_document(table, options).collect()
        == documents_df.filter("doc_index = 0").collect()
    )


@pytest.mark.parametrize(
    ("sizes", "expected"),
    [([20, 20, 16], [2, 1]), ([21, 21, 21], [1, 1, 1]), ([16, 90, 16, 16], [1, 1, 2])],
)
def test_byte_limit_is_inclusive_and_oversized_lines_get_own_document(
    spark, sizes, expected
):
    overhead = len("n/0 - v: .\n")
    rows = [(key, "x" * (size - overhead)) for key, size in enumerate(sizes)]
    table = Table(
        TablePlan("n", ["id"]), spark.createDataFrame(rows, "id long, v string")
    )
    assert (
        list(
            map(
                len,
                get_document_bodies(table_documents(table, Options(target_bytes=40))),
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    ("ties_per_task", "batch_size"), [(10, 1000), (10**6, 1000), (10, 7000)]
)
def test_keyless_rows_are_preserved_in_total_order(
    spark, monkeypatch, ties_per_task, batch_size
):
    options = Options(batch_size=batch_size)
    monkeypatch.setattr(packing, "MAX_TIES_PER_TASK", ties_per_task)
    rows = (
        [(7, "same")] * 3000
        + [(n % 40, f"v{n % 13}") for n in range(3000)]
        + [(None, "z")] * 3
    )
    random.Random(0).shuffle(rows)
    table = Table(TablePlan("log"), spark.createDataFrame(rows, "n int, v string"))
    sorted_rows = sorted(
        (
            n is None,
            n,
            "log/null - v: z." if n is None else f"log/{n} - n: {n}; v: {text}.",
        )
        for n, text in rows
    )
    expected = reference_greedy_pack([line for *_, line in sorted_rows], options)
    assert get_document_bodies(table_documents(table, options)) == expected
    assert get_document_bodies(build_first_document(table, options)) == expected[:1]
    assert collect_sorted_rows(packing.compute_row_positions(table), "ordinal") == [
        (n + 1,) for n in range(len(rows))
    ]


def test_episodes_sort_by_full_precision_timestamp_with_nulls_last(spark):
    rows = [(1, None), (2, utc(2025, 1, 3)), (3, utc(2025, 1, 1, 0, 0, 0, 2))]
    rows += [(4, utc(2025, 1, 1, 0, 0, 0, 1)), (0, None)]
    table = Table(VISITS_PLAN, spark.createDataFrame(rows, "id int, at timestamp"))
    documents_df = table_documents(table, Options(batch_size=4))
    first, second = documents_df.orderBy("doc_index").collect()
    assert build_first_document(table, Options(batch_size=4)).collect() == [first]
    assert first.text == (
        "# public.visits - episodes 1-4\n\n"
        "Time-ordered events from public.visits, a PostgreSQL table. "
        "Each line is one row identified by id.\n\n"
        "On 2025-01-01 00:00:00Z, visits/4 was recorded.\n"
        "On 2025-01-01 00:00:00Z, visits/3 was recorded.\n"
        "On 2025-01-03 00:00:00Z, visits/2 was recorded.\n"
        "visits/0 was recorded.\n"
    )
    assert (first.event_start[:10], first.event_end[:10]) == (
        "2025-01-01",
        "2025-01-03",
    )
    assert (second.filename, second.event_start) == (
        "public.visits (episodes 5-5).md",
        None,
    )
    daily_rows = collect_sorted_rows(
        explode_documents_by_day(documents_df), "event_day", "events", "first_line"
    )
    assert [(day.day, *rest) for day, *rest in daily_rows] == [
        (1, 2, 1),
        (2, 0, None),
        (3, 1, 3),
    ]
    exploded_rows = collect_sorted_rows(
        explode_document_lines(documents_df), "row_no", "event_time", "line"
    )
    assert exploded_rows[2][:2] == (3, "2025-01-03T00:00:00.000Z")
    assert exploded_rows[4] == (5, None, "visits/1 was recorded.")


def test_numbering_resumes_from_offset_and_ids_can_exceed_five_digits(spark):
    documents_df = table_documents(
        Table(NOTES_PLAN, spark.range(2)), after=TableOffset(123456, 5_000_000_000)
    )
    assert collect_sorted_rows(documents_df, "id", "row_from", "row_to") == [
        ("pg::public.notes::rows::123456", 5_000_000_001, 5_000_000_002)
    ]


def test_empty_tables_produce_no_documents(spark):
    assert table_documents(Table(NOTES_PLAN, spark.range(0))).isEmpty()
    assert build_first_document(Table(NOTES_PLAN, spark.range(0))).isEmpty()
    assert table_documents(Table(TablePlan("bare"), spark.range(3).select())).isEmpty()
    assert number_rows(spark.range(0), ["id"]).count == 0


def test_rows_are_numbered_across_partitions(spark):
    numbered = number_rows(spark.range(5000).repartition(5), ["id"])
    assert numbered.count == 5000 and numbered.blocks > 1
    assert numbered.rows.filter(F.col(ORDINAL) != F.col("id") + 1).isEmpty()


def test_skewed_group_is_numbered_across_partitions(spark):
    df = spark.range(6000).selectExpr(
        "IF(id < 4000, 50, id % 100) AS team", "-id AS score"
    )
    numbered_df = number_within_groups(df, ["team"], ["score"], "place")
    row_number_expr = "row_number() OVER (PARTITION BY team ORDER BY score)"
    assert collect_sorted_rows(numbered_df) == collect_sorted_rows(
        df.selectExpr("*", row_number_expr)
    )


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("kind", ["bigint", "double"])
def test_keyless_ties_spanning_multiple_runs_are_ordered_by_text(spark, kind):
    sort_key_expr = f"CAST(CASE id % 4 WHEN 0 THEN id % 50 WHEN 1 THEN NULL ELSE 7 END AS {kind}) AS n"
    df = spark.range(11_000).selectExpr(sort_key_expr, "md5(string(id % 9000)) AS v")
    lines_df = explode_document_lines(table_documents(Table(TablePlan("log"), df)))
    actual = [
        line[-33:-1] for _, line in collect_sorted_rows(lines_df, "row_no", "line")
    ]
    assert actual == [value for _, value in collect_sorted_rows(df)]


def test_rows_per_packing_task_are_bounded(spark, monkeypatch):
    table = Table(NOTES_PLAN, spark.range(100))
    options = Options(batch_size=10)
    expected = collect_sorted_rows(table_documents(table, options), "id", "text")
    monkeypatch.setattr(packing, "MAX_ROWS_PER_RUN", 20)
    partition_counts_df = (
        packing._partition_lines_into_runs(table, options, {})
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert collect_sorted_rows(partition_counts_df, "count") == [(20,)] * 5
    assert (
        collect_sorted_rows(table_documents(table, options), "id", "text") == expected
    )


def test_keyless_sort_partition_count_scales_with_table_size(spark, monkeypatch):
    monkeypatch.setattr(packing, "MAX_LINES_PER_SORT", 10)
    num_partitions = 3 * spark.sparkContext.defaultParallelism
    table = Table(TablePlan("heap"), spark.range(10 * num_partitions))
    assert (
        packing._sort_keyless_lines(table, Options(), {}).rdd.getNumPartitions()
        == num_partitions
    )
