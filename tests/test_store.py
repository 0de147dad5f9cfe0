"""Upserts are atomic, idempotent and isolated per source."""

import json
import shutil

import pytest
from pyspark.errors import SparkRuntimeException

from tablecontext.operators import frames
from tablecontext.sinks.store import (
    STREAM_COMPACTION_THRESHOLD,
    ConcurrentWriteError,
    ContextStore,
    StoredTable,
)
from tests.support import collect_as_dict, collect_sorted_rows

PAIRS_TABLE = StoredTable("pairs", ["id"], "id bigint, v string")


def upsert(store, values, source="s", merge_every=1):
    with store.change() as txn:
        df = store.spark.createDataFrame(values.items(), PAIRS_TABLE.schema)
        txn.upsert(PAIRS_TABLE, source, df, merge_every)


@pytest.mark.parametrize(
    ("merge_every", "few_rows"), [(1, 1000), (1, 0), (2, 1), (10, 1000)]
)
def test_upsert_keeps_latest_row_per_key(
    spark, store, monkeypatch, merge_every, few_rows
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", few_rows)
    expected = {}
    for values in [
        {1: "a", 2: "a"},
        {2: "b", 3: "b"},
        {},
        {1: "c", 3: "c"},
        {1: "c", 3: "c"},
    ]:
        upsert(store, values, merge_every=merge_every)
        expected |= values
        assert collect_sorted_rows(
            ContextStore(spark, store.path).read(PAIRS_TABLE)
        ) == sorted(expected.items())


def test_sources_are_independent(store):
    assert store.read(PAIRS_TABLE).isEmpty()
    upsert(store, {1: "a"}, "first")
    upsert(store, {2: "b"}, "second")
    assert collect_sorted_rows(store.read(PAIRS_TABLE, "second")) == [(2, "b")]
    assert store.read(PAIRS_TABLE).count() == 2


def test_reads_have_snapshot_isolation(store):
    upsert(store, {1: "old"})
    snapshot_df = store.read(PAIRS_TABLE)
    upsert(store, {1: "new"})
    assert collect_sorted_rows(snapshot_df) == [(1, "old")]


def test_store_requires_only_latest_manifest(spark, store, tmp_path):
    upsert(store, {1: "a"})
    upsert(store, {2: "b"})
    shutil.copytree(
        store.path, tmp_path / "copy", ignore=shutil.ignore_patterns("*01.json*")
    )
    assert collect_sorted_rows(
        ContextStore(spark, str(tmp_path / "copy")).read(PAIRS_TABLE)
    ) == [(1, "a"), (2, "b")]


def test_failed_transaction_commits_nothing(spark, store):
    upsert(store, {1: "kept"})
    failing_df = spark.range(4).selectExpr(
        "id", "IF(id = 3, raise_error('lost'), 'x') AS v"
    )
    with pytest.raises(SparkRuntimeException), store.change() as txn:
        txn.mark("reached", True)
        txn.upsert(
            PAIRS_TABLE, "other", spark.createDataFrame([(9, "x")], PAIRS_TABLE.schema)
        )
        txn.upsert(PAIRS_TABLE, "s", failing_df)
    assert collect_sorted_rows(store.read(PAIRS_TABLE)) == [(1, "kept")]
    assert store.mark("reached") is None
    assert len(store.unlisted_folders()) == 2


def test_concurrent_writes_conflict_only_on_same_source(spark, store):
    other_writer = ContextStore(spark, store.path)
    updates_df = spark.createDataFrame([(1, "mine")], PAIRS_TABLE.schema)
    with store.change() as txn:
        txn.upsert(PAIRS_TABLE, "s", updates_df)
        upsert(other_writer, {2: "elsewhere"}, "other")
    with pytest.raises(ConcurrentWriteError), store.change() as txn:
        txn.upsert(PAIRS_TABLE, "s", updates_df)
        upsert(other_writer, {1: "theirs"})
    assert collect_as_dict(store.read(PAIRS_TABLE), "id", "v") == {
        1: "theirs",
        2: "elsewhere",
    }


def test_small_writes_are_compacted(spark, store, tmp_path):
    for i in range(17):
        with store.change() as txn:
            row_df = spark.range(i, i + 1, 1, 1).selectExpr("id", "string(id) AS v")
            txn.append(PAIRS_TABLE, "appended", row_df)
            txn.upsert(
                PAIRS_TABLE,
                "upserted",
                row_df.selectExpr("id % 6 AS id", "v"),
                STREAM_COMPACTION_THRESHOLD,
            )
    manifest = json.loads(
        max((tmp_path / "store" / "manifests").glob("*.json")).read_text()
    )
    assert [
        sum(map(len, folders)) for folders in manifest["tables"]["pairs"].values()
    ] == [2, 2]
    assert collect_sorted_rows(store.read(PAIRS_TABLE, "appended"), "id") == [
        (i,) for i in range(17)
    ]
    assert collect_sorted_rows(store.read(PAIRS_TABLE, "upserted")) == sorted(
        (n % 6, str(n)) for n in range(11, 17)
    )
