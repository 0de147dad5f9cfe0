"""Tests for editing stored rows without shuffling them, regardless of the number of edits."""

from tablecontext.operators import frames
from tablecontext.sinks import store as stores
from tablecontext.sinks.store import Transaction, StoredTable
from tests.support import get_physical_plan, collect_sorted_rows

NOTES_TABLE = StoredTable("notes", ["id"], "id bigint, text string", rows_per_file=10)


def amended(rows):
    retained_df = rows.filter("NOT suffix <=> 'drop'")
    return retained_df.selectExpr("id", "text || coalesce(suffix, '') AS text")


def test_edits_above_broadcast_limit_do_not_shuffle_stored_rows(
    spark, store, monkeypatch, as_on_a_cluster
):
    with store.change() as txn:
        txn.replace(
            NOTES_TABLE, "all", spark.range(0, 40, 1, 1).selectExpr("id", "'a' AS text")
        )
    plans = []

    def capture_plan_and_amend(rows):
        plans.append(get_physical_plan(rows))
        return amended(rows)

    for module in (frames, stores):
        monkeypatch.setattr(module, "MAX_BROADCAST_ROWS", 10)
    edits = spark.range(0, 30, 2).selectExpr("id", "IF(id = 4, 'drop', 'b') AS suffix")
    with store.change() as txn:
        txn.edit(NOTES_TABLE, "all", edits, capture_plan_and_amend)
    expected = [(i, "ab" if i in range(0, 30, 2) else "a") for i in range(40) if i != 4]
    assert collect_sorted_rows(store.read(NOTES_TABLE)) == expected
    assert len(plans) == 2 and not any("hashpartitioning" in plan for plan in plans)
    assert len(store.unlisted_folders()) == 3


def test_delete_does_not_restore_older_row_version(spark, store):
    with store.change() as txn:
        for text_expr in ("'old' AS text", "'new' AS text"):
            txn.upsert(
                NOTES_TABLE,
                "all",
                spark.range(2).selectExpr("id", text_expr),
                merge_every=4,
            )
        txn.edit(
            NOTES_TABLE,
            "all",
            spark.range(1).selectExpr("id", "'drop' AS suffix"),
            amended,
        )
    assert collect_sorted_rows(store.read(NOTES_TABLE)) == [(1, "new")]
