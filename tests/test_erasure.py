"""Tests for erasing member data from a synthetic forum dataset."""

import pyarrow.parquet as pq
import pytest

from tablecontext import (
    ContextStore,
    Declared,
    DeclaredSource,
    ForeignKey,
    Migration,
    Options,
)
from tablecontext.operators.frames import create_local_df
from tablecontext.pipelines.storing import store_table
from tablecontext.sinks.store import MEMORIES
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def migration(spark):
    """Return a forum migration in which every row to be erased contains `hush`.

    Member 9 has been deleted from the source, but their post remains.
    """
    members = [(1, "hush", None), (2, "invited by one", 1)]
    posts = [
        (1, 1, None, "hush"),
        (2, 9, None, "hush"),
        (3, 2, None, "Belongs to members/1."),
    ]
    posts += [
        (4, 2, 1, "hush"),
        (5, 2, 4, "hush"),
        (6, 2, 6, "posts/1 - "),
        (7, 2, 3, "fine"),
    ]
    tables = {
        "members": Declared(
            create_local_df(spark, members, "id long, email string, host long"),
            ["id"],
            [ForeignKey(["host"], "members")],
        ),
        "posts": Declared(
            create_local_df(
                spark, posts, "id long, author long, answers long, body string"
            ),
            ["id"],
            [ForeignKey(["author"], "members"), ForeignKey(["answers"], "posts")],
        ),
    }
    return Migration(DeclaredSource(spark, tables), "public", Options(batch_size=2))


def test_files_from_previous_run_are_reported_but_not_deleted(spark, store, migration):
    store_table(store, migration.table("members"))
    reopened_store = ContextStore(spark, store.path)
    with reopened_store.change() as change:
        change.patch(
            MEMORIES, "public.members", spark.sql("SELECT 'members/1' AS entity")
        )
    (stale_file,) = reopened_store.discard_replaced()
    assert "hush" in str(pq.read_table(stale_file).to_pylist())
    assert collect_sorted_rows(reopened_store.read(MEMORIES), "entity") == [
        ("members/2",)
    ]
