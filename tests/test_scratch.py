"""Tests for scratch tables and concurrent job execution."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tablecontext.concurrency import for_each
from tablecontext.files import HadoopDirectory
from tablecontext.scratch import materialize, scratch_scope, get_scratch_folder
from tablecontext.sinks.store import StoredTable


def get_table_dir(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope():
        (scoped_df,) = for_each(spark, materialize, [spark.range(3)])
        table_dir = get_table_dir(scoped_df)
        assert table_dir.is_relative_to(urlparse(get_scratch_folder(spark)).path)
    assert not table_dir.exists()
    assert unscoped_df.count() == 3


def test_publish_text_does_not_overwrite_existing_file(spark, tmp_path):
    directory = HadoopDirectory(spark, str(tmp_path))
    directory.publish_text("né (1).md", "first 😀")
    with pytest.raises(FileExistsError):
        directory.publish_text("né (1).md", "second")
    assert directory.names() == ["né (1).md"]
    assert directory.read_text("né (1).md") == "first 😀"


def test_for_each_skips_pending_tasks_after_failure(spark):
    started = []

    def compute_reciprocal(number):
        started.append(number)
        return 1 / number

    assert for_each(spark, compute_reciprocal, [1, 2, 4]) == [1, 0.5, 0.25]
    started.clear()
    with pytest.raises(ZeroDivisionError):
        for_each(spark, compute_reciprocal, [1, 0, 2], at_once=1)
    assert started == [1, 0]


def test_scratch_and_stored_tables_use_zstd_compression(spark, store):
    source_df = spark.range(10, numPartitions=1)
    with store.change() as transaction:
        stored_df = transaction.append(
            StoredTable("numbers", ["id"], "id bigint"), "range", source_df
        )
    for df in (materialize(source_df), stored_df):
        assert (
            pq.read_metadata(df.inputFiles()[0]).row_group(0).column(0).compression
            == "ZSTD"
        )
