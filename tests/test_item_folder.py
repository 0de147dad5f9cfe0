"""Tests for the item folder sink under task retries, job failures and replayed writes."""

import gzip
import json

import pyarrow as pa
import pytest

from tablecontext import Corpus
from tablecontext.operators.replies import build_delivery_report
from tablecontext.sinks.item_folder import ItemFolder, write_reply_log
from tablecontext.sinks.item_writer import ItemWriter
from tests.support import collect_sorted_rows


@pytest.fixture
def folder(spark, tmp_path):
    return ItemFolder(spark, str(tmp_path / "my items"))


def make_record_batches(*ids, **fields):
    return [
        pa.record_batch({"item": [json.dumps({"id": item_id, **fields})]})
        for item_id in ids
    ]


def test_only_committed_task_attempts_are_visible(folder, tmp_path):
    def generate_batches_then_fail():
        yield from make_record_batches("a")
        raise OSError("made-up loss of an executor")

    writer = ItemWriter(folder.uri)
    with pytest.raises(OSError):
        writer.write(generate_batches_then_fail())
    writer.write(make_record_batches("a", "b"))
    commit_messages = [
        writer.write(make_record_batches("a", "b")),
        writer.write(make_record_batches("c")),
        writer.write([]),
    ]
    assert folder.versions().isEmpty()
    writer.commit(commit_messages)
    assert len(list(tmp_path.rglob("*.jsonl"))) == 2
    writer.abort(commit_messages)
    writer.write(make_record_batches("c"))
    assert collect_sorted_rows(folder.versions(), "id") == [("a",), ("b",), ("c",)]


def test_append_is_atomic_and_idempotent_and_latest_delivery_wins(spark, folder):
    def make_items_df(count, text_expr):
        item_expr = f"to_json(struct(string(id) AS id, {text_expr} AS text)) AS item"
        return spark.range(0, count, 1, 3).selectExpr(item_expr)

    folder.append(make_items_df(6, r"'old\n😀'"), "first")
    with pytest.raises(Exception, match="made-up failure"):
        folder.append(
            make_items_df(9, "IF(id < 8, 'lost', raise_error('made-up failure'))")
        )
    folder.append(make_items_df(2, "'new'"))
    folder.append(make_items_df(6, "'replayed'"), "first")
    expected = [
        (str(i), "new", 2) if i < 2 else (str(i), "old\n😀", 1) for i in range(6)
    ]
    assert collect_sorted_rows(folder.items(), "id", "text", "delivery_no") == expected


def test_reply_log_reports_missing_items_and_dangling_relations(
    spark, folder, tmp_path
):
    writer = ItemWriter(folder.uri)
    writer.commit(
        [
            writer.write(
                make_record_batches("0", "1", relations={"ids": ["0", "nowhere"]})
            )
        ]
    )
    sent_items = spark.range(3).selectExpr("string(id) AS id", "'t' AS source_name")
    reply_log = write_reply_log(
        Corpus(sent_items, sent_items.limit(0), sent_items.limit(0)),
        folder,
        str(tmp_path / "log"),
    )
    count_columns = ["accepted", "failed", "edges", "relation_errors", "index_settled"]
    assert collect_sorted_rows(build_delivery_report(reply_log), *count_columns) == [
        (2, 1, 2, 2, 2)
    ]


def test_deliveries_are_gzipped_and_read_alongside_uncompressed_ones(
    spark, folder, tmp_path
):
    item_expr = "to_json(struct(string(id) AS id, repeat('née ', 50) AS text)) AS item"
    items = spark.range(0, 25_000, 1, 1).selectExpr(item_expr)
    folder.append(items)
    (gzipped_file,) = tmp_path.rglob("*.jsonl.gz")
    ItemFolder(spark, str(tmp_path / "my items"), gzipped=False).append(items)
    (uncompressed_file,) = tmp_path.rglob("*.jsonl")
    assert gzip.decompress(gzipped_file.read_bytes()) == uncompressed_file.read_bytes()
    assert gzipped_file.stat().st_size < uncompressed_file.stat().st_size / 10
    counts = folder.versions().groupBy("delivery_no", "text").count()
    assert collect_sorted_rows(counts) == [
        (delivery_no, "née " * 50, 25_000) for delivery_no in (1, 2)
    ]
