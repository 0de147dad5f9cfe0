"""Deliver a corpus to a folder or bucket as JSON Lines, for file-based consumers."""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecontext.files import HadoopDirectory
from tablecontext.operators.corpus import DEFINITIONS, Corpus
from tablecontext.operators.frames import broadcast_if_small, create_local_df, union_all
from tablecontext.operators.payloads import serialize_documents, serialize_memories
from tablecontext.operators.replies import DOCUMENT_CALL, MEMORY_CALL, STATUS_CALL
from tablecontext.options import DEFAULT_OPTIONS, Options
from tablecontext.scratch import materialize, save_table, scratch_scope
from tablecontext.sinks.item_writer import (
    ItemFolderSource,
    list_delivered_files,
    list_deliveries,
)

_ITEM_SCHEMA = (
    "id string, type string, database string, collection string, filename string, text string, "
    "metadata string, additional_metadata string, relations struct<ids:array<string>>"
)


class ItemFolder:
    """A folder of deliveries. Each item supersedes items with the same ID in earlier deliveries.

    Tasks access the folder through PyArrow, so they need its file system and credentials.
    New files are gzipped unless `gzipped` is false. A folder may mix gzipped and plain files.
    """

    def __init__(self, spark: SparkSession, path: str, gzipped: bool = True) -> None:
        self.spark = spark
        self.uri = HadoopDirectory(spark, path).uri
        self._gzipped = gzipped

    def append(self, items: DataFrame, delivery: str | None = None) -> None:
        """Commit the JSON strings in the `item` column as one delivery, with one file per task."""
        self.spark.dataSource.register(ItemFolderSource)
        # Spark resolves the data source via the thread's active session, which new threads lack.
        self.spark._jvm.SparkSession.setActiveSession(self.spark._jsparkSession)
        writer = (
            items.select("item").write.format(ItemFolderSource.name()).mode("append")
        )
        writer.options(
            delivery=delivery or uuid.uuid4().hex, gzipped=self._gzipped
        ).save(self.uri)

    def versions(self) -> DataFrame:
        """Return all items from all committed deliveries, each with its `delivery_no`."""
        file_lists = [
            list_delivered_files(self.uri, manifest)
            for _, manifest in list_deliveries(self.uri)
        ]
        paths = [
            f"{unquote(self.uri)}/{name}" for names in file_lists for name in names
        ]
        if not paths:
            return create_local_df(self.spark, [], f"{_ITEM_SCHEMA}, delivery_no int")
        write_rows = [
            (names[0].split("/")[1], delivery_no)
            for delivery_no, names in enumerate(file_lists, 1)
            if names
        ]
        writes_df = create_local_df(
            self.spark, write_rows, "write string, delivery_no int"
        )
        items_df = self.spark.read.schema(_ITEM_SCHEMA).json(paths, lineSep="\n")
        keyed_df = items_df.selectExpr(
            "*", "split_part(_metadata.file_path, '/', -2) AS write"
        )
        return keyed_df.join(writes_df, "write").drop("write")

    def items(self) -> DataFrame:
        """Return the latest version of each item. Only IDs are shuffled to find superseded ones."""
        versions_df = self.versions()
        agg_exprs = ["max(delivery_no) AS latest", "count(*) AS n"]
        latest_df = versions_df.groupBy("id").agg(*map(F.expr, agg_exprs))
        duplicate_ids_df = broadcast_if_small(latest_df.filter("n > 1").drop("n"))
        joined_df = versions_df.join(duplicate_ids_df, "id", "left")
        return joined_df.filter("latest IS NULL OR latest = delivery_no").drop("latest")


def deliver_to_folder(
    corpus: Corpus,
    folder: ItemFolder,
    name: str | None = None,
    options: Options = DEFAULT_OPTIONS,
) -> None:
    """Commit the definitions before all other items to avoid dangling relations.

    Spark retries failed tasks. If the job still fails, calling this again with the same `name`
    commits only the missing deliveries.
    """
    name = name or uuid.uuid4().hex
    is_definition = F.col("source_name") == DEFINITIONS
    folder.append(
        serialize_documents(corpus.documents.filter(is_definition), options),
        f"{name}-tables",
    )
    records = serialize_documents(corpus.documents.filter(~is_definition), options)
    folder.append(
        records.union(serialize_memories(corpus.memories, options)), f"{name}-rows"
    )


def write_reply_log(
    corpus: Corpus, folder: ItemFolder, log_folder: str, run_id: int = 1
) -> DataFrame:
    """Reconcile a corpus with the folder and write a reply log in the same format as `deliver`.

    An item is accepted if it exists in the folder. A relation is accepted if its target does.
    """
    sent_df = union_all(
        df.selectExpr("source_name", "id AS sent_id", f"'{call_kind}' AS call_kind")
        for df, call_kind in (
            (corpus.documents, DOCUMENT_CALL),
            (corpus.memories, MEMORY_CALL),
        )
    )
    with scratch_scope():
        delivered_df = folder.items().selectExpr(
            "id AS item_id", "relations.ids AS targets"
        )
        delivered_df = materialize(delivered_df)
        relations_df = delivered_df.selectExpr("item_id", "explode(targets) AS target")
        existing_ids_df = delivered_df.selectExpr("item_id AS target")
        missing_ids_df = broadcast_if_small(
            relations_df.select("target").distinct().subtract(existing_ids_df)
        )
        dangling_df = relations_df.join(missing_ids_df, "target").groupBy("item_id")
        dangling_df = dangling_df.agg(
            F.expr("sort_array(collect_list(target)) AS missing")
        )
        results_df = delivered_df.join(dangling_df, "item_id", "left")
        ingests_df = sent_df.join(
            results_df, F.expr("sent_id = item_id"), "left"
        ).selectExpr(
            "* EXCEPT (targets, missing)",
            "IF(item_id IS NULL, 'it did not arrive', NULL) AS error_text",
            "array_size(targets) - coalesce(array_size(missing), 0) AS relations_created",
            "'no such target: ' || array_join(missing, ', ') AS relations_error",
        )
        ingests_df = materialize(ingests_df)
        polls_df = ingests_df.filter(
            f"call_kind = '{DOCUMENT_CALL}' AND item_id IS NOT NULL"
        ).selectExpr(
            "source_name",
            "item_id",
            f"'{STATUS_CALL}' AS call_kind",
            "'completed' indexing_status",
        )
        audit_exprs = [
            "monotonically_increasing_id() reply_id",
            f"{run_id}L run_id",
            "now() logged_at",
        ]
        log_df = union_all([ingests_df, polls_df]).selectExpr("*", *audit_exprs)
        return save_table(log_df, f"{log_folder}/run-{run_id}")
