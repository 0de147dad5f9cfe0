"""Jobs that build ingest requests for a remote context store and analyse its replies."""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecontext.concurrency import for_each
from tablecontext.jobs import shop
from tablecontext.jobs.outputs import next_output_path, save_output
from tablecontext.jobs.shop import (
    build_shop_migration,
    read_shop_rows,
    shop_source,
    shop_table,
)
from tablecontext.operators import payloads, replies
from tablecontext.operators.documents import table_documents
from tablecontext.operators.frames import union_all
from tablecontext.operators.memories import table_memories
from tablecontext.operators.ordering import number_within_groups
from tablecontext.plans.describe import collect_table_plans, describe_schema
from tablecontext.plans.table import TablePlan
from tablecontext.sinks.item_folder import (
    ItemFolder,
    deliver_to_folder,
    write_reply_log,
)
from tablecontext.sources.base import open_table


def document_ingest_batches(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the shop's document ingest requests as gzipped JSON Lines and return a manifest."""
    requests = payloads.document_requests(
        build_shop_migration(spark, data_dir).documents()
    )
    path = next_output_path(spark, output, "document_requests")
    requests.select("payload").write.text(path, compression="gzip")
    manifest = requests.drop("payload")
    return number_within_groups(
        manifest, ["source_name"], ["first_index"], "place"
    ).select(
        "source_name",
        (F.col("place") - 1).alias("request_index"),
        F.size("ids").alias("document_count"),
        F.array_join("ids", ",").alias("ids"),
        "text_bytes",
    )


def memory_ingest_payloads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one memory ingest request per customer as JSON Lines and read the requests back."""
    related_tables = _load_catalog_plans(spark, data_dir)[
        shop.CUSTOMERS.name
    ].related_tables
    plan = dataclasses.replace(shop.CUSTOMERS, related_tables=related_tables)
    requests = payloads.build_memory_requests(
        table_memories(shop_table(spark, data_dir, plan))
    )
    path = next_output_path(spark, output, "memory_requests")
    requests.select("payload").write.text(path)
    written_requests = spark.read.schema(requests.schema).json(path)
    return written_requests.select(
        "collection",
        F.col("type").alias("payload_type"),
        F.col("database").alias("target_database"),
        "upsert",
        "additional_metadata",
        "memories",
    )


def metadata_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build product and order document metadata for stores with and without a declared schema."""
    source = shop_source(spark, data_dir)
    plans = _load_catalog_plans(spark, data_dir)
    tables = [
        open_table(source, plans[plan.name])
        for plan in (shop.PRODUCTS, shop.SHOP_ORDERS)
    ]
    envelope_structs = ", ".join(
        f"struct({declared} AS declared, {payloads.document_envelope(declared)} AS envelope)"
        for declared in (True, False)
    )
    documents = union_all(for_each(spark, table_documents, tables))
    return documents.selectExpr("id", f"inline(array({envelope_structs}))")


def deliver_to_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the shop's corpus to an item folder and return a per-source delivery report.

    For a remote store, `sinks.delivery.deliver` produces a reply log with the same schema.
    """
    corpus = build_shop_migration(spark, data_dir).corpus()
    folder = ItemFolder(spark, next_output_path(spark, output, "items"))
    deliver_to_folder(corpus, folder)
    reply_log = write_reply_log(
        corpus, folder, next_output_path(spark, output, "replies")
    )
    return replies.build_delivery_report(reply_log)


def deliver_item_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Commit the shop's corpus to a few JSON Lines files and return the items a consumer reads."""
    folder = ItemFolder(spark, next_output_path(spark, output, "items"))
    deliver_to_folder(build_shop_migration(spark, data_dir).corpus(), folder)
    edge_count = "bigint(coalesce(array_size(relations.ids), 0)) AS edge_count"
    columns = ["id", "delivery_no", "filename", "collection", "text", edge_count]
    return folder.items().selectExpr(*columns)


def ingest_outcomes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count ingest outcomes by run, table and call kind, and save the replies that report errors."""
    reply_log = read_shop_rows(spark, data_dir, "store_replies")
    save_output(replies.find_ingest_errors(reply_log), output, "ingest_problems")
    return replies.count_ingest_outcomes(reply_log, ["run_id", "rel_id", "call_kind"])


def index_status_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether indexing succeeded, failed or is still pending for each accepted document."""
    states = replies.compute_index_states(
        read_shop_rows(spark, data_dir, "store_replies")
    )
    return states.select("run_id", "item_id", "state", "graph_state", "message")


def overdue_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted documents that had not reached a terminal state after five minutes."""
    return replies.find_overdue_documents(
        read_shop_rows(spark, data_dir, "store_replies")
    )


def resend_list(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the items whose latest upload did not succeed, so a restart retries only those."""
    reply_log = read_shop_rows(spark, data_dir, "store_replies")
    return save_output(
        replies.find_items_to_resend(reply_log, keep=["rel_id"]), output, "resend_list"
    )


def _load_catalog_plans(spark: SparkSession, data_dir: str) -> dict[str, TablePlan]:
    table_metadata = describe_schema(
        shop_source(spark, data_dir).catalog(), shop.SCHEMA
    )
    return {plan.name: plan for plan in collect_table_plans(table_metadata)}
