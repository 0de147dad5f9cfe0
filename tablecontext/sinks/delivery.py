"""Deliver a corpus to a remote context store and log every reply.

Requests are sent from executors. Every request is an idempotent upsert by ID, so failed tasks
are safe to retry.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_schema

from tablecontext.operators.corpus import DEFINITIONS, Corpus
from tablecontext.operators.frames import union_all
from tablecontext.operators.payloads import document_requests, build_memory_requests
from tablecontext.operators.replies import (
    IS_ACCEPTED_DOCUMENT,
    DOCUMENT_CALL,
    MEMORY_CALL,
    final_statuses,
)
from tablecontext.options import DEFAULT_OPTIONS, Options
from tablecontext.scratch import save_table
from tablecontext.sinks.client import (
    DeliveryPolicy,
    StoreClient,
    poll_until_terminal,
    send_requests,
)

DEFAULT_POLICY = DeliveryPolicy()

_REPLY_SCHEMA = (
    "source_name string, logged_at timestamp, call_kind string, sent_id string, item_id string, "
    "error_text string, relations_created int, relations_error string, indexing_status string"
)
_STEPS = ("definitions", "definition_polls", "rows", "row_polls")
_REPLIES_PER_BATCH = 1000


def deliver(
    corpus: Corpus,
    client_factory: Callable[[], StoreClient],
    log_folder: str,
    run_id: int = 1,
    options: Options = DEFAULT_OPTIONS,
    policy: DeliveryPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Send a corpus and return the reply log, which `operators.replies` can evaluate.

    Definitions are sent and awaited first, so that edges from other documents can resolve their
    targets. Items that the store rejects are logged and do not stop the delivery.

    Args:
        client_factory: Called once per task to create a client. Must be picklable.
        log_folder: Parent folder for logs. Each run writes to a new subfolder.
    """
    run = _DeliveryRun(client_factory, f"{log_folder}/run-{run_id}", run_id, policy)
    is_definition = F.col("source_name") == DEFINITIONS

    def build_requests(documents: DataFrame) -> DataFrame:
        return _with_call_kind(document_requests(documents, options), DOCUMENT_CALL)

    definition_replies = run.send(
        build_requests(corpus.documents.where(is_definition)), "definitions"
    )
    definition_polls = run.await_indexing(definition_replies, "definition_polls")
    record_requests = build_requests(corpus.documents.where(~is_definition))
    memory_requests = _with_call_kind(
        build_memory_requests(corpus.memories, options), MEMORY_CALL
    )
    row_replies = run.send(record_requests.unionByName(memory_requests), "rows")
    return union_all(
        [
            definition_replies,
            definition_polls,
            row_replies,
            run.await_indexing(row_replies, "row_polls"),
        ]
    )


def filter_corpus_by_ids(corpus: Corpus, ids: DataFrame) -> Corpus:
    """Filter a corpus to the given `id` values, such as those in a resend list."""
    return Corpus(
        corpus.documents.join(ids, "id", "left_semi"),
        corpus.memories.join(ids, "id", "left_semi"),
        corpus.edges.join(ids.selectExpr("id AS src"), "src", "left_semi"),
    )


@dataclass(frozen=True)
class _DeliveryRun:
    connect: Callable[[], StoreClient]
    folder: str
    run_id: int
    policy: DeliveryPolicy

    def send(self, requests: DataFrame, step: str) -> DataFrame:
        client_factory, policy = self.connect, self.policy

        def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            rows = (row for batch in batches for row in batch.to_pylist())
            return send_requests(client_factory(), rows, policy)

        return self._logged(requests, send_partition, step)

    def await_indexing(self, ingest_replies: DataFrame, step: str) -> DataFrame:
        client_factory, policy = self.connect, self.policy
        terminal_statuses = final_statuses(policy.require_graph)

        def poll_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            id_batches = (dict(zip(*batch.to_pydict().values())) for batch in batches)
            return poll_until_terminal(
                client_factory(), id_batches, terminal_statuses, policy
            )

        accepted_df = ingest_replies.where(IS_ACCEPTED_DOCUMENT).select(
            "item_id", "source_name"
        )
        return self._logged(accepted_df, poll_partition, step)

    def _logged(
        self, input_df: DataFrame, fetch_replies: Callable, step: str
    ) -> DataFrame:
        """Call the store and write the replies eagerly, so that reading them resends nothing."""
        schema = to_arrow_schema(DataType.fromDDL(_REPLY_SCHEMA))

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in batched(fetch_replies(batches), _REPLIES_PER_BATCH):
                yield pa.RecordBatch.from_pylist(list(rows), schema)

        reply_id = F.monotonically_increasing_id() * len(_STEPS) + _STEPS.index(step)
        shuffle_partitions = int(
            input_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        log_df = (
            input_df.repartition(self.policy.connections or shuffle_partitions)
            .mapInArrow(process_partition, _REPLY_SCHEMA)
            .withColumns(
                {"reply_id": reply_id, "run_id": F.lit(self.run_id).cast("bigint")}
            )
        )
        return save_table(log_df, f"{self.folder}/{step}")


def _with_call_kind(requests: DataFrame, call_kind: str) -> DataFrame:
    return requests.select(
        "source_name", "ids", "payload", F.lit(call_kind).alias("call_kind")
    )
