"""Tests for building request payloads, uploading them and processing the store's replies."""

import email.parser
import email.policy
import io
import json
import os

import pytest

from tablecontext import Migration, Options, Table, TablePlan
from tablecontext.operators import payloads, replies
from tablecontext.operators.documents import table_documents
from tablecontext.operators.frames import create_local_df
from tablecontext.sinks.client import (
    DeliveryPolicy,
    HttpStoreClient,
    StoreError,
    poll_until_terminal,
    send_requests,
)
from tablecontext.sinks.delivery import deliver, filter_corpus_by_ids
from tests.support import (
    REPLIES,
    REPLY_SCHEMA,
    make_lending_source,
    collect_as_dict,
    collect_sorted_rows,
)

FAST_RETRY_POLICY = DeliveryPolicy(
    attempts=3, first_pause=0, poll_pause=0, give_up_after=2
)


@pytest.fixture(scope="module")
def corpus(spark):
    return Migration(make_lending_source(spark), "public").corpus()


@pytest.fixture(scope="module")
def log(spark):
    return create_local_df(spark, REPLIES + REPLIES[::2], REPLY_SCHEMA)


def test_requests_do_not_cross_batch_boundaries(spark):
    options = Options(batch_size=5, target_bytes=1, request_size=3, collection="shared")
    documents = table_documents(Table(TablePlan("t", ["id"]), spark.range(11)), options)
    requests = (
        payloads.document_requests(documents, options).orderBy("first_index").collect()
    )
    assert [len(request.ids) for request in requests] == [3, 2, 3, 2, 1]
    payload = json.loads(requests[1].payload)
    assert [payload[name] for name in ("type", "database", "collection", "upsert")] == [
        "knowledge",
        "context",
        "shared",
        True,
    ]
    assert [
        entry["id"] for entry in json.loads(payload["document_metadata"])
    ] == requests[1].ids
    assert (
        sum(len(doc["text"]) for doc in payload["documents"]) == requests[1].text_bytes
    )


@pytest.mark.parametrize("declared", [True, False])
def test_match_fields_move_to_metadata_only_when_schema_is_declared(corpus, declared):
    options = Options(declare_metadata=declared)
    memory = json.loads(
        payloads.build_memory_requests(corpus.memories, options).first().payload
    )
    assert ("metadata" in memory) == declared
    assert ("pg_table" in json.loads(memory["additional_metadata"])) != declared
    for (envelope_json,) in corpus.documents.selectExpr(
        payloads.document_envelope(declared)
    ).collect():
        envelope = json.loads(envelope_json)
        additional = envelope["additional_metadata"]
        assert ("metadata" in envelope) == declared and (
            "pg_table" in additional
        ) != declared
        assert ("event_start" in additional) == (
            additional["source_layer"] == "episode"
        )
        assert ("junction" in additional) == (additional["source_layer"] == "ontology")


def test_ingest_replies_are_deduplicated_before_counting(log):
    assert collect_sorted_rows(
        replies.count_ingest_outcomes(log, ["run_id", "call_kind"])
    ) == [
        (1, "document", 6, 4, 1, 1, 5, 1),
        (1, "memory", 1, 1, 0, 0, 0, 0),
        (2, "document", 1, 1, 0, 0, 0, 0),
    ]
    assert collect_sorted_rows(replies.find_ingest_errors(log), "sent_id") == [
        ("fast",),
        ("refused",),
    ]


def test_first_terminal_poll_determines_index_state(log):
    states = replies.compute_index_states(log)
    assert collect_sorted_rows(
        states, "run_id", "item_id", "state", "graph_state", "message"
    ) == [
        (1, "broken", "failed", "failed", "unknown error"),
        (1, "fast", "settled", "failed", None),
        (1, "slow", "settled", "settled", None),
        (1, "stuck", "pending", "pending", None),
        (2, "refused", "pending", "pending", None),
    ]
    assert collect_sorted_rows(replies.summarize_indexing_progress(states))[0] == (
        1,
        4,
        2,
        1,
        1,
        1,
        False,
    )


def test_resend_depends_only_on_latest_upload(log):
    assert collect_sorted_rows(
        replies.find_items_to_resend(log), "sent_id", "reason", "attempts"
    ) == [
        ("broken", "index_failed", 1),
        ("lost", "unacknowledged", 1),
        ("refused", "index_pending", 2),
        ("stuck", "index_pending", 1),
    ]


def test_deliver_sends_definitions_first_and_logs_every_item(corpus, tmp_path):
    journal_path = str(tmp_path / "journal")
    rejected_id = "pg::public.books::rows::00000"

    class RecordingStore:
        """Fake store that first fails with a 503, rejects one document and indexes on the second poll."""

        def __init__(self):
            self.calls, self.polled = 0, set()

        def ingest(self, payload):
            self.calls += 1
            if self.calls == 1:
                raise StoreError("busy", 503)
            items = json.loads(payload.get("document_metadata") or payload["memories"])
            with open(journal_path, "a") as file:
                file.write("".join(item["id"] + os.linesep for item in items))
            return [
                {"id": item["id"], "error": "no" * (item["id"] == rejected_id)}
                for item in items
            ]

        def statuses(self, ids):
            responses = [
                {
                    "id": item_id,
                    "indexing_status": (
                        "completed" if item_id in self.polled else "queued"
                    ),
                }
                for item_id in ids
            ]
            self.polled.update(ids)
            return responses

    log = deliver(corpus, RecordingStore, str(tmp_path), policy=FAST_RETRY_POLICY)
    assert set(
        collect_as_dict(replies.compute_index_states(log), "item_id", "state").values()
    ) == {"settled"}
    report = (
        replies.build_delivery_report(log).filter("source_name = 'definitions'").first()
    )
    assert (report.accepted, report.index_settled) == (6, 6)
    received_ids = (tmp_path / "journal").read_text().split()
    assert [(item_id,) for item_id in sorted(received_ids)] == collect_sorted_rows(
        corpus.items(), "id"
    )
    assert all(item_id.endswith("::table") for item_id in received_ids[:6])

    retry_corpus = filter_corpus_by_ids(
        corpus, replies.find_items_to_resend(log).selectExpr("sent_id AS id")
    )
    deliver(
        retry_corpus, RecordingStore, str(tmp_path), run_id=2, policy=FAST_RETRY_POLICY
    )
    assert (tmp_path / "journal").read_text().split() == [*received_ids, rejected_id]


class FailingStore:
    def __init__(self, status):
        self.status, self.calls = status, 0

    def ingest(self, payload):
        self.calls += 1
        raise StoreError("refused", self.status)

    def statuses(self, ids):
        return [{"id": item_id, "indexing_status": "queued"} for item_id in ids]


REQUEST = {
    "source_name": "s",
    "call_kind": "document",
    "ids": ["a", "b"],
    "payload": "{}",
}


@pytest.mark.parametrize(("status", "calls"), [(None, 3), (429, 3), (500, 3), (400, 1)])
def test_only_transient_failures_are_retried(status, calls):
    store = FailingStore(status)
    log_entries = list(send_requests(store, [REQUEST], FAST_RETRY_POLICY))
    errors = {entry["sent_id"]: entry["error_text"] for entry in log_entries}
    assert errors == {"a": "refused", "b": "refused"}
    assert store.calls == calls


@pytest.mark.parametrize(("status", "requests"), [(401, 1), (500, 2)])
def test_delivery_aborts_on_auth_error_or_repeated_failures(status, requests):
    with pytest.raises(StoreError):
        list(
            send_requests(FailingStore(status), [REQUEST] * requests, FAST_RETRY_POLICY)
        )


def test_polling_stops_at_indexing_timeout():
    groups = [{"a": "s"}, {"b": "s"}]
    policy = DeliveryPolicy(indexing_wait=0)
    polls = poll_until_terminal(FailingStore(None), groups, ["completed"], policy)
    assert [poll["item_id"] for poll in polls] == ["a", "b"]


def test_http_client_posts_multipart_form():
    sent_requests = []

    def fake_open_url(request, timeout):
        sent_requests.append(request)
        return io.BytesIO(b'{"data": {"results": [{"id": "d"}]}}')

    # The URL and token are placeholders; no network request is made.
    client = HttpStoreClient(
        "https://store.example/ingest", "made-up", list, open_url=fake_open_url
    )
    document = {"id": "d", "filename": 'odd"name.md', "text": "# é\n"}
    assert client.ingest({"upsert": True, "documents": [document]}) == [{"id": "d"}]
    assert "made-up" not in repr(client)

    header = (
        f"Content-Type: {sent_requests[0].get_header('Content-type')}\r\n\r\n".encode()
    )
    form = email.parser.BytesParser(policy=email.policy.HTTP).parsebytes(
        header + sent_requests[0].data
    )
    parts = {
        part.get_filename(): part.get_payload(decode=True) for part in form.iter_parts()
    }
    assert parts == {None: b"true", "odd%22name.md": "# é\n".encode()}
