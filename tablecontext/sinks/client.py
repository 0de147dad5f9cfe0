"""Talking to a remote context store from inside a task.

The module is pickled by value, so executors do not need this package.
"""

from __future__ import annotations

import json
import random
import sys
import time
import urllib.request
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from itertools import batched
from typing import Protocol

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# HTTP statuses below 500 that are worth another attempt, and those that no request will survive.
RETRYABLE_STATUSES = (408, 409, 429)
FATAL_STATUSES = (401, 403)


class StoreClient(Protocol):
    """A connection to a context store. Failures are `OSError`s, with an HTTP `status` if any."""

    def ingest(self, payload: dict) -> list[dict]:
        """Send one request. Results hold `id`, `error`, `relations_created`, `relations_error`."""

    def statuses(self, ids: Sequence[str]) -> list[dict]:
        """Ask about documents. Answers hold `id`, `indexing_status` and `error`."""


class StoreError(OSError):
    """A store's refusal of a whole request."""

    def __init__(self, message: str, status: int | None = None) -> None:
        super().__init__(message)
        self.status = status


@dataclass(frozen=True)
class DeliveryPolicy:
    """How hard to press a store and how long to wait for it. Times are in seconds.

    Attributes:
        connections: Tasks that call the store, and so the most calls at one time. By default
            there is a task per shuffle partition, which keeps the cost of a lost one small.
        attempts: Per request. The pause between them doubles, starting at `first_pause`.
        request_pause: Before every request, for stores that limit the rate.
        give_up_after: So many requests in a row without any answer fail the job.
        indexing_wait: Documents not indexed by then are left pending.
        require_graph: Whether to wait for a document's graph too.
    """

    connections: int | None = None
    attempts: int = 6
    first_pause: float = 0.5
    longest_pause: float = 30.0
    request_pause: float = 0.0
    give_up_after: int = 10
    indexing_wait: float = 300.0
    poll_pause: float = 3.0
    ids_per_poll: int = 200
    require_graph: bool = False


@dataclass(frozen=True)
class HttpStoreClient:
    """A store that takes ingest requests as multipart forms and answers with `data.results`.

    Attributes:
        statuses: The store's own call for indexing statuses, adapted to `StoreClient`.
    """

    ingest_url: str
    token: str = field(repr=False)
    statuses: Callable[[Sequence[str]], list[dict]]
    timeout: float = 60.0
    open_url: Callable = urllib.request.urlopen

    def ingest(self, payload: dict) -> list[dict]:
        boundary = uuid.uuid4().hex
        headers = {"Content-Type": f"multipart/form-data; boundary={boundary}"}
        request = urllib.request.Request(
            self.ingest_url, _encode_multipart(payload, boundary), headers
        )
        request.add_unredirected_header("Authorization", f"Bearer {self.token}")
        with self.open_url(request, timeout=self.timeout) as response:
            answer = json.load(response)
            if answer.get("success") is False:
                message = (answer.get("error") or {}).get(
                    "message", "the store refused"
                )
                raise StoreError(message, response.status)
        return (answer.get("data") or {}).get("results", [])


def send_requests(
    client: StoreClient, requests: Iterable[dict], policy: DeliveryPolicy
) -> Iterator[dict]:
    """Send requests and yield one reply for each of their `ids`, answered or not."""
    unanswered = 0
    for request in requests:
        ids = request["ids"]
        try:
            results = _call_with_retries(
                client.ingest, json.loads(request["payload"]), policy
            )
            unanswered = 0
        except OSError as error:
            unanswered += 1
            if (
                unanswered >= policy.give_up_after
                or _get_http_status(error) in FATAL_STATUSES
            ):
                raise
            results = [{"error": str(error) or type(error).__name__}] * len(ids)
        named = {result.get("id"): result for result in results}
        unnamed = (result for result in results if result.get("id") not in ids)
        for sent_id in ids:
            result = named.get(sent_id) or next(unnamed, {})
            yield {
                **_logged(request["source_name"], request["call_kind"], result),
                "sent_id": sent_id,
                "relations_created": result.get("relations_created"),
                "relations_error": result.get("relations_error"),
            }


def poll_until_terminal(
    client: StoreClient,
    groups: Iterable[dict[str, str]],
    final_statuses: Sequence[str],
    policy: DeliveryPolicy,
) -> Iterator[dict]:
    """Yield polls until each id of each group, which maps ids to sources, has a final status.

    After the waiting time every remaining id is still asked about once.
    """
    deadline = time.monotonic() + policy.indexing_wait
    for sources in groups:
        waiting = set(sources)
        while waiting:
            for ids in batched(sorted(waiting), policy.ids_per_poll):
                for answer in _call_with_retries(client.statuses, ids, policy):
                    item = answer.get("id")
                    status = answer.get("indexing_status")
                    yield _logged(sources.get(item), "status", answer) | {
                        "indexing_status": status
                    }
                    if status in final_statuses:
                        waiting.discard(item)
            if not waiting or time.monotonic() >= deadline:
                break
            time.sleep(policy.poll_pause)


def _call_with_retries(
    call: Callable, argument: object, policy: DeliveryPolicy
) -> list[dict]:
    time.sleep(policy.request_pause)
    for retry in range(policy.attempts - 1):
        try:
            return call(argument)
        except OSError as error:
            status = _get_http_status(error)
            if status is not None and status < 500 and status not in RETRYABLE_STATUSES:
                raise
        # Tasks that failed together should not all come back at the same moment.
        jitter = random.uniform(1, 1.5)
        time.sleep(min(policy.first_pause * 2**retry, policy.longest_pause) * jitter)
    return call(argument)


def _get_http_status(error: OSError) -> int | None:
    return getattr(error, "status", None)


def _logged(source_name: str | None, call_kind: str, answer: dict) -> dict:
    return {
        "source_name": source_name,
        "logged_at": datetime.now(UTC),
        "call_kind": call_kind,
        "item_id": answer.get("id"),
        "error_text": answer.get("error"),
    }


def _encode_multipart(payload: dict, boundary: str) -> bytes:
    """A payload as a form: each document is a Markdown file, everything else a field."""
    parts = [
        (f'name="{name}"', value if isinstance(value, str) else json.dumps(value))
        for name, value in payload.items()
        if name != "documents"
    ]
    quoting = str.maketrans({'"': "%22", "\r": "%0D", "\n": "%0A"})
    for document in payload.get("documents", []):
        named = (
            f'name="documents"; filename="{document["filename"].translate(quoting)}"'
        )
        parts.append((f"{named}\r\nContent-Type: text/markdown", document["text"]))
    body = "".join(
        f"--{boundary}\r\nContent-Disposition: form-data; {head}\r\n\r\n{content}\r\n"
        for head, content in parts
    )
    return f"{body}--{boundary}--\r\n".encode()
