"""Compute corpus-wide n-gram counts and map them back to every token of every document.

One row per n-gram would shuffle many times the corpus size, so documents are stored in blocks of
dictionary-encoded words. For each n-gram order, a block sends the sorted, packed hashes of its
distinct n-grams to shards that are range-partitioned by hash, and receives the totals in the same
order. A shard receives each n-gram at most once per block, regardless of its frequency.

Both blocks and shards grow with the corpus, so an all-to-all exchange would need a quadratic
number of rows. Each sender therefore addresses at most `FAN_OUT` ranges. If there are more shards
than that, a relay merges several senders' requests for one range, forwards them as a single
sender, and routes the responses back. Every relay level handles the same number of rows.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecontext.llm.arrays import (
    list_array,
    sizes_to_offsets,
    offsets_to_row_indices,
    pack_integers,
    unpack_integers,
)
from tablecontext.llm.hashing import combine_hashes
from tablecontext.llm.words import split_words, rebatch_by_text_size
from tablecontext.operators.ordering import ORDINAL, number_sorted
from tablecontext.scratch import materialize

# Corpus parts. RETAINED and DELETED are both counted, but DELETED can be excluded afterwards.
RETAINED, DELETED, UNSEEN = 0, 1, 2
FAN_OUT = 256

_BOUNDARY_HASH = np.uint64(0x2545F4914F6CDD1D)
_BLOCK_SCHEMA = "part int, tokens long, doc_ids array<long>, sizes binary, hashes binary, words binary"
_REQUEST_SCHEMA = "shard int, block int, part int, gaps binary, counts binary"
_TOTALS_SCHEMA = (
    "shard int, block int, part int, totals binary, retained binary, types long"
)


class CountedBlock(NamedTuple):
    """The hash and count of the n-gram ending at each token of a block, for each n-gram order."""

    part: int
    doc_ids: pa.Array
    offsets: np.ndarray
    hashes: list[np.ndarray]
    counts: list[np.ndarray]

    def without_own(self) -> CountedBlock:
        """Return leave-one-out counts that exclude each document's own n-grams."""
        doc_indices = offsets_to_row_indices(self.offsets)
        counts = []
        for hashes, totals in zip(self.hashes, self.counts):
            doc_ngram_keys = combine_hashes(hashes, doc_indices)
            _, inverse, doc_counts = np.unique(
                doc_ngram_keys, return_inverse=True, return_counts=True
            )
            counts.append(totals - doc_counts[inverse])
        return self._replace(counts=counts)


def store_blocks(texts: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Pack `doc_id`, `text` and `part` rows into numbered blocks; return the blocks and their count.

    Each block holds documents from a single part.
    """
    blocks = texts.mapInArrow(
        partial(_build_blocks, block_bytes=block_bytes), _BLOCK_SCHEMA
    )
    numbered = number_sorted(blocks)
    block_id = F.col(ORDINAL).cast("int") - 1
    return numbered.rows.withColumn("block", block_id).drop(ORDINAL), numbered.count


def exchange_counts(blocks: DataFrame, order: int, shards: int) -> DataFrame:
    """Return, per block and shard, the `totals` of the block's n-grams over the counted parts.

    Deleted blocks also get `retained`, the counts over the retained part only. The `types` column
    sums to the number of distinct n-grams counted.
    """
    num_levels = max(1, math.ceil(math.log(shards, FAN_OUT)))
    fan_out = math.ceil(shards ** (1 / num_levels))
    split = _HashRangeSplit(
        fan_out, (2**64 - 1) // fan_out**num_levels * fan_out ** (num_levels - 1)
    )
    requests = blocks.drop("doc_ids").mapInArrow(
        partial(_request_counts, order=order, split=split), _REQUEST_SCHEMA
    )
    totals = _resolve_requests(requests, split, num_levels - 1, fan_out**num_levels)
    return materialize(totals.withColumn("order", F.lit(order)))


def build_counted_block(rows: pa.Table, count_column: str) -> CountedBlock:
    """Map a block's `totals` or `retained` counts back to its tokens.

    `rows` contains the block itself, as order 0, and its rows from `exchange_counts`.
    """
    rows = rows.sort_by([("order", "ascending"), ("shard", "ascending")])
    (block,) = rows.slice(0, 1).to_pylist()
    hashes = list(islice(_ngram_hashes(block), pc.max(rows["order"]).as_py()))
    counts = []
    for order, keys in enumerate(hashes, 1):
        totals = _unpack_column(
            rows[count_column].filter(pc.equal(rows["order"], order))
        )
        counts.append(totals[np.unique(keys, return_inverse=True)[1]].astype(float))
    doc_ids = pa.array(block["doc_ids"], pa.int64())
    return CountedBlock(block["part"], doc_ids, _token_offsets(block), hashes, counts)


def _build_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffers = defaultdict(list)
    for batch in rebatch_by_text_size(batches, max(block_bytes // 4, 1)):
        for part in pc.unique(batch["part"]).to_pylist():
            buffers[part].append(batch.filter(pc.equal(batch["part"], part)))
            if sum(rows.nbytes for rows in buffers[part]) >= block_bytes:
                yield _encode_block(part, pa.concat_batches(buffers.pop(part)))
    for part, remaining_batches in buffers.items():
        yield _encode_block(part, pa.concat_batches(remaining_batches))


def _encode_block(part: int, rows: pa.RecordBatch) -> pa.RecordBatch:
    words = split_words(rows["text"], lower=True)
    tokens = np.insert(words.hashes(), words.offsets[1:], _BOUNDARY_HASH)
    hashes, token_ids, counts = np.unique(
        tokens, return_inverse=True, return_counts=True
    )
    frequency_order = np.argsort(-counts, kind="stable")
    return pa.record_batch(
        {
            "part": pa.array([part], pa.int32()),
            "tokens": [len(tokens)],
            "doc_ids": list_array([0, len(rows)], rows["doc_id"]),
            "sizes": [pack_integers(words.counts + 1)],
            "hashes": [pack_integers(hashes[frequency_order])],
            "words": [pack_integers(np.argsort(frequency_order)[token_ids])],
        }
    )


def _token_offsets(block: dict) -> np.ndarray:
    return sizes_to_offsets(unpack_integers(block["sizes"]).view(np.int64))


def _ngram_hashes(block: dict) -> Iterator[np.ndarray]:
    """Yield the hash of the n-gram ending at each token, for orders 1, 2 and so on.

    The start of each document is padded with boundary tokens.
    """
    tokens = unpack_integers(block["hashes"])[
        unpack_integers(block["words"]).view(np.int64)
    ]
    doc_starts = _token_offsets(block)[:-1]
    keys = tokens
    while True:
        yield keys
        contexts = np.roll(keys, 1)
        contexts[doc_starts] = _BOUNDARY_HASH
        keys = combine_hashes(contexts, tokens)


class _HashRangeSplit(NamedTuple):
    """A partitioning of a sender's hash range into `fan` subranges of size `width`."""

    fan: int
    width: int

    def requests(
        self,
        parent_range_id: int,
        sender_id: int,
        part: int,
        keys: np.ndarray,
        counts: np.ndarray,
    ) -> pa.RecordBatch:
        range_ids = parent_range_id * self.fan + np.arange(self.fan, dtype=np.uint64)
        boundaries = np.append(
            np.searchsorted(keys, range_ids * np.uint64(self.width)), len(keys)
        )
        spans = [slice(*span) for span in pairwise(np.unique(boundaries))]
        return pa.record_batch(
            {
                "shard": range_ids[np.diff(boundaries) > 0].astype(np.int32),
                "block": np.full(len(spans), sender_id, np.int32),
                "part": np.full(len(spans), part, np.int32),
                "gaps": [
                    pack_integers(np.diff(keys[span], prepend=np.uint64(0)))
                    for span in spans
                ],
                "counts": [pack_integers(counts[span]) for span in spans],
            }
        )


def _request_counts(
    batches: Iterable[pa.RecordBatch], order: int, split: _HashRangeSplit
) -> Iterator[pa.RecordBatch]:
    for block in (block for batch in batches for block in batch.to_pylist()):
        (keys,) = islice(_ngram_hashes(block), order - 1, order)
        keys, counts = np.unique(keys, return_counts=True)
        masked_counts = counts * (block["part"] != UNSEEN)
        yield split.requests(0, block["block"], block["part"], keys, masked_counts)


def _resolve_requests(
    requests: DataFrame, split: _HashRangeSplit, relay_levels: int, shards: int
) -> DataFrame:
    """Return one row of totals per request, either directly from the shards or through relays."""
    if not relay_levels:
        return requests.repartitionById(shards, "shard").mapInArrow(
            _sum_shard, _TOTALS_SCHEMA
        )
    child_split = _HashRangeSplit(split.fan, split.width // split.fan)

    def forward_requests(group_key: tuple, group: pa.Table) -> pa.Table:
        keys, key_indices, counts, _ = _merge_requests(group)
        group_values = (value.as_py() for value in group_key)
        return pa.table(
            child_split.requests(*group_values, keys, np.bincount(key_indices, counts))
        )

    routed_requests = materialize(requests).selectExpr(
        "*", f"int(block div {split.fan}) AS relay"
    )
    relay_groups = routed_requests.groupBy("shard", "relay", "part")
    responses = _resolve_requests(
        relay_groups.applyInArrow(forward_requests, _REQUEST_SCHEMA),
        child_split,
        relay_levels - 1,
        shards,
    )
    responses = materialize(responses).selectExpr(
        "*", f"int(shard div {split.fan}) AS wider"
    )
    cogrouped = relay_groups.cogroup(responses.groupBy("wider", "block", "part"))
    return cogrouped.applyInArrow(_relay_responses, _TOTALS_SCHEMA)


def _merge_requests(
    requests: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[int]]:
    """Return the distinct keys, each requested key's index and count, and the request sizes."""
    requested_keys = [
        np.cumsum(unpack_integers(deltas)) for deltas in requests["gaps"].to_pylist()
    ]
    keys, key_indices = np.unique(np.concatenate(requested_keys), return_inverse=True)
    return (
        keys,
        key_indices,
        _unpack_column(requests["counts"]),
        list(map(len, requested_keys)),
    )


def _unpack_column(column: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([unpack_integers(packed) for packed in column.to_pylist()])


def _sum_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        requests = pa.Table.from_batches(batches)
        _, key_indices, counts, sizes = _merge_requests(requests)
        totals = np.bincount(key_indices, counts)
        is_retained = np.repeat(requests["part"].to_numpy() == RETAINED, sizes)
        aggregates = (
            totals,
            np.bincount(key_indices, counts * is_retained),
            np.count_nonzero(totals),
        )
        yield from _build_responses(
            requests, key_indices, sizes, *aggregates
        ).to_batches()


def _relay_responses(requests: pa.Table, answers: pa.Table) -> pa.Table:
    answers = answers.sort_by("shard")
    _, key_indices, _, sizes = _merge_requests(requests)
    retained = (
        _unpack_column(answers["retained"])
        if answers["part"][0].as_py() == DELETED
        else None
    )
    aggregates = (
        _unpack_column(answers["totals"]),
        retained,
        pc.sum(answers["types"]).as_py(),
    )
    return _build_responses(requests, key_indices, sizes, *aggregates)


def _build_responses(
    requests: pa.Table,
    key_indices: np.ndarray,
    sizes: list[int],
    totals: np.ndarray,
    retained: np.ndarray | None,
    types: int,
) -> pa.Table:
    request_indices = np.split(key_indices, sizes_to_offsets(sizes)[1:-1])
    parts = requests["part"].to_numpy()
    response_columns = {
        "totals": [pack_integers(totals[indices]) for indices in request_indices],
        "retained": [
            pack_integers(retained[indices]) if part == DELETED else b""
            for indices, part in zip(request_indices, parts)
        ],
        "types": np.pad([types], (0, len(request_indices) - 1)),
    }
    return pa.table(
        {name: requests[name] for name in ("shard", "block", "part")} | response_columns
    )
