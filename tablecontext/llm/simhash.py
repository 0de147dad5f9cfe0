"""Near-duplicate detection using SimHash fingerprints and general-pigeonhole Hamming search."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecontext.llm.arrays import (
    list_offsets,
    sizes_to_offsets,
    offsets_to_row_indices,
    batch_slices,
    concat_ranges,
)
from tablecontext.llm.hashing import hash_spans
from tablecontext.llm.pigeonhole import (
    BITS,
    Partitions,
    ProbePlanner,
    bit_matrix,
    group_bits,
    histogram_bits,
    choose_partition_count,
    project,
)
from tablecontext.llm.steps import (
    collect_in_slices,
    unique_column_name,
    select_texts,
    working_tables,
)
from tablecontext.llm.words import split_words, rebatch_by_text_size
from tablecontext.operators.frames import lookup_join, top_per_group
from tablecontext.operators.graph import connected_components
from tablecontext.operators.local_graph import label_components
from tablecontext.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BUCKET_SLICE_SIZE = 1024

_PAIR_BATCH_SIZE = 1 << 21


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return `doc_id`, `text_hash` and the 64-bit SimHash `fingerprint` (a long) for each row.

    ASCII letters are lowercased. A bit is set if it is set in more than half of the XXH64 hashes
    of the text's shingles, including duplicates; ties leave it unset. A text with fewer than
    `shingle_words` words is treated as one shingle. Null and blank texts have fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return select_texts(docs, F.xxhash64("text").alias("text_hash")).mapInArrow(
        partial(_fingerprint_batches, shingle_words=shingle_words),
        "doc_id long, text_hash long, fingerprint long",
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns the output of `compute_fingerprints` plus `component_id`, the smallest `doc_id` in the
    group, and `is_first`, which flags the row with the smallest `doc_id` (nulls last, ties broken
    by `text_hash`). Exact duplicates of that row are flagged too.

    Fingerprints are connected if their Hamming distance is at most `max_distance`, so all null
    and blank texts form one group. Extra columns are ignored, empty input produces no rows, and
    texts are never truncated.
    """
    with working_tables(docs.sparkSession) as persist_result:
        fingerprints = materialize(compute_fingerprints(docs, shingle_words))
        first_doc = F.expr(
            "min(struct(doc_id IS NULL AS is_last, doc_id, text_hash)) AS first"
        )
        distinct_fingerprints = materialize(
            fingerprints.groupBy("fingerprint").agg(first_doc)
        )
        edges = find_hamming_edges(
            distinct_fingerprints.select("fingerprint"), max_distance
        )
        nodes = distinct_fingerprints.withColumnRenamed("fingerprint", "id")
        nodes = materialize(connected_components(nodes, edges))
        representatives = nodes.groupBy("component").agg(F.min("first").alias("first"))
        groups = lookup_join(nodes.drop("first"), representatives, "component")
        return persist_result(
            fingerprints.join(groups, F.col("fingerprint") == F.col("id")).selectExpr(
                *fingerprints.columns,
                "first.doc_id AS component_id",
                "doc_id <=> first.doc_id AND text_hash = first.text_hash AS is_first",
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the first row of each group from `find_near_duplicate_groups`, with all columns."""
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    key_col = unique_column_name(docs, "key")
    rank_col = unique_column_name(docs, "copy")
    first_keys = groups.filter("is_first").selectExpr(
        f"struct(doc_id, text_hash) AS {key_col}"
    )
    # A single join key with the same type on both sides lets the window reuse the join's
    # partitioning.
    join_key = F.expr("struct(bigint(doc_id) AS doc_id, xxhash64(text) AS text_hash)")
    keyed_docs = docs.withColumn(
        key_col, join_key.cast(first_keys.schema[key_col].dataType)
    )
    first_docs = keyed_docs.join(first_keys, key_col, "left_semi")
    return top_per_group(first_docs, [key_col], [F.col(key_col)], 1, rank_col).drop(
        key_col, rank_col
    )


def find_hamming_edges(
    distinct_fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    num_partitions: int | None = None,
    slice_size: int = BUCKET_SLICE_SIZE,
) -> DataFrame:
    """Return edges (`src`, `dst`) that connect all distinct fingerprints within `max_distance`.

    Every such pair is verified, but each task emits only a spanning forest of its pairs, so the
    output grows linearly with group size. Skewed buckets are compared in tiles of `slice_size` by
    `slice_size`. `num_partitions` is the number of bit partitions and affects only performance.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"the distance must be from 0 to {BITS - 1}")
    total, cooccurrence = _compute_bit_statistics(distinct_fingerprints)
    if not total:
        return distinct_fingerprints.selectExpr(
            "fingerprint AS src", "fingerprint AS dst"
        )
    partitions = group_bits(
        cooccurrence,
        total,
        num_partitions or choose_partition_count(total, max_distance),
    )
    histograms = distinct_fingerprints.sparkSession.sparkContext.broadcast(
        _compute_histograms(distinct_fingerprints, partitions)
    )
    plan_probes = partial(
        _plan_probes,
        partitions=partitions,
        histograms=histograms,
        distance=max_distance,
    )
    schema = "is_probe boolean, part int, key long, fingerprint long"
    keyed_df = materialize(distinct_fingerprints.mapInArrow(plan_probes, schema))
    slices = collect_in_slices(
        keyed_df, ["is_probe", "part", "key"], "fingerprint", "fingerprint", slice_size
    )
    probes = slices.filter("is_probe").selectExpr(
        "part", "key", "fingerprint AS probes"
    )
    entries = slices.filter("NOT is_probe").selectExpr(
        "part", "key", "fingerprint AS entries"
    )
    tiles = probes.join(entries, ["part", "key"]).filter(
        "entries[0] < element_at(probes, -1)"
    )
    tiles = tiles.select("probes", "entries").hint("rebalance")
    return tiles.mapInArrow(
        partial(_verify_candidates, distance=max_distance), "src long, dst long"
    )


def _compute_bit_statistics(distinct_fingerprints: DataFrame) -> tuple[int, np.ndarray]:
    """Return the fingerprint count and the co-occurrence matrix of set bits."""

    def count_bit_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(BITS * BITS + 1, np.int64)
        for batch in batches:
            bits = bit_matrix(batch["fingerprint"].to_numpy()).astype(float)
            sums += np.append(bits.T @ bits, len(bits)).astype(np.int64)
        yield pa.record_batch({"cell": np.flatnonzero(sums), "count": sums[sums > 0]})

    cell_counts = (
        distinct_fingerprints.mapInArrow(count_bit_pairs, "cell long, count long")
        .groupBy("cell")
        .sum("count")
    )
    sums = _to_dense(cell_counts, BITS * BITS + 1)
    return int(sums[-1]), sums[:-1].reshape(BITS, BITS)


def _compute_histograms(
    distinct_fingerprints: DataFrame, partitions: Partitions
) -> list[np.ndarray]:
    """Count fingerprints by value for each bit group. Each histogram has at most 65,536 bins."""
    bit_groups = [bits for _, bits in histogram_bits(partitions)]
    offsets = sizes_to_offsets([1 << len(bits) for bits in bit_groups])
    cell_exprs = [
        "".join(f"getbit(fingerprint, {b}) * {1 << i} + " for i, b in enumerate(bits))
        + str(base)
        for base, bits in zip(offsets, bit_groups)
    ]
    by_cell = distinct_fingerprints.selectExpr(
        f"explode(array({', '.join(cell_exprs)})) AS cell"
    ).groupBy("cell")
    return np.split(_to_dense(by_cell.count(), offsets[-1]), offsets[1:-1])


def _to_dense(cell_counts: DataFrame, size: int) -> np.ndarray:
    indices, counts = (column.to_numpy() for column in cell_counts.toArrow().columns)
    return np.bincount(indices, counts, size)


def _fingerprint_batches(
    batches: Iterable[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    byte_bits = bit_matrix(np.arange(256))[:, :8].astype(float)
    for batch in rebatch_by_text_size(batches):
        words = split_words(batch["text"], lower=True).single_spaced()
        shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
        row_indices = offsets_to_row_indices(sizes_to_offsets(shingle_counts))
        first_words = concat_ranges(words.offsets[:-1], shingle_counts)
        last_words = (
            np.minimum(first_words + shingle_words, words.offsets[row_indices + 1]) - 1
        )
        hashes = hash_spans(
            words.data, words.starts[first_words], words.ends[last_words]
        )
        bin_offsets, bit_counts = row_indices * 256, []
        for byte in hashes.view(np.uint8).reshape(-1, 8).T:
            byte_counts = np.bincount(bin_offsets + byte, minlength=256 * len(batch))
            bit_counts.append(byte_counts.reshape(-1, 256) @ byte_bits)
        bits = np.packbits(
            2 * np.hstack(bit_counts) > shingle_counts[:, None],
            axis=1,
            bitorder="little",
        )
        yield batch.drop_columns("text").append_column(
            "fingerprint", bits.view(np.int64).ravel()
        )


def _plan_probes(
    batches: Iterable[pa.RecordBatch],
    partitions: Partitions,
    histograms: Broadcast,
    distance: int,
) -> Iterator[pa.RecordBatch]:
    """Yield each fingerprint's index entry for every bit partition, along with its probes."""
    planner = ProbePlanner(partitions, histograms.value, distance)

    def build_batch(
        is_probe: bool, part: int, keys: np.ndarray, fingerprints: np.ndarray
    ) -> pa.RecordBatch:
        columns = [
            np.full(len(keys), is_probe),
            np.full(len(keys), part, np.int32),
            keys,
            fingerprints,
        ]
        return pa.record_batch(columns, ["is_probe", "part", "key", "fingerprint"])

    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        for part, bits in enumerate(partitions):
            yield build_batch(False, part, project(fingerprints, bits), fingerprints)
        for probes in planner.probes(fingerprints):
            yield build_batch(True, *probes)


def _verify_candidates(
    batches: Iterable[pa.RecordBatch], distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of the same-tile (probe, entry) pairs that are within `distance`."""
    for batch in batches:
        probes, entries = (
            batch[name].flatten().to_numpy() for name in ("probes", "entries")
        )
        tile_indices = offsets_to_row_indices(list_offsets(batch["probes"]))
        offsets = list_offsets(batch["entries"])
        starts = offsets[tile_indices]
        sizes = np.diff(offsets)[tile_indices]
        for probe_slice in batch_slices(sizes, _PAIR_BATCH_SIZE):
            left = np.repeat(probes[probe_slice], sizes[probe_slice])
            right = entries[concat_ranges(starts[probe_slice], sizes[probe_slice])]
            is_match = (
                np.bitwise_count((left ^ right).view(np.uint64)) <= distance
            ) & (right < left)
            nodes, node_indices = np.unique(
                np.append(left[is_match], right[is_match]), return_inverse=True
            )
            roots = nodes[label_components(len(nodes), *np.split(node_indices, 2))]
            yield pa.record_batch(
                {"src": roots[roots != nodes], "dst": nodes[roots != nodes]}
            )
