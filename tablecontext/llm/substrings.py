"""Cross-document deduplication of long passages using De Bruijn graph compaction.

Every window of k words is an edge from its first k - 1 words to its last k - 1 words, so a
document is a walk in a De Bruijn graph and a shared passage is a path common to several walks.
Each non-branching path is compacted into a unitig, after which a passage takes one row per
occurrence instead of one per word.

1. Use minimizers to prune windows that cannot occur in another document (no false negatives).
2. Deduplicate identical runs of the remaining windows, group the windows into edges, and
   self-join the repeated edges to find where their paths branch or end.
3. Locate the unitigs in the documents and compare the words at those positions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablecontext.llm.arrays import (
    list_array,
    list_offsets,
    sizes_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from tablecontext.llm.hashing import window_hashes
from tablecontext.llm.steps import (
    join_as_struct,
    unique_column_name,
    select_texts,
    working_tables,
)
from tablecontext.llm.words import split_words, rebatch_by_text_size, words_sql
from tablecontext.operators.frames import lookup_join
from tablecontext.scratch import materialize

WINDOW_WORDS = 50

_NO_EDGE = 0


def find_repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Find spans of at least `window` words that also occur in a document with a smaller `doc_id`.

    Each row has `doc_id`, the word range from `start` (0-based) to `end` (exclusive), and the
    earliest occurrence of the same words: `source_id` and `source_start`. A document's spans may
    overlap and together cover exactly its repeated windows. `text_hash` distinguishes rows that
    share a `doc_id`.

    Null and short texts have no spans. Passages repeated only within one `doc_id` are not
    reported. Rows with a null `doc_id` are ignored.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    texts = select_texts(docs).filter("doc_id IS NOT NULL")
    with working_tables(docs.sparkSession) as persist_result:
        candidates = _find_candidates(texts, window)
        return persist_result(
            verify_spans(candidates, _find_unitig_occurrences(candidates, window))
        )


def remove_repeated_spans(
    docs: DataFrame, window: int = WINDOW_WORDS, count_as: str | None = None
) -> DataFrame:
    """Remove the spans found by `find_repeated_spans` from `text`, keeping all rows and columns.

    Each word is removed with its trailing whitespace; all other formatting is preserved. A text
    may become empty, and null stays null. `count_as` names a column to add or overwrite with the
    number of words removed. Extra columns pass through regardless of their names, empty input
    produces no rows, and texts are searched in full regardless of length.
    """
    sorted_spans = F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")
    spans_by_doc = (
        find_repeated_spans(docs, window)
        .groupBy("doc_id", "text_hash")
        .agg(sorted_spans)
    )
    joined_df, match_col = join_as_struct(
        docs, spans_by_doc, {"doc_id": "doc_id", "text_hash": "xxhash64(text)"}
    )
    words_col = unique_column_name(joined_df, "words")
    retained_col = unique_column_name(joined_df, "kept")
    gaps_sql = f"""zip_with(array(0) || {match_col}.spans.end, {match_col}.spans.start || array(size({words_col})),
                        (low, high) -> slice({words_col}, low + 1, greatest(high - low, 0)))"""
    spaced_words_sql = (
        rf"IF({match_col} IS NULL, NULL, regexp_extract_all(text, r'\s*\S+\s*', 0))"
    )
    # Wrap these expressions in a generator so that a downstream filter cannot inline them, which
    # would re-split the text for every span.
    for name, expr in (
        (words_col, spaced_words_sql),
        (retained_col, f"flatten({gaps_sql})"),
    ):
        joined_df = joined_df.withColumn(name, F.expr(f"explode_outer(array({expr}))"))
    updated_columns = {
        "text": F.expr(f"coalesce(array_join({retained_col}, ''), text)")
    }
    if count_as:
        updated_columns[count_as] = F.expr(
            f"coalesce(array_size({words_col}) - array_size({retained_col}), 0L)"
        )
    return joined_df.withColumns(updated_columns).drop(
        match_col, words_col, retained_col
    )


def find_unitigs(transitions: DataFrame) -> DataFrame:
    """Find maximal non-branching paths of repeated edges, as first `edge` and length in `edges`.

    Each row of `transitions` holds the number of `walks` that traverse `edge` followed by `next`,
    and the earliest occurrence: document `serial` at position `start`.

    The node between two edges is non-branching if every walk through the first continues to the
    second, and no other walk traverses the second. A walk therefore covers a unitig entirely or
    not at all, and the earliest positions of a unitig's edges are consecutive. Those positions
    pair each path's first edge with its last, so a single join handles paths of any length.
    """
    edges = transitions.groupBy("edge").agg(
        F.sum("walks").alias("walks"),
        F.min(F.struct("serial", "start")).alias("source"),
        F.expr(f"IF(min(next) = max(next), min(next), {_NO_EDGE})").alias("next"),
    )
    edges = materialize(edges.filter("walks > 1"))
    incoming = edges.selectExpr(
        f"IF(next = {_NO_EDGE}, edge, next) AS edge",
        f"IF(next = {_NO_EDGE}, 0, walks) AS walks",
        "source AS last",
    )
    outgoing = edges.selectExpr("edge", "walks", "source AS first")
    endpoints = (
        incoming.join(outgoing, ["edge", "walks"], "full")
        .filter("first IS NULL OR last IS NULL")
        .selectExpr(
            "edge", "first IS NULL AS is_last", "coalesce(first, last) AS source"
        )
    )
    window_spec = Window.partitionBy("source.serial").orderBy("source.start", "is_last")
    length = F.lead("source.start").over(window_spec) - F.col("source.start") + 1
    return (
        endpoints.withColumn("edges", length)
        .filter("NOT is_last")
        .select("edge", "edges")
    )


def verify_spans(candidates: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Return the occurrences whose actual text also appears in an earlier document.

    Spans are compared by SHA-256, so a collision in the shorter edge hashes never removes text.
    """
    occurrences = occurrences.groupBy("serial").agg(
        F.collect_list(F.struct("start", "end")).alias("places")
    )
    digest_sql = (
        "unhex(sha2(array_join(slice(words, p.start + 1, p.end - p.start), ' '), 256))"
    )
    spans = materialize(
        candidates.join(occurrences, "serial")
        .selectExpr("doc_id", "xxhash64(text) AS text_hash", "places", "text")
        .selectExpr("*", f"explode(array({words_sql('text')})) AS words")
        .selectExpr(
            "doc_id",
            "text_hash",
            f"inline(transform(places, p -> struct(p.start, p.end, {digest_sql} AS digest)))",
        )
    )
    sources = spans.groupBy("digest").agg(
        F.min(F.struct("doc_id", "start")).alias("source")
    )
    duplicates = lookup_join(spans, sources, "digest").filter("source.doc_id < doc_id")
    source_exprs = ["source.doc_id AS source_id", "source.start AS source_start"]
    return duplicates.selectExpr("doc_id", "text_hash", "start", "end", *source_exprs)


def _find_candidates(texts: DataFrame, window: int) -> DataFrame:
    """Return texts that share a minimizer with another document, with those `runs` of windows."""
    with working_tables(texts.sparkSession) as persist_result:
        schema = "minimizer long, doc_id long, start int, size int"
        runs = materialize(
            texts.mapInArrow(partial(_minimizer_runs, window=window), schema)
        )
        minimizers = runs.groupBy("minimizer").agg(
            F.expr("min(doc_id) < max(doc_id) AS is_shared")
        )
        shared_runs = lookup_join(runs, minimizers.filter("is_shared"), "minimizer")
        sorted_runs = F.sort_array(F.collect_set(F.struct("start", "size"))).alias(
            "runs"
        )
        candidates = texts.join(
            materialize(shared_runs.groupBy("doc_id").agg(sorted_runs)), "doc_id"
        )
        return persist_result(
            candidates.withColumn("serial", F.monotonically_increasing_id())
        )


def _find_unitig_occurrences(candidates: DataFrame, window: int) -> DataFrame:
    """Return the `serial`, `start` and `end` of every unitig occurrence.

    Runs are deduplicated by `shape`, a hash of their edges, before being exploded, so the cost of
    building the graph does not depend on the number of copies of a passage.
    """
    schema = "serial long, start int, path array<long>"
    runs = candidates.mapInArrow(partial(_walk, window=window), schema)
    runs = materialize(runs.withColumn("shape", F.xxhash64("path")))
    earliest = F.min(F.struct("serial", "start", "path")).alias("earliest")
    distinct_runs = materialize(
        runs.groupBy("shape").agg(F.count("*").alias("walks"), earliest)
    )
    transitions = (
        distinct_runs.select("shape", "walks", "earliest.*")
        .selectExpr("*", "posexplode(slice(path, 2, size(path))) AS (step, next)")
        .withColumns({"edge": F.expr("path[step]"), "start": F.expr("start + step")})
    )
    unitig_starts = materialize(
        transitions.join(materialize(find_unitigs(transitions)), "edge")[
            "shape", "step", "edges"
        ]
    )
    return runs.join(unitig_starts, "shape").selectExpr(
        "serial", "start + step AS start", f"start + step + edges + {window - 1} AS end"
    )


def _minimizer_runs(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per run of consecutive windows with the same minimizer (minimum n-gram hash)."""
    ngram_size = (window + 2) // 3
    for batch in rebatch_by_text_size(batches):
        words = split_words(batch["text"])
        minimizers = _sliding_minimum(
            window_hashes(words.hashes(), ngram_size), window - ngram_size + 1
        )
        window_starts = np.flatnonzero(words.remaining() >= window)
        if not len(window_starts):
            continue
        minimizers = minimizers[window_starts]
        row_indices = offsets_to_row_indices(words.offsets)[window_starts]
        is_boundary = (minimizers[1:] != minimizers[:-1]) | (
            row_indices[1:] != row_indices[:-1]
        )
        run_starts = np.flatnonzero(np.concatenate([[True], is_boundary]))
        row_indices = row_indices[run_starts]
        yield pa.record_batch(
            {
                "minimizer": minimizers[run_starts].view(np.int64),
                "doc_id": batch["doc_id"].take(row_indices),
                "start": (
                    window_starts[run_starts] - words.offsets[row_indices]
                ).astype(np.int32),
                "size": np.diff(run_starts, append=len(window_starts)).astype(np.int32),
            }
        )


def _walk(batches: Iterable[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Yield the `path` of each candidate run: its edges followed by the next edge in the text."""
    for batch in rebatch_by_text_size(batches):
        words, runs = split_words(batch["text"]), batch["runs"].flatten()
        row_indices, relative_starts = (
            offsets_to_row_indices(list_offsets(batch["runs"])),
            runs.field("start").to_numpy(),
        )
        starts, limits = (
            words.offsets[row_indices] + relative_starts,
            words.offsets[row_indices + 1] - window + 1,
        )
        # Runs are merged across rows with the same doc_id, so they may overlap or be out of bounds.
        row_indices, starts, ends = (
            values[starts < limits]
            for values in (
                row_indices,
                starts,
                np.minimum(starts + runs.field("size"), limits),
            )
        )
        ends = np.minimum(
            np.maximum.accumulate(ends), np.append(starts, len(words.starts))[1:]
        )
        row_indices, starts, sizes = (
            values[starts < ends] for values in (row_indices, starts, ends - starts)
        )
        edges = window_hashes(words.hashes(), window).view(np.int64)
        paths = edges.take(concat_ranges(starts, sizes + 1), mode="clip")
        offsets = sizes_to_offsets(sizes + 1)
        paths[
            offsets[1:][starts + sizes + window > words.offsets[row_indices + 1]] - 1
        ] = _NO_EDGE
        relative_starts = (starts - words.offsets[row_indices]).astype(np.int32)
        columns = [
            batch["serial"].take(row_indices),
            relative_starts,
            list_array(offsets, paths),
        ]
        yield pa.record_batch(columns, ["serial", "start", "path"])


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of every full sliding window of `width` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
