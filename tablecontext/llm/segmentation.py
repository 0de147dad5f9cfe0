"""SentencePiece encoding with distinct, randomly sampled segmentations, and decoding.

Training on several segmentations of a text (subword regularisation) is more effective than
repeating the same token ids.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import cycle, islice
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecontext.llm.arrays import list_array, sizes_to_offsets, concat_ranges
from tablecontext.llm.gumbel_search import Rollout, sample_distinct_paths
from tablecontext.llm.hashing import combine_hashes
from tablecontext.llm.pieces import Lattice, Vocabulary
from tablecontext.llm.steps import select_texts
from tablecontext.llm.words import rebatch_by_text_size

SAMPLES = 3

# Per-batch budget, measured as text bytes multiplied by the number of samples.
_SAMPLE_BATCH_BYTES = 6 << 20
_SCHEMA = (
    "doc_id long, sample int, ids array<int>, log_prob double, log_inclusion double, "
    "round_trip boolean"
)


def sample_segmentations(
    docs: DataFrame,
    vocabulary: Vocabulary,
    samples: int | Column = SAMPLES,
    seed: int = 0,
    fill: bool = False,
) -> DataFrame:
    """Sample up to `samples` distinct segmentations of each full text, without replacement.

    Output columns are `doc_id`, `sample` (1-based), the token `ids`, their `log_prob` over all
    segmentations, `log_inclusion` (log inclusion probability), and `round_trip` (whether the ids
    decode to the original text).

    Sampling depends only on `seed`, `doc_id` and the text, so retries and duplicate rows produce
    the same results. A null `doc_id` is treated like any other id. If a text has fewer than
    `samples` segmentations, all are returned, and `fill` cycles through them to reach `samples`.
    A null or empty text has one segmentation with no ids. Rows where `samples` is null or 0
    produce no output, and neither does an empty input. Extra columns are ignored. Time and memory
    are linear in the text length, even for a single long word.
    """
    samples_col = F.greatest(F.lit(samples).cast("int"), F.lit(0)).alias("samples")
    seed_col = F.xxhash64(F.lit(seed).cast("long"), F.col("doc_id").cast("long")).alias(
        "seed"
    )
    encode = partial(_encode_batches, vocabulary=vocabulary, fill=fill)
    return select_texts(docs, samples_col, seed_col).mapInArrow(encode, _SCHEMA)


def decode_segmentations(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace `ids` with a decoded `text` column, overwriting any existing `text` column.

    Null decodes to null, control ids to an empty string, and invalid UTF-8 bytes to U+FFFD.
    """
    passthrough_schema = df.drop("ids", "text").schema

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "text", vocabulary.decode(batch["ids"])
            ).drop_columns("ids")

    decoded = df.drop("text").mapInArrow(
        decode_batches, passthrough_schema[:].add("text", "binary")
    )
    return decoded.withColumn("text", F.make_valid_utf8(F.col("text").cast("string")))


def _encode_batches(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary, fill: bool
) -> Iterator[pa.RecordBatch]:
    trie = vocabulary.trie()
    for batch in batches:
        max_samples = max(pc.max(batch["samples"]).as_py() or 0, SAMPLES)
        for sub_batch in rebatch_by_text_size(
            [batch], _SAMPLE_BATCH_BYTES // max_samples + 1
        ):
            if pc.max(sub_batch["samples"]).as_py():
                yield _segment_batch(sub_batch, vocabulary, trie, fill)


def _segment_batch(
    batch: pa.RecordBatch, vocabulary: Vocabulary, trie: np.ndarray, fill: bool
) -> pa.RecordBatch:
    """Build one lattice for the distinct chunks of all texts, and search it once per text."""
    texts = batch["text"].cast(pa.string()).fill_null("")
    sample_counts = batch["samples"].to_numpy()
    seeds = batch["seed"].to_numpy().view(np.uint64)
    chunks, offsets = vocabulary.chunks(texts)
    chunks = chunks.dictionary_encode()
    lattice = Lattice(chunks.dictionary, vocabulary, trie)
    rounds = []
    for sample_number in range(sample_counts.max()):
        sizes = np.diff(offsets) * (sample_counts > sample_number)
        round_seeds = np.repeat(combine_hashes(seeds, np.array([sample_number])), sizes)
        chunk_seeds = combine_hashes(
            round_seeds, concat_ranges(np.zeros_like(sizes), sizes)
        )
        chunk_ids = chunks.indices.to_numpy()[concat_ranges(offsets[:-1], sizes)]
        rounds.append(
            (*lattice.sample(chunk_ids, chunk_seeds), sizes_to_offsets(sizes))
        )
    row_indices = []
    sample_numbers = []
    ids = []
    scores = []
    for row, seed in enumerate(seeds.tolist()):
        rollouts = (
            Rollout(
                edges, edge_offsets[chunk_offsets[row] : chunk_offsets[row + 1] + 1]
            )
            for edges, edge_offsets, chunk_offsets in rounds[: sample_counts[row]]
        )
        paths = sample_distinct_paths(lattice, rollouts, Random(seed))
        for sample_number, sample in enumerate(
            islice(cycle(paths), sample_counts[row]) if fill else paths, 1
        ):
            row_indices.append(row)
            sample_numbers.append(sample_number)
            ids.append(lattice.pieces[sample.edges])
            scores.append((sample.log_prob, sample.log_inclusion))
    ids = list_array(sizes_to_offsets(list(map(len, ids))), np.concatenate(ids))
    log_probs, log_inclusions = zip(*scores)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(row_indices),
            "sample": pa.array(sample_numbers, pa.int32()),
            "ids": ids,
            "log_prob": pa.array(log_probs),
            "log_inclusion": pa.array(log_inclusions),
            "round_trip": pc.equal(
                vocabulary.decode(ids), texts.take(row_indices).cast(pa.binary())
            ),
        }
    )
