"""Score documents with an n-gram language model smoothed by deleted interpolation.

Following Jelinek and Mercer (1980), a token's probability is a mixture of the uniform
distribution and the maximum-likelihood estimates of each order. The interpolation weights depend
on the token's context counts. They are fitted by expectation-maximisation (EM) on a "deleted"
split of the training documents, which is excluded from the counts during fitting and added back
for scoring.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tablecontext.llm.arrays import row_sums
from tablecontext.llm.ngram_counts import (
    DELETED,
    RETAINED,
    UNSEEN,
    CountedBlock,
    build_counted_block,
    exchange_counts,
    store_blocks,
)
from tablecontext.llm.steps import get_shuffle_partitions, select_texts, working_tables
from tablecontext.llm.words import TEXT_BATCH_BYTES
from tablecontext.operators.frames import union_all

MAX_ORDER = 5
TOKENS_PER_SHARD = 1_500_000

# Context counts are bucketed by powers of four, with one bucket reserved for unseen contexts.
_NUM_BUCKETS = 16
# Tokens in the deleted split are binned by their estimates, quantised to powers of sqrt(2).
_QUANTIZATION_LEVELS = 128
_MAX_EM_ITERATIONS = 200
_EM_TOLERANCE = 1e-5
_SCORES_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, "
    "score double, left_out_score double"
)


class CorpusTotals(NamedTuple):
    """The number of documents, tokens and distinct tokens (types) in a corpus."""

    documents: int
    tokens: int
    types: int


class ScoredCorpus(NamedTuple):
    """Document scores, training corpus totals and interpolation weights.

    `weights[b2, b3, ...]` holds the uniform, unigram, bigram and higher-order weights for those
    context buckets.
    """

    scores: DataFrame
    training: CorpusTotals
    weights: np.ndarray


def score_documents(
    docs_df: DataFrame,
    is_training: Column,
    order: int = 3,
    deleted_fraction: float = 0.125,
    block_bytes: int = TEXT_BATCH_BYTES,
) -> ScoredCorpus:
    """Train an n-gram model on the rows where `is_training` is true, and score all documents.

    Texts are tokenized into words, with A-Z lower-cased, plus an end token; a null or blank text
    has only the end token. For each input row, `scores` has `doc_id`, `held_out`, `n_tokens`,
    `n_known` (tokens seen in training), `score` (the log10 probability) and `base_score` (a
    unigram baseline with add-0.5 smoothing). All out-of-vocabulary words share one extra type.

    `score` is inflated for training documents because their own n-grams are in the counts.
    Filter on `left_out_score` instead, which uses leave-one-out counts.

    Duplicate rows are counted and scored separately. Rows where `is_training` is null are held
    out. With no training rows, every score is 0. Empty input returns no rows, and extra columns
    are ignored. `block_bytes` affects only memory use; a text that exceeds it gets its own block.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 1 to {MAX_ORDER}")
    spark = docs_df.sparkSession
    is_deleted = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < deleted_fraction * (
        1 << 20
    )
    split_col = F.when(
        is_training, F.when(is_deleted, DELETED).otherwise(RETAINED)
    ).otherwise(UNSEEN)
    with working_tables(spark) as keep:
        blocks_df, num_blocks = store_blocks(
            select_texts(docs_df, split_col.alias("part")), block_bytes
        )
        split_sizes = _compute_split_sizes(blocks_df)
        num_shards = max(
            get_shuffle_partitions(spark),
            int(split_sizes[:, 1].sum()) // TOKENS_PER_SHARD,
        )
        count_dfs = [
            exchange_counts(blocks_df, n, num_shards) for n in range(1, order + 1)
        ]
        vocab_size = count_dfs[0].agg(F.sum("types")).first()[0] or 0
        retained_totals = CorpusTotals(*split_sizes[RETAINED].tolist(), vocab_size)
        training_totals = CorpusTotals(
            *(split_sizes[RETAINED] + split_sizes[DELETED]).tolist(), vocab_size
        )
        combined_df = union_all([blocks_df.withColumn("order", F.lit(0)), *count_dfs])
        deleted_df = combined_df.filter(F.col("part") == DELETED).drop("totals")
        weights = _fit_interpolation_weights(
            _group_by_block(deleted_df, num_blocks), retained_totals, order
        )
        grouped = _group_by_block(combined_df.drop("retained"), num_blocks)
        scores_df = grouped.applyInArrow(
            lambda group: _score_block(group, training_totals, weights), _SCORES_SCHEMA
        )
        return ScoredCorpus(keep(scores_df), training_totals, weights)


def fit_mixture_weights(
    estimates: np.ndarray, counts: np.ndarray, initial_weights: np.ndarray
) -> np.ndarray:
    """Fit mixture weights by EM, given one row of component estimates per event.

    `initial_weights` also acts as one pseudo-observation, so positive weights never reach 0.
    """
    weights = initial_weights
    for _ in range(_MAX_EM_ITERATIONS):
        expected_counts = (
            weights * ((counts / (estimates @ weights)) @ estimates) + initial_weights
        )
        weights, previous_weights = expected_counts / expected_counts.sum(), weights
        if np.abs(weights - previous_weights).max() < _EM_TOLERANCE:
            break
    return weights


def _group_by_block(df: DataFrame, num_blocks: int) -> GroupedData:
    """Group rows with one partition per block, avoiding the skew of hash partitioning."""
    return df.repartitionById(max(num_blocks, 1), "block").groupBy("block")


def _compute_split_sizes(blocks_df: DataFrame) -> np.ndarray:
    sizes = np.zeros((3, 2), np.int64)
    aggregations = F.sum(F.size("doc_ids")), F.sum("tokens")
    for split, num_documents, num_tokens in (
        blocks_df.groupBy("part").agg(*aggregations).collect()
    ):
        sizes[split] = num_documents, num_tokens
    return sizes


def _fit_interpolation_weights(
    deleted_blocks: GroupedData, retained_totals: CorpusTotals, order: int
) -> np.ndarray:
    """Fit each bucket's weights to a bounded-size histogram of its deleted-split tokens.

    A bucket with no such tokens falls back to the weights of the next lower-count bucket.
    """
    histogram_df = deleted_blocks.applyInArrow(
        lambda group: _build_token_histogram(group, retained_totals),
        "bucket long, cell long, tokens long",
    )
    histogram_df = histogram_df.groupBy("bucket", "cell").agg(
        F.sum("tokens").alias("tokens")
    )
    weights_df = histogram_df.groupBy("bucket").applyInArrow(
        lambda group: _fit_bucket(group, _uniform_weights(order)),
        "bucket long, weights array<double>",
    )
    weights_by_bucket = dict(weights_df.collect())
    weights = _uniform_weights(order).reshape(*[_NUM_BUCKETS] * (order - 1), order + 1)
    for bucket_id, bucket in enumerate(np.ndindex(weights.shape[:-1])):
        fallback_bucket = tuple(level - (level > 1) for level in bucket)
        weights[bucket] = weights_by_bucket.get(bucket_id, weights[fallback_bucket])
    return weights


def _uniform_weights(order: int) -> np.ndarray:
    """Return each bucket's uniform weights over the estimates whose context was observed."""
    buckets = np.indices([_NUM_BUCKETS] * (order - 1)).reshape(
        order - 1, _NUM_BUCKETS ** (order - 1)
    )
    has_context = np.pad(buckets.T > 0, ((0, 0), (2, 0)), constant_values=True)
    return has_context / has_context.sum(axis=1, keepdims=True)


def _compute_ngram_estimates(
    block: CountedBlock, totals: CorpusTotals
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's context bucket and its maximum-likelihood estimate for every order."""
    buckets = np.zeros(block.offsets[-1], np.int64)
    unigram_probs = block.counts[0] / np.maximum(totals.tokens, 1)
    estimates = [np.where(totals.tokens > 0, unigram_probs, 1 / (totals.types + 1))]
    for lower_order_counts, counts in zip(block.counts, block.counts[1:]):
        context_counts = np.roll(lower_order_counts, 1)
        context_counts[block.offsets[:-1]] = totals.documents
        estimates.append(counts / np.maximum(context_counts, 1))
        buckets = buckets * _NUM_BUCKETS + np.minimum(
            (np.frexp(context_counts)[1] + 1) // 2, _NUM_BUCKETS - 1
        )
    return buckets, estimates


def _build_token_histogram(rows: pa.Table, retained_totals: CorpusTotals) -> pa.Table:
    buckets, estimates = _compute_ngram_estimates(
        build_counted_block(rows, "retained"), retained_totals
    )
    cells = buckets
    for estimate in [np.array(1 / (retained_totals.types + 1)), *estimates]:
        level = np.rint(
            -2 * np.log2(np.maximum(estimate, 2 ** (-(_QUANTIZATION_LEVELS - 1) / 2)))
        )
        cells = cells * _QUANTIZATION_LEVELS + level.astype(np.int64)
    cells, token_counts = np.unique(cells, return_counts=True)
    buckets, cells = np.divmod(cells, _QUANTIZATION_LEVELS ** (len(estimates) + 1))
    return pa.table({"bucket": buckets, "cell": cells, "tokens": token_counts})


def _fit_bucket(histogram: pa.Table, priors: np.ndarray) -> pa.Table:
    histogram, bucket = histogram.sort_by("cell"), histogram["bucket"][0].as_py()
    levels = np.column_stack(
        np.unravel_index(
            histogram["cell"].to_numpy(), [_QUANTIZATION_LEVELS] * priors.shape[1]
        )
    )
    estimates = np.where(levels < _QUANTIZATION_LEVELS - 1, 2 ** (-levels / 2), 0)
    weights = fit_mixture_weights(
        estimates, histogram["tokens"].to_numpy(), priors[bucket]
    )
    return pa.table({"bucket": [bucket], "weights": [weights]})


def _compute_log_probabilities(
    block: CountedBlock, totals: CorpusTotals, weights: np.ndarray
) -> np.ndarray:
    buckets, estimates = _compute_ngram_estimates(block, totals)
    weights_by_order = weights.reshape(-1, weights.shape[-1]).T
    estimates = [1 / (totals.types + 1), *estimates]
    token_probs = sum(
        weight[buckets] * estimate
        for weight, estimate in zip(weights_by_order, estimates)
    )
    return row_sums(np.log10(token_probs), block.offsets)


def _score_block(
    rows: pa.Table, training_totals: CorpusTotals, weights: np.ndarray
) -> pa.Table:
    block = build_counted_block(rows, "totals")
    score = leave_one_out_score = _compute_log_probabilities(
        block, training_totals, weights
    )
    if block.part != UNSEEN:
        doc_lengths = np.diff(block.offsets)
        leave_one_out_tokens = training_totals.tokens - doc_lengths.repeat(doc_lengths)
        leave_one_out_totals = CorpusTotals(
            training_totals.documents - 1, leave_one_out_tokens, training_totals.types
        )
        leave_one_out_score = _compute_log_probabilities(
            block.without_own(), leave_one_out_totals, weights
        )
    baseline_probs = (block.counts[0] + 0.5) / (
        training_totals.tokens + 0.5 * (training_totals.types + 1)
    )
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "held_out": np.full(len(block.doc_ids), block.part == UNSEEN),
            "n_tokens": np.diff(block.offsets),
            "n_known": row_sums(block.counts[0] > 0, block.offsets),
            "base_score": row_sums(np.log10(baseline_probs), block.offsets),
            "score": score,
            "left_out_score": leave_one_out_score,
        }
    )
