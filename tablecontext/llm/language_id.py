"""Language identification from averaged subword embeddings, with calibrated rejection.

Training runs gradient descent in parallel on shards of a labelled sample and averages their
weights after each epoch (McDonald, Hall and Mann, 2010). Texts are never collected to the driver.
A held-out split of the sample is used to calibrate the scores and rejection thresholds.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecontext.functions.sql import string_array
from tablecontext.llm.arrays import list_array, sizes_to_offsets, concat_ranges
from tablecontext.llm.steps import select_texts, working_tables
from tablecontext.llm.subwords import Network, softmax
from tablecontext.llm.words import rebatch_by_text_size
from tablecontext.operators.frames import broadcast_if_small
from tablecontext.scratch import materialize

UNDETERMINED = "und"

# Subword features use about 50 times as much memory as the source text.
_TEXT_BATCH_BYTES = 2 << 20
_CALIBRATION_SHARE = 5
# Excerpt lengths in words, scored alongside each full text to calibrate confidence on short inputs.
# Nearly all errors occur on the shortest excerpts, so those are oversampled.
_EXCERPT_WORDS = (*[1] * 8, *[2] * 4, 4, 4, 8, 16)
_PREDICTION_SCHEMA = "doc_id long, lang_pred string, score double, accepted boolean"


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training a `LanguageIdentifier`.

    Attributes:
        max_documents: Maximum number of labelled texts to sample. The budget is split evenly
            across languages, and any quota unused by a rare language goes to the others.
        shards: Number of parallel training tasks.
        max_error: Maximum error rate among accepted calibration texts.
        max_unfamiliar: Maximum fraction of calibration texts rejected as an unknown language.
    """

    max_documents: int = 4000
    buckets: int = 1 << 17
    dimensions: int = 12
    epochs: int = 2
    rate: float = 1.0
    shards: int = 8
    max_error: float = 0.005
    max_unfamiliar: float = 0.005
    seed: int = 0


class Calibration(NamedTuple):
    """Parameters for converting logits into probabilities and accept/reject decisions.

    Mean pooling discards text length, so logits are scaled by a factor that approaches `sharpness`
    as the subword count grows and is half that value at `half_size`. A prediction is accepted if
    its probability is at least `min_score` and its unscaled top logit is at least `min_logit`.
    The logit threshold rejects long texts in unknown languages, which would otherwise be assigned
    to a known language with high confidence.
    """

    sharpness: float = 1.0
    half_size: float = 1.0
    min_score: float = 0.9
    min_logit: float = 0.0

    def probabilities(
        self, logits: np.ndarray, subword_counts: np.ndarray
    ) -> np.ndarray:
        return softmax(
            logits
            * (self.sharpness * subword_counts / (subword_counts + self.half_size))[
                :, None
            ]
        )


class LanguageIdentifier(NamedTuple):
    languages: list[str]
    network: Network
    calibration: Calibration


DEFAULT_TRAINING_CONFIG = TrainingConfig()


def fit_language_identifier(
    docs_df: DataFrame, config: TrainingConfig = DEFAULT_TRAINING_CONFIG
) -> LanguageIdentifier:
    """Train a model to predict `lang` from the full `text` of a bounded sample of rows.

    Other columns are ignored. Rows with a null language or no letters are dropped, and duplicates
    count once. The model is independent of row order and partitioning. Empty input returns a
    model with no languages.
    """
    with working_tables(docs_df.sparkSession):
        sample_df = materialize(_sample_balanced_by_language(docs_df, config))
        languages = sorted(
            lang for (lang,) in sample_df.select("lang").distinct().collect()
        )
        label_sql = f"array_position({string_array(languages)}, lang) - 1 AS label"
        labelled_df = sample_df.selectExpr("key", "text", label_sql)
        is_calibration = F.expr(f"pmod(xxhash64(text), {_CALIBRATION_SHARE}) = 0")
        shape = config.dimensions, config.buckets, max(len(languages), 1)
        network = Network.untrained(*shape, config.seed)
        for epoch in range(config.epochs):
            network = _train_averaged_epoch(
                labelled_df.filter(~is_calibration), network, config, epoch
            )
        calibration_data = _compute_calibration_logits(
            labelled_df.filter(is_calibration), network
        )
    return LanguageIdentifier(
        languages, network, _fit_calibration(calibration_data, config)
    )


def identify_languages(docs_df: DataFrame, model: LanguageIdentifier) -> DataFrame:
    """Predict each row's language, returning `doc_id`, `lang_pred`, `score` and `accepted`.

    The full text is the only feature, so time and memory grow with its length. `score` is the
    calibrated probability of `lang_pred`. `accepted` is false if the text is too ambiguous or
    resembles none of the training languages. Ties are broken by language in code point order.

    Texts that are null or have no letters are `UNDETERMINED` with score 0, as are all texts if
    the model has no languages. Null ids and duplicate rows are preserved, extra columns are
    ignored, and empty input returns no rows.
    """
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(
        _model_to_tuples(model)
    )

    def predict_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        languages, weights, calibration_params = broadcast_model.value
        local_model = LanguageIdentifier(
            languages, Network(*weights), Calibration(*calibration_params)
        )
        for batch in rebatch_by_text_size(batches, _TEXT_BATCH_BYTES):
            yield _predict_batch(batch, local_model)

    return select_texts(docs_df).mapInArrow(predict_partition, _PREDICTION_SCHEMA)


def _model_to_tuples(model: LanguageIdentifier) -> tuple:
    """Convert to plain tuples: broadcasts pickle classes by name, and executors may lack this package."""
    return tuple(map(tuple, model))


def _predict_batch(batch: pa.RecordBatch, model: LanguageIdentifier) -> pa.RecordBatch:
    languages, network, calibration = model
    logits, subword_counts = network.logits(network.bags(batch["text"]))
    has_letter = pc.match_substring_regex(batch["text"], r"\p{L}").fill_null(False)
    is_classifiable = has_letter.to_numpy(zero_copy_only=False) & bool(languages)
    scores = (
        calibration.probabilities(logits, subword_counts).max(axis=1) * is_classifiable
    )
    is_confident = (scores >= calibration.min_score) & (
        logits.max(axis=1) >= calibration.min_logit
    )
    predicted_labels = np.where(is_classifiable, logits.argmax(axis=1), len(languages))
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "lang_pred": pa.array([*languages, UNDETERMINED]).take(predicted_labels),
            "score": scores,
            "accepted": is_classifiable & is_confident,
        }
    )


def _sample_balanced_by_language(
    docs_df: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Draw a language-balanced sample by hash key, so that only the sampled texts are shuffled."""
    labelled_df = docs_df.selectExpr("string(lang) AS lang", "string(text) AS text")
    keyed_df = labelled_df.filter(
        r"lang IS NOT NULL AND text RLIKE r'\p{L}'"
    ).selectExpr("*", f"xxhash64({config.seed}, lang, text) AS key")
    keys_df = materialize(keyed_df.select("lang", "key").distinct())
    # A uniform value times the language's row count approximates the text's rank in that language.
    approx_rank = F.expr("(key / pow(2, 64) + 0.5) * count")
    with_counts_df = keys_df.join(
        broadcast_if_small(keys_df.groupBy("lang").count()), "lang"
    )
    sampled_keys_df = (
        with_counts_df.orderBy(approx_rank, "key")
        .limit(config.max_documents)
        .select("key")
    )
    return keyed_df.join(F.broadcast(sampled_keys_df), "key", "left_semi").distinct()


def _train_averaged_epoch(
    sample_df: DataFrame, network: Network, config: TrainingConfig, epoch: int
) -> Network:
    """Train each shard for one epoch from the same initial weights, then average the updates."""
    broadcast_weights = sample_df.sparkSession.sparkContext.broadcast(tuple(network))
    learning_rate = config.rate * (1 - epoch / config.epochs)
    seed = config.seed

    def train_shard(shard: pa.Table) -> pa.Table:
        local_network = Network(*map(np.copy, broadcast_weights.value))
        rng = np.random.default_rng([seed, epoch, shard["shard"][0].as_py()])
        batches = shard.sort_by("key").combine_chunks().to_batches()
        for batch in rebatch_by_text_size(batches, _TEXT_BATCH_BYTES):
            local_network.descend(
                local_network.bags(batch["text"]),
                batch["label"].to_numpy(),
                learning_rate,
                rng,
            )
        delta = np.hstack(local_network) - np.hstack(broadcast_weights.value)
        compressed = pa.compress(delta.tobytes(), "zstd", asbytes=True)
        return pa.table(
            {"shard": shard["shard"][:1], "texts": [len(shard)], "change": [compressed]}
        )

    sharded_df = sample_df.selectExpr("*", f"int(pmod(key, {config.shards})) AS shard")
    shards = sharded_df.repartitionById(config.shards, "shard").groupBy("shard")
    results = sorted(
        shards.applyInArrow(
            train_shard, "shard int, texts long, change binary"
        ).collect()
    )
    broadcast_weights.destroy()
    weights = np.hstack(network)
    total_texts = sum(result.texts for result in results)
    for result in results:
        delta = np.frombuffer(
            pa.decompress(result.change, weights.nbytes, "zstd"), np.float32
        )
        weights += delta.reshape(weights.shape) * (result.texts / total_texts)
    return Network(*map(np.ascontiguousarray, np.hsplit(weights, [config.buckets])))


def _compute_calibration_logits(sample_df: DataFrame, network: Network) -> pa.Table:
    """Return logits for each text and for excerpts spread across it, in deterministic order."""
    broadcast_weights = sample_df.sparkSession.sparkContext.broadcast(tuple(network))

    def compute_logits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_network = Network(*broadcast_weights.value)
        for batch in rebatch_by_text_size(batches, _TEXT_BATCH_BYTES):
            bags = local_network.bags(batch["text"])
            word_counts = np.diff(bags.text_offsets)[:, None]
            lengths = np.hstack([word_counts, np.minimum(word_counts, _EXCERPT_WORDS)])
            relative_starts = (
                (word_counts - lengths)
                * np.arange(lengths.shape[1])
                // len(_EXCERPT_WORDS)
            )
            starts = bags.text_offsets[:-1, None] + relative_starts
            words = bags.words[concat_ranges(starts.ravel(), lengths.ravel())]
            excerpts = bags._replace(
                words=words, text_offsets=sizes_to_offsets(lengths.ravel())
            )
            logits, subword_counts = local_network.logits(excerpts)
            row_indices, excerpt_indices = np.divmod(
                np.arange(lengths.size), lengths.shape[1]
            )
            logits_array = list_array(
                np.arange(len(logits) + 1) * logits.shape[1], logits.ravel()
            )
            excerpt_cols = {
                "excerpt": excerpt_indices,
                "size": subword_counts,
                "logits": logits_array,
            }
            yield pa.record_batch(
                {name: batch[name].take(row_indices) for name in ("key", "label")}
                | excerpt_cols
            )

    schema = "key long, label long, excerpt long, size long, logits array<double>"
    calibration_data = sample_df.mapInArrow(compute_logits, schema).toArrow()
    broadcast_weights.destroy()
    return calibration_data.sort_by([("key", "ascending"), ("excerpt", "ascending")])


def _fit_calibration(data: pa.Table, config: TrainingConfig) -> Calibration:
    """Fit thresholds and the logit scale that minimises Brier score, which tolerates label noise."""
    if not len(data):
        return Calibration()
    labels = data["label"].to_numpy()
    subword_counts = data["size"].to_numpy()
    logits = data["logits"].combine_chunks().flatten().to_numpy().reshape(len(data), -1)
    one_hot_labels = labels[:, None] == np.arange(logits.shape[1])
    param_grid = product(
        np.geomspace(0.25, 128, 37).tolist(), np.geomspace(1, 1024, 6).tolist()
    )
    calibration = min(
        (Calibration(*params) for params in param_grid),
        key=lambda candidate: np.square(
            candidate.probabilities(logits, subword_counts) - one_hot_labels
        ).sum(),
    )
    scores = calibration.probabilities(logits, subword_counts).max(axis=1)
    score_order = np.argsort(-scores, kind="stable")
    # Estimate error rates from calibrated scores, since label noise would use up the error budget.
    error_rates = np.cumsum(1 - scores[score_order]) / np.arange(
        1, len(score_order) + 1
    )
    min_score = scores[score_order][error_rates <= config.max_error].min(initial=1.0)
    full_text_top_logits = logits[data["excerpt"].to_numpy() == 0].max(axis=1)
    min_logit = np.quantile(full_text_top_logits, config.max_unfamiliar, method="lower")
    return calibration._replace(min_score=float(min_score), min_logit=float(min_logit))
