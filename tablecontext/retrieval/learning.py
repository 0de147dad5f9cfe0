"""Learning to rank: fit weights for keyword and vector features, using opened records as labels.

The model is a conditional logit, as in ListNet (Cao et al., 2007): the probability that a user
opens a candidate is the softmax of a linear score over the question's candidates. Its prior is
plain rank fusion, so with few or no labels it falls back to the fused ranking.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecontext.functions.sql import number_array
from tablecontext.operators.frames import create_local_df
from tablecontext.retrieval.ranking import (
    RRF_RANK_CONSTANT,
    DEFAULT_TOP_K,
    get_top_hits,
    reciprocal_rank,
)

FEATURES = ("keyword_place", "vector_place", "keyword_strength", "vector_strength")
NUM_FOLDS = 5

_PRIOR_WEIGHTS = (3.0, 3.0, 0.0, 0.0)
_PRIOR_STRENGTH = 2.0
_NEWTON_STEPS = 4
_MAX_STEP_SIZE = 2.0


def with_features(candidates: DataFrame) -> DataFrame:
    """Convert `fuse_rankings` output to `question_id`, `id`, `fold` and `features` in [0, 1]."""
    question_window = Window.partitionBy("question_id")
    keyword_score = F.col("keyword_score")
    vector_score = F.col("vector_score")
    min_vector_score = F.min(vector_score).over(question_window)
    normalized_scores = [
        F.try_divide(keyword_score, F.max(keyword_score).over(question_window)),
        F.try_divide(
            vector_score - min_vector_score,
            F.max(vector_score).over(question_window) - min_vector_score + 1e-6,
        ),
    ]
    features = F.array(
        RRF_RANK_CONSTANT * reciprocal_rank(F.col("keyword_rank")),
        RRF_RANK_CONSTANT * reciprocal_rank(F.col("vector_rank")),
        *[F.round(F.coalesce(score, F.lit(0.0)), 6) for score in normalized_scores],
    )
    fold = F.pmod("question_id", F.lit(NUM_FOLDS)).cast("int")
    return candidates.select(
        "question_id", "id", fold.alias("fold"), features.alias("features")
    )


def train_fold_models(features_df: DataFrame, labels_df: DataFrame) -> np.ndarray:
    """Return one row of weights per fold, each trained on the other folds' `opened_id` labels.

    Each Newton step is one aggregation over all folds; only gradients and Hessians are collected.
    """
    other_folds = F.array_remove(F.lit(list(range(NUM_FOLDS))), F.col("fold"))
    examples = features_df.join(
        labels_df.dropna(subset="opened_id"), "question_id"
    ).select(
        "question_id",
        "features",
        (F.col("id") == F.col("opened_id")).alias("opened"),
        F.explode(other_folds).alias("fold"),
    )
    num_features = len(FEATURES)
    prior = np.array(_PRIOR_WEIGHTS)
    weights = np.tile(prior, (NUM_FOLDS, 1))
    for _ in range(_NEWTON_STEPS):
        for fold, gradient, hessian in _compute_gradient_and_hessian(
            examples, weights
        ).collect():
            regularized_gradient = np.array(gradient) - _PRIOR_STRENGTH * (
                weights[fold] - prior
            )
            regularized_hessian = np.reshape(
                hessian, (num_features, num_features)
            ) + _PRIOR_STRENGTH * np.eye(num_features)
            step = np.linalg.solve(regularized_hessian, regularized_gradient)
            weights[fold] += step / max(1.0, np.abs(step).max() / _MAX_STEP_SIZE)
    # Round for reproducibility: floating-point summation order varies between runs.
    return weights.round(6)


def rank_out_of_fold(
    features_df: DataFrame, weights: np.ndarray, hits: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each question's top candidates, scored by the model that held out its fold."""
    scored = features_df.withColumn("score", F.round(_linear_score(weights), 9))
    return get_top_hits(scored, hits, decimals=9)


def weights_to_dataframe(spark: SparkSession, weights: np.ndarray) -> DataFrame:
    """Convert model weights to a DataFrame of `held_out_fold`, `feature` and `weight`."""
    rows = [
        (fold, FEATURES[i], float(weight))
        for (fold, i), weight in np.ndenumerate(weights)
    ]
    return create_local_df(
        spark, rows, "held_out_fold int, feature string, weight double"
    )


def _linear_score(weights: np.ndarray) -> Column:
    products = [
        f"{number_array(fold_weights, 'double')}[fold] * features[{i}]"
        for i, fold_weights in enumerate(weights.T.tolist())
    ]
    return F.expr(" + ".join(products))


def _compute_gradient_and_hessian(
    examples: DataFrame, weights: np.ndarray
) -> DataFrame:
    """Compute each fold's log-likelihood gradient and negated Hessian, in row-major order."""
    indices = range(len(FEATURES))
    pairs = [(i, j) for i in indices for j in indices]
    moments = [f"max(IF(opened, features[{i}], NULL)) AS chosen_{i}" for i in indices]
    moments += [f"sum(odds * features[{i}]) / sum(odds) AS mean_{i}" for i in indices]
    moments += [
        f"sum(odds * features[{i}] * features[{j}]) / sum(odds) AS mean_{i}_{j}"
        for i, j in pairs
    ]
    gradient = ", ".join(f"sum(chosen_{i} - mean_{i})" for i in indices)
    hessian = ", ".join(f"sum(mean_{i}_{j} - mean_{i} * mean_{j})" for i, j in pairs)
    return (
        examples.withColumn("odds", F.exp(_linear_score(weights)))
        .groupBy("question_id", "fold")
        .agg(*map(F.expr, moments))
        .filter("chosen_0 IS NOT NULL")
        .groupBy("fold")
        .agg(F.expr(f"array({gradient})"), F.expr(f"array({hessian})"))
    )
