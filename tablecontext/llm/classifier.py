"""Logistic regression document classifiers based on text statistics and discriminative terms.

Models are fitted on a bounded labelled sample and applied as SQL, so scoring is one projection.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecontext.functions.sql import identifier, is_in, literal
from tablecontext.llm.arrays import list_offsets, offsets_to_row_indices
from tablecontext.llm.learning import sample_labelled_documents, minimize
from tablecontext.llm.steps import working_tables
from tablecontext.scratch import materialize

MAX_TRAINING_DOCUMENTS = 10_000

_NUMERIC_FEATURES = {
    "log_terms": "ln(1 + n_terms)",
    "brevity": "1 / sqrt(1 + n_terms)",
    "variety": "ln(1 + size(terms)) / ln(2 + n_terms)",
    "term_length": "least(n_chars / (1 + n_terms), 20)",
    "symbol_share": "regexp_count(text, '[#*$%&|<>]') / n_chars",
    "exclamation_share": "(n_chars - 1 - length(replace(text, '!'))) / n_chars",
    "capital_share": r"regexp_count(text, r'\p{Lu}') / n_chars",
    "digit_share": "regexp_count(text, '[0-9]') / n_chars",
    "distinct_line_share": "size(array_distinct(lines)) / size(lines)",
}
# G-test threshold. About one term in 50,000 reaches it by chance.
_MIN_G_STATISTIC = 18


class Classifier(NamedTuple):
    """Logistic regression coefficients for numeric features (`measures`) and terms (`markers`).

    The log odds are the sum of `intercept`, the weighted numeric features and the weights of the
    marker terms present in the document.
    """

    intercept: float
    measures: dict[str, float]
    markers: dict[str, float]


def fit_classifiers(
    docs: DataFrame,
    labels: DataFrame,
    targets: Sequence[str],
    max_documents: int = MAX_TRAINING_DOCUMENTS,
) -> dict[str, Classifier]:
    """Fit one classifier per 0/1 target column of `labels`, on at most `max_documents` documents.

    Its markers are all terms in the sample that are significantly associated with the label.
    Null labels are skipped, and a classifier with no labels predicts even odds.
    """
    label_cols = [f"label_{i}" for i in range(len(targets))]
    labels = labels.select("doc_id", *map(identifier, targets)).toDF(
        "doc_id", *label_cols
    )
    with working_tables(docs.sparkSession):
        sample = materialize(
            _extract_features(
                sample_labelled_documents(docs, labels, label_cols, max_documents),
                label_cols,
            )
        )
        count_exprs = [
            F.expr(f"struct(count({c}) AS n, count_if({c} > 0) AS k) AS {c}")
            for c in label_cols
        ]
        totals = sample.agg(*count_exprs).first()
        term_counts = sample.select(
            F.explode("terms").alias("term"), *label_cols
        ).groupBy("term")
        term_counts = materialize(term_counts.agg(*count_exprs))
        classifiers = {}
        for target, label_col in zip(targets, label_cols):
            markers = _select_marker_terms(
                term_counts.select("term", f"{label_col}.*"), *totals[label_col]
            )
            train_df = sample.filter(f"{label_col} IS NOT NULL").selectExpr(
                f"{label_col} > 0 AS label",
                "key",
                "measures",
                f"{_filter_marker_terms(markers)} AS markers",
            )
            classifiers[target] = _fit_logistic_regression(
                train_df.toArrow().sort_by("key"), markers
            )
    return classifiers


def predict_log_odds(
    docs: DataFrame,
    classifiers: Mapping[str, Classifier],
    keep_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return `keep_cols` plus a log-odds column named after each classifier.

    Null text is treated as an empty string.
    """
    score_exprs = []
    for name, (intercept, feature_weights, marker_weights) in classifiers.items():
        feature_exprs = [
            f"{feature_weights[feature]!r}D * measures[{i}]"
            for i, feature in enumerate(_NUMERIC_FEATURES)
        ]
        weight_expr = _lookup_term_weight("term", marker_weights)
        marker_expr = f"aggregate({_filter_marker_terms(marker_weights)}, {intercept!r}D, (odds, term) -> odds + {weight_expr})"
        score_exprs.append(
            f"{' + '.join([marker_expr, *feature_exprs])} AS {identifier(name)}"
        )
    nested_df = docs.select(F.struct(*keep_cols).alias("kept"), "text")
    return _extract_features(nested_df, ["kept"]).selectExpr("kept.*", *score_exprs)


def _extract_features(docs: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Compute each text's hash (`key`), distinct lowercase `terms` and numeric `measures`."""
    tokenized = docs.selectExpr(*keep_cols, "coalesce(text, '') AS text").selectExpr(
        "*",
        r"regexp_extract_all(lower(text), r'\p{L}+', 0) AS terms",
        r"split(text, '\n') AS lines",
        "length(text) + 1 AS n_chars",
    )
    with_counts = tokenized.withColumns(
        {"n_terms": F.size("terms"), "terms": F.array_distinct("terms")}
    )
    features_expr = f"array({', '.join(_NUMERIC_FEATURES.values())}) AS measures"
    return with_counts.selectExpr(
        *keep_cols, "xxhash64(text) AS key", "terms", features_expr
    )


def _filter_marker_terms(markers: Sequence[str]) -> str:
    return f"filter(terms, term -> {is_in('term', markers)})"


def _lookup_term_weight(term: str, marker_weights: Mapping[str, float]) -> str:
    """Build a SQL expression that looks up the weight of `term`.

    Spark map lookups are linear scans, so the weights are hashed into buckets of small maps.
    """
    buckets: list[dict[str, float]] = [{} for _ in range(len(marker_weights) + 1)]
    for marker, weight in marker_weights.items():
        buckets[zlib.crc32(marker.encode()) % len(buckets)][marker] = weight
    hash_table = (
        f"from_json({literal(json.dumps(buckets))}, 'array<map<string,double>>')"
    )
    return f"{hash_table}[int(crc32({term}) % {len(buckets)})][{term}]"


def _select_marker_terms(
    term_counts: DataFrame, num_docs: int, num_positives: int
) -> list[str]:
    """Select terms by G-test, where `k` of the `n` documents containing each term are positive."""

    def log_likelihood(k: str, n: str) -> str:
        return " + ".join(
            f"IF({count} > 0, {count} * ln({count} / {n}), 0)"
            for count in (k, f"({n} - {k})")
        )

    split_log_likelihood = f"{log_likelihood('k', 'n')} + {log_likelihood(f'({num_positives} - k)', f'({num_docs} - n)')}"
    g_statistic = F.expr(
        f"2 * ({split_log_likelihood} - ({log_likelihood(str(num_positives), str(num_docs))}))"
    )
    significant_terms = term_counts.filter(g_statistic >= _MIN_G_STATISTIC).orderBy(
        g_statistic.desc(), "term"
    )
    return [row.term for row in significant_terms.collect()]


def _fit_logistic_regression(rows: pa.Table, markers: list[str]) -> Classifier:
    """Fit L2-regularized logistic regression, standardizing numeric features during training."""
    if not len(rows):
        return Classifier(0.0, dict.fromkeys(_NUMERIC_FEATURES, 0.0), {})
    labels = rows["label"].to_numpy()
    doc_markers = rows["markers"].combine_chunks()
    features = (
        rows["measures"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    )
    mean = features.mean(axis=0)
    std = np.maximum(features.std(axis=0), 0.01)
    dense = np.column_stack([np.ones(len(rows)), (features - mean) / std])
    # The marker features form a sparse binary matrix in coordinate (COO) format.
    row_indices = offsets_to_row_indices(list_offsets(doc_markers))
    col_indices = pc.index_in(
        doc_markers.flatten(), pa.array(markers, pa.string())
    ).to_numpy()
    l2_penalty = np.repeat([0.1, 1.0, 0.1], [1, len(_NUMERIC_FEATURES), len(markers)])

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        dense_weights, sparse_weights = np.split(weights, [dense.shape[1]])
        logits = dense @ dense_weights + np.bincount(
            row_indices, sparse_weights[col_indices], len(rows)
        )
        softplus = np.logaddexp(0, logits)
        loss = softplus.sum() - logits @ labels + l2_penalty @ weights**2 / 2
        residuals = np.exp(logits - softplus) - labels
        gradients = [
            residuals @ dense,
            np.bincount(col_indices, residuals[row_indices], len(markers)),
        ]
        return loss, np.concatenate(gradients) + l2_penalty * weights

    weights = minimize(objective, np.zeros(len(l2_penalty)))
    (intercept,), scaled_weights, marker_weights = np.split(
        weights, [1, 1 + len(_NUMERIC_FEATURES)]
    )
    return Classifier(
        float(intercept - scaled_weights @ (mean / std)),
        dict(zip(_NUMERIC_FEATURES, (scaled_weights / std).tolist())),
        dict(zip(markers, marker_weights.tolist())),
    )
