"""Shared utilities for small supervised models: bounded labelled sampling and an optimiser."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecontext.llm.steps import select_texts

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, targets: Sequence[str], max_documents: int
) -> DataFrame:
    """Return `text` and the binary `targets` for at most `max_documents` ids, sampled by hash.

    Rows are deduplicated by text. Conflicting labels resolve to 1, and null means unlabelled.
    """
    max_label_exprs = [
        F.max(F.col(target).cast("int")).alias(target) for target in targets
    ]
    valid_labels = labels.filter("doc_id IS NOT NULL").dropna(
        "all", subset=list(targets)
    )
    ordered_labels = (
        valid_labels.groupBy("doc_id")
        .agg(*max_label_exprs)
        .orderBy(F.xxhash64("doc_id"))
    )
    sample = select_texts(docs).join(
        F.broadcast(ordered_labels.limit(max_documents)), "doc_id"
    )
    return sample.groupBy(F.coalesce("text", F.lit("")).alias("text")).agg(
        *max_label_exprs
    )


def minimize(
    objective: Objective, initial_point: np.ndarray, max_iterations: int = 200
) -> np.ndarray:
    """Minimise a strictly convex `objective`, which returns its value and gradient, with L-BFGS."""
    point, (value, gradient), history = (
        initial_point,
        objective(initial_point),
        deque(maxlen=20),
    )
    for _ in range(max_iterations):
        direction = -_compute_lbfgs_step(gradient, history)
        step_size = 1.0
        slope = gradient @ direction
        if -slope <= 1e-9 * max(abs(value), 1):
            break
        while (trial := objective(point + step_size * direction))[
            0
        ] > value + 1e-4 * step_size * slope:
            step_size /= 2
        point_delta = step_size * direction
        grad_delta = trial[1] - gradient
        if point_delta @ grad_delta > 0:
            history.append((point_delta, grad_delta))
        point, (value, gradient) = point + point_delta, trial
    return point


def _compute_lbfgs_step(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    step, alphas = gradient, []
    for point_delta, grad_delta in reversed(history):
        alphas.append(point_delta @ step / (point_delta @ grad_delta))
        step = step - alphas[-1] * grad_delta
    point_delta, grad_delta = history[-1]
    step = step * (point_delta @ grad_delta) / (grad_delta @ grad_delta)
    for (point_delta, grad_delta), alpha in zip(history, reversed(alphas)):
        step = (
            step
            + (alpha - grad_delta @ step / (point_delta @ grad_delta)) * point_delta
        )
    return step
