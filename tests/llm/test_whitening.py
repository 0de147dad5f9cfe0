"""Test block-matrix whitening against a NumPy singular value decomposition."""

import numpy as np
import pytest

from tablecontext.llm import row_blocks
from tablecontext.llm.whitening import apply_whitening, identity_error, whiten
from tablecontext.operators.frames import create_local_df
from tests.support import collect_sorted_rows


def make_embeddings_df(spark, embeddings, ids=None):
    rows = zip(ids or range(len(embeddings)), embeddings, strict=True)
    return create_local_df(spark, rows, "vec_id long, embedding array<double>")


def collect_whitened_matrix(df):
    return np.array(
        [whitened for _, whitened in collect_sorted_rows(df, "vec_id", "whitened")]
    )


def reference_whitening(matrix, count):
    """Return the whitened rows and explained variance ratios for the top `count` components."""
    u, singular_values, vt = np.linalg.svd(
        matrix - matrix.mean(axis=0), full_matrices=False
    )
    signs = np.sign(vt[np.arange(len(vt)), np.abs(vt).argmax(axis=1)])
    return (u * signs * len(matrix) ** 0.5)[:, :count], (
        singular_values**2 / sum(singular_values**2)
    )[:count]


def test_matches_svd_across_blocks_and_panels_with_large_mean(spark, monkeypatch):
    monkeypatch.setattr(row_blocks, "ROWS_PER_BLOCK", 16)
    monkeypatch.setattr(row_blocks, "BLOCKS_PER_PANEL", 11)
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(250, 12)) @ rng.normal(size=(12, 12)) + 1e7
    matrix[:80] = matrix[0]
    result = whiten(make_embeddings_df(spark, matrix.tolist()).repartition(5), 6)
    expected, variance_ratios = reference_whitening(matrix, 6)
    assert collect_whitened_matrix(result.rows) == pytest.approx(expected, abs=1e-7)
    assert (
        result.model.explained == pytest.approx(variance_ratios)
        and result.model.count == 250
    )
    assert identity_error(result) < 1e-9
    doubled_df = result.rows.selectExpr("transform(whitened, x -> 2 * x) AS whitened")
    assert identity_error(result._replace(rows=doubled_df)) == pytest.approx(3)
    transformed_df = apply_whitening(
        make_embeddings_df(spark, [*matrix[-20:].tolist(), [1.0]]), result.model
    )
    assert collect_whitened_matrix(transformed_df) == pytest.approx(
        expected[-20:], abs=1e-7
    )


def test_drops_invalid_vectors_and_zero_variance_components(spark):
    valid_vectors = [[0.0, 0.0, 5.0], [2.0, 4.0, 5.0], [2.0, 4.0, 5.0], [0.0, 0.0, 5.0]]
    invalid_vectors = [
        None,
        [],
        [1.0, None, 2.0],
        [1.0, float("nan"), 2.0],
        [float("-inf")] * 3,
        [1.0, 2.0],
    ]
    df = make_embeddings_df(
        spark, valid_vectors + invalid_vectors, [1, 2, 2, None, *range(10, 16)]
    )
    clashing_columns = ["vector", "carried", "block", "product", "whitened"]
    df = df.selectExpr("*", *(f"'mine' AS {name}" for name in clashing_columns))
    result = whiten(df, keep=["vec_id", *clashing_columns])
    actual = [
        (*row[:-1], np.round(row[-1], 9).tolist())
        for row in collect_sorted_rows(result.rows)
    ]
    assert actual == [
        (i, *["mine"] * 4, [w]) for i, w in [(1, -1), (2, 1), (2, 1), (None, -1)]
    ]


def test_identical_vectors_and_empty_input_produce_no_components(spark):
    identical_result = whiten(make_embeddings_df(spark, [[0.1, 1e9 / 3]] * 7))
    assert (
        collect_whitened_matrix(identical_result.rows).shape == (7, 0)
        and identity_error(identical_result) == 0
    )
    empty_result = whiten(make_embeddings_df(spark, []))
    assert empty_result.rows.isEmpty() and empty_result.model.count == 0
