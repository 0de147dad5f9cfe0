"""PCA whitening of embeddings, so that a few high-variance directions do not dominate distances.

Mean-centred rows are indexed into a distributed `BlockMatrix`. Multiplying its transpose by the
matrix itself gives the scatter matrix, whose eigenvectors are computed locally, and a second
multiplication projects the rows. Only a d x d matrix is collected to the driver, where d is the
embedding dimension.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecontext.functions.numbers import is_finite
from tablecontext.functions.sql import identifier
from tablecontext.llm.row_blocks import RowBlocks
from tablecontext.llm.steps import working_tables
from tablecontext.operators.ordering import NumberedRows, number_sorted


class WhiteningModel(NamedTuple):
    """Whitening fitted to `count` vectors. `trace` is the trace of their population covariance.

    `components` holds one unit eigenvector per column, ordered by descending eigenvalue
    (`variances`). The largest-magnitude entry of each eigenvector is positive.
    """

    count: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    trace: float

    @property
    def matrix(self) -> np.ndarray:
        return self.components / np.sqrt(self.variances)

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.trace


class WhiteningResult(NamedTuple):
    model: WhiteningModel
    rows: DataFrame


def filter_valid_vectors(vectors: DataFrame, dim: int | None = None) -> DataFrame:
    """Return the rows whose `embedding` has length `dim` and only finite entries.

    `dim` defaults to the most common length among finite vectors, or the largest in case of a tie.
    """
    all_finite = f"forall(embedding, x -> x IS NOT NULL AND {is_finite('double(x)')})"
    finite_df = vectors.filter(f"array_size(embedding) > 0 AND {all_finite}")
    if dim is None:
        dim_counts = finite_df.groupBy(F.array_size("embedding").alias("width")).count()
        (dim,) = dim_counts.selectExpr(
            "coalesce(max_by(width, struct(count, width)), 0)"
        ).first()
    return finite_df.filter(F.array_size("embedding") == dim)


def whiten(
    vectors: DataFrame,
    n_components: int | None = None,
    keep: Sequence[str] = ("vec_id",),
) -> WhiteningResult:
    """Fit a whitening model to the valid vectors and return their projections in `whitened`.

    The output has zero mean and identity covariance. Zero-variance directions cannot be scaled,
    so there may be fewer than `n_components` components, and none if all vectors are equal.
    Repeated eigenvalues yield an arbitrary basis of their eigenspace.

    Invalid vectors (null, empty, non-finite or of another length) are dropped, as in
    `filter_valid_vectors`. Duplicate rows are all used in the fit and returned. The `keep` columns
    are passed through, including nulls, and all others are ignored. An empty input returns no rows
    and an empty model.
    """
    with working_tables(vectors.sparkSession) as materialize:
        numbered = _number_vectors(filter_valid_vectors(vectors), keep)
        entries = numbered.rows.selectExpr("posexplode(vector) AS (at, x)")
        mean = np.array(
            [row[1] for row in sorted(entries.groupBy("at").avg("x").collect())], float
        )
        blocks = RowBlocks.centred(numbered, mean) if numbered.count else None
        covariance = blocks.scatter() / numbered.count if blocks else np.zeros((0, 0))
        model = _decompose(covariance, mean, numbered.count, n_components)
        return WhiteningResult(
            model, materialize(_project_vectors(numbered, blocks, model))
        )


def apply_whitening(
    vectors: DataFrame, model: WhiteningModel, keep: Sequence[str] = ("vec_id",)
) -> DataFrame:
    """Transform vectors with an already fitted model, returning rows as `whiten` does."""
    with working_tables(vectors.sparkSession) as materialize:
        numbered = _number_vectors(filter_valid_vectors(vectors, len(model.mean)), keep)
        blocks = RowBlocks.centred(numbered, model.mean) if numbered.count else None
        return materialize(_project_vectors(numbered, blocks, model))


def identity_error(result: WhiteningResult) -> float:
    """Return the maximum absolute difference between the rows' covariance and the identity."""
    n_components = len(result.model.variances)
    if not n_components:
        return 0.0
    error_exprs = [
        f"covar_pop(x, whitened[{j}]) - int(at = {j})" for j in range(n_components)
    ]
    max_error = F.expr(
        f"array_max(transform(array({', '.join(error_exprs)}), e -> abs(e))) AS error"
    )
    entries = result.rows.selectExpr("whitened", "posexplode(whitened) AS (at, x)")
    return max(row.error for row in entries.groupBy("at").agg(max_error).collect())


def _number_vectors(vectors: DataFrame, keep: Sequence[str]) -> NumberedRows:
    passthrough = F.struct(*map(identifier, keep)).alias("carried")
    return number_sorted(
        vectors.select(F.col("embedding").alias("vector"), passthrough)
    )


def _decompose(
    covariance: np.ndarray, mean: np.ndarray, count: int, n_components: int | None
) -> WhiteningModel:
    variances, components = (arr[..., ::-1] for arr in np.linalg.eigh(covariance))
    # Floating-point error in the products and in the mean introduces spurious variance.
    precision = np.finfo(float).eps * max(len(mean), 64)
    tolerance = precision * variances.max(initial=0) + precision**2 * mean @ mean
    selected = np.flatnonzero(variances > tolerance)[:n_components]
    signs = [
        np.sign(column[np.abs(column).argmax()]) for column in components.T[selected]
    ]
    trace = float(np.trace(covariance))
    return WhiteningModel(
        count, mean, components[:, selected] * signs, variances[selected], trace
    )


def _project_vectors(
    numbered: NumberedRows, blocks: RowBlocks | None, model: WhiteningModel
) -> DataFrame:
    if blocks and model.variances.size:
        projected_df = blocks.times(model.matrix)
    else:
        projected_df = numbered.rows.selectExpr(
            "carried", "CAST(array() AS array<double>) AS product"
        )
    output_struct = F.col("carried").withField("whitened", F.col("product"))
    return projected_df.select(output_struct.alias("row")).select("row.*")
