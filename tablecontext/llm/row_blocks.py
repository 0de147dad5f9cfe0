"""A tall matrix stored as a table of row blocks, with two products using MLlib's `BlockMatrix`.

`BlockMatrix.multiply` creates one task per cell of a grid over the *result*. For a tall matrix that
grid is a single cell or column, so both products are laid out here to use many tasks of bounded
size. Blocks stay in the JVM throughout.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix, MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tablecontext.functions.sql import number_array
from tablecontext.operators.frames import union_all
from tablecontext.operators.ordering import ORDINAL, NumberedRows
from tablecontext.scratch import materialize

ROWS_PER_BLOCK = 1024
# MLlib collects a product's block indices on the driver, so larger matrices are multiplied in
# panels of at most this many blocks. That also bounds the shuffle files that exist at one time.
BLOCKS_PER_PANEL = 1 << 16

_BYTES_PER_TASK = 16 << 20


class RowBlocks(NamedTuple):
    """A block matrix whose `table` holds each `block`, its `matrix` and row payloads (`carried`)."""

    table: DataFrame
    rows: int
    width: int

    @classmethod
    def centred(cls, numbered: NumberedRows, mean: np.ndarray) -> RowBlocks:
        """Group `vector` and `carried` into blocks by row number, subtracting `mean` from vectors."""
        rows = numbered.rows
        n_blocks = math.ceil(numbered.count / ROWS_PER_BLOCK)
        n_tasks = _task_count(rows, n_blocks, len(mean))
        grouped = (
            rows.withColumn("block", F.expr(f"({ORDINAL} - 1) div {ROWS_PER_BLOCK}"))
            .withColumn("task", F.expr(f"int(block * {n_tasks} div {n_blocks})"))
            .repartitionById(n_tasks, "task")
            .groupBy("task", "block")
            .agg(
                F.expr(
                    f"sort_array(collect_list(struct({ORDINAL}, vector, carried))) AS members"
                )
            )
        )
        centred_sql = f"zip_with(vector, {number_array(mean.tolist(), 'double')}, (x, mean) -> x - mean)"
        values_sql = f"flatten(transform(members.vector, vector -> {centred_sql}))"
        # MLlib's SQL representation of a dense matrix. `isTransposed` means row-major order.
        matrix_sql = f"""struct(
            1Y AS type, size(members) AS numRows, {len(mean)} AS numCols,
            CAST(NULL AS array<int>) AS colPtrs, CAST(NULL AS array<int>) AS rowIndices,
            {values_sql} AS values, true AS isTransposed) AS matrix"""
        table = grouped.selectExpr("block", "members.carried AS carried", matrix_sql)
        schema = StructType(
            [*table.schema.fields[:2], StructField("matrix", MatrixUDT())]
        )
        return cls(materialize(table, schema), numbered.count, len(mean))

    def scatter(self) -> np.ndarray:
        """Compute the scatter matrix `A.T @ A`, splitting the long inner dimension across tasks."""
        total = np.zeros((self.width, self.width))
        for first_block, n_blocks in self._panels():
            panel = self._block_matrix(first_block, n_blocks, abreast=1)
            n_splits = _task_count(self.table, n_blocks, self.width)
            # Call the JVM directly because PySpark's `multiply` does not expose `numMidDimSplits`.
            product = BlockMatrix(
                _to_java_matrix(panel.transpose()).multiply(
                    _to_java_matrix(panel), n_splits
                ),
                0,
                0,
            )
            total += product.toLocalMatrix().toArray()
            _drop_shuffle_files(product)
        return total

    def times(self, right: np.ndarray) -> DataFrame:
        """Multiply by the small matrix `right`, returning each row's `carried` and `product`.

        The blocks are arranged in a square grid and multiplied by a block-diagonal matrix of
        copies of `right`. Each block is still multiplied by exactly one copy, but MLlib can now
        partition the result along two dimensions.
        """
        sc = self.table.sparkSession.sparkContext
        right_matrix = DenseMatrix(*right.shape, right.ravel("F"))
        products = []
        for first_block, n_blocks in self._panels():
            grid_width = math.isqrt(n_blocks)
            indices = sc.range(
                grid_width, numSlices=_task_count(self.table, n_blocks, self.width)
            )
            diagonal_blocks = indices.map(lambda i: ((i, i), right_matrix))
            diagonal = BlockMatrix(
                diagonal_blocks,
                *right.shape,
                *(grid_width * size for size in right.shape),
            )
            product = self._block_matrix(first_block, n_blocks, grid_width).multiply(
                diagonal
            )
            product_blocks = callMLlibFunc(
                "getMatrixBlocks", _to_java_matrix(product)
            ).toDF("at", "matrix")
            block_col = F.expr(
                f"{first_block}L + at._1 * {grid_width} + at._2 AS block"
            )
            products.append(
                materialize(
                    product_blocks.select(
                        block_col, F.unwrap_udt("matrix").alias("found")
                    )
                )
            )
            _drop_shuffle_files(product)
        index_sql = (
            "IF(found.isTransposed, at * found.numCols + k, k * found.numRows + at)"
        )
        product = (
            f"transform(sequence(0, found.numCols - 1), k -> found.values[{index_sql}])"
        )
        rows_sql = f"transform(carried, (one, at) -> struct(one AS carried, {product} AS product))"
        joined = self.table.select("block", "carried").join(
            union_all(products), "block"
        )
        return joined.selectExpr(f"inline({rows_sql})")

    def _panels(self) -> Iterator[tuple[int, int]]:
        """Yield the first block index and the block count of each panel."""
        n_blocks = math.ceil(self.rows / ROWS_PER_BLOCK)
        for first_block in range(0, n_blocks, BLOCKS_PER_PANEL):
            yield first_block, min(BLOCKS_PER_PANEL, n_blocks - first_block)

    def _block_matrix(
        self, first_block: int, n_blocks: int, abreast: int
    ) -> BlockMatrix:
        block_index_sql = f"struct((block - {first_block}) div {abreast}, (block - {first_block}) % {abreast})"
        panel = self.table.filter(
            F.col("block").between(first_block, first_block + n_blocks - 1)
        )
        n_rows = min(
            math.ceil(n_blocks / abreast) * ROWS_PER_BLOCK,
            self.rows - first_block * ROWS_PER_BLOCK,
        )
        shape = ROWS_PER_BLOCK, self.width, n_rows, abreast * self.width
        java_matrix = callMLlibFunc(
            "createBlockMatrix", panel.selectExpr(block_index_sql, "matrix"), *shape
        )
        return BlockMatrix(java_matrix, *shape)


def _task_count(rows: DataFrame, n_blocks: int, width: int) -> int:
    min_tasks = math.ceil(n_blocks * ROWS_PER_BLOCK * width * 8 / _BYTES_PER_TASK)
    return min(
        n_blocks, max(min_tasks, rows.sparkSession.sparkContext.defaultParallelism)
    )


def _to_java_matrix(matrix: BlockMatrix):
    return matrix._java_matrix_wrapper._java_model


def _drop_shuffle_files(product: BlockMatrix) -> None:
    _to_java_matrix(product).blocks().cleanShuffleDependencies(False)
