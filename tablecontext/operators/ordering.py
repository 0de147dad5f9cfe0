"""Assign gapless row numbers to tables of any size without shuffling to a single partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecontext.functions.sql import identifier, number_array
from tablecontext.scratch import materialize

ORDINAL = "_ordinal"

_PARTITION_ID_SQL = "spark_partition_id()"


@dataclass(frozen=True)
class NumberedRows:
    """Rows with a 1-based row number in the `ORDINAL` column, plus the row and block counts."""

    rows: DataFrame
    count: int
    blocks: int


def ascending(columns: Sequence[str]) -> list[Column]:
    """Return sort expressions in the canonical direction: ascending with nulls last."""
    return [F.asc_nulls_last(identifier(name)) for name in columns]


def range_sort(
    rows: DataFrame, order: Sequence[Column], min_partitions: int = 1
) -> DataFrame:
    """Sort rows globally by range partitioning them and sorting within each partition.

    `min_partitions` overrides the session's number of shuffle partitions if it is larger.
    """
    if min_partitions > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return rows.repartitionByRange(min_partitions, *order).sortWithinPartitions(
            *order
        )
    return rows.repartitionByRange(*order).sortWithinPartitions(*order)


def number_rows(rows: DataFrame, order: Sequence[str]) -> NumberedRows:
    """Number rows by the `order` columns, which should uniquely identify each row."""
    return number_sorted(range_sort(rows, ascending(order)))


def number_sorted(
    rows: DataFrame,
    block: str = _PARTITION_ID_SQL,
    layout: Mapping[str, str] | None = None,
) -> NumberedRows:
    """Number rows that are already sorted into consecutive blocks indexed from 0.

    By default each partition is a block. Rows are materialized once with their position in the
    block, and the block sizes are collected to compute per-block offsets. Materializing is needed
    for correctness: range bounds are sampled, so recomputation could move the block boundaries.
    `layout` holds the write options passed to `materialize`.
    """
    staged = _stage_blocks(rows, block, layout)
    extents = _compute_block_extents(staged).collect()
    offsets = [0] * (1 + max((extent["_block"] for extent in extents), default=0))
    row_count = 0
    for extent in sorted(extents):
        if extent["_last"] - extent["_first"] + 1 != extent["_size"]:
            raise RuntimeError(
                f"block {extent['_block']} does not lie in one partition"
            )
        offsets[extent["_block"]] = row_count + 1 - extent["_first"]
        row_count += extent["_size"]
    ordinal_sql = f"_position + {number_array(offsets, 'bigint')}[_block] AS {ORDINAL}"
    numbered = staged.selectExpr("* EXCEPT (_block, _position)", ordinal_sql)
    return NumberedRows(numbered, row_count, len(extents))


def number_within_groups(
    rows: DataFrame, group: Sequence[str], order: Sequence[str], output_column: str
) -> DataFrame:
    """Add a 1-based row number within each group. Group keys must not be null.

    Equivalent to `row_number` over a window, but a large group is spread over many tasks. Only
    its per-partition counts are shuffled to a single task.
    """
    staged = _stage_blocks(range_sort(rows, ascending([*group, *order])))
    running_total = F.sum("_size").over(Window.partitionBy(*group).orderBy("_block"))
    offset = running_total - F.col("_size") + 1 - F.col("_first")
    offsets = _compute_block_extents(staged, group).select(
        *group, "_block", offset.alias("_shift")
    )
    row_number = F.col("_position") + F.col("_shift")
    return staged.join(offsets, [*group, "_block"]).select(
        *rows.columns, row_number.alias(output_column)
    )


def _stage_blocks(
    rows: DataFrame,
    block: str = _PARTITION_ID_SQL,
    layout: Mapping[str, str] | None = None,
) -> DataFrame:
    position_sql = "monotonically_increasing_id() AS _position"
    return materialize(
        rows.selectExpr("*", f"{block} AS _block", position_sql), layout=layout
    )


def _compute_block_extents(staged: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    agg_exprs = [
        "min(_position) AS _first",
        "max(_position) AS _last",
        "count(*) AS _size",
    ]
    return staged.groupBy("_block", *group).agg(*map(F.expr, agg_exprs))
