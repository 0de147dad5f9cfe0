"""Score records against questions in tiles of bounded size.

Exact ranking must compare a question with every record in its group, and a join would produce a
row for each pair. Instead, both sides are hash-partitioned into buckets called strips. Each tile
pairs a record strip with a question strip, scores them as arrays, and returns only the top hits
per question.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tablecontext.operators.frames import (
    broadcast_if_small,
    repartition_by_key,
    union_all,
)
from tablecontext.scratch import materialize

RECORD_COST_PER_STRIP = 500_000
PROBE_COST_PER_STRIP = 10_000

_STRIP_COLUMNS = ("record_strip", "probe_strip")


def build_hit_schema(records: DataFrame, probes: DataFrame) -> StructType:
    """Build a schema with the nullable columns `question_id`, `id` and `score`."""
    score_field = StructField("score", DoubleType())
    return StructType(
        [probes.schema["question_id"], records.schema["id"], score_field]
    ).toNullable()


def score_in_tiles(
    records: DataFrame,
    probes: DataFrame,
    group: str,
    cost: str,
    score: Callable[[pa.Table, pa.Table], Iterable[pa.RecordBatch]],
    meet_on: str | None = None,
    record_cost: str | None = None,
) -> DataFrame:
    """Score every pair of record strip and probe strip within a group exactly once.

    Records are assigned to strips by `id`, and probes by `question_id`.

    Args:
        cost: SQL expression for how much of a strip's capacity a row uses.
        score: Function that yields the top pairs of one tile, matching `build_hit_schema`.
        meet_on: Optional join key present on both sides. If set, a record is replicated only to
            the probe strips that contain its key.
        record_cost: Overrides `cost` for the records.
    """
    record_cost = record_cost or cost
    strip_fractions = [
        records.selectExpr(
            group, f"{record_cost} / {RECORD_COST_PER_STRIP} AS record_strip"
        ),
        probes.selectExpr(group, f"{cost} / {PROBE_COST_PER_STRIP} AS probe_strip"),
    ]
    count_exprs = [
        F.expr(f"greatest(ceil(sum({strip_col})), 1) AS {strip_col}s")
        for strip_col in _STRIP_COLUMNS
    ]
    strip_counts = union_all(strip_fractions).groupBy(group).agg(*count_exprs)
    split_groups = broadcast_if_small(
        strip_counts.where("record_strips > 1 OR probe_strips > 1")
    )

    def assign_strips(df: DataFrame, key: str, strip_col: str) -> DataFrame:
        strip_expr = f"pmod(xxhash64({key}), coalesce({strip_col}s, 1)) AS {strip_col}"
        return df.join(split_groups, group, "left").selectExpr("*", strip_expr)

    def replicate_across_strips(df: DataFrame, strip_col: str) -> DataFrame:
        return df.selectExpr(
            "*", f"explode(sequence(0, coalesce({strip_col}s, 1) - 1)) AS {strip_col}"
        )

    def group_by_tile(df: DataFrame) -> GroupedData:
        tile_rows = df.drop("record_strips", "probe_strips")
        return repartition_by_key(tile_rows, group, *_STRIP_COLUMNS).groupBy(
            group, *_STRIP_COLUMNS
        )

    schema = build_hit_schema(records, probes)
    arrow_schema = to_arrow_schema(schema)

    def score_tile(tile_records: pa.Table, tile_probes: pa.Table) -> pa.Table:
        hit_batches = (
            score(tile_records, tile_probes) if tile_records and tile_probes else []
        )
        return pa.Table.from_batches(hit_batches, arrow_schema)

    records = assign_strips(records, "id", "record_strip")
    probes = assign_strips(probes, "question_id", "probe_strip")
    if meet_on and not split_groups.where("probe_strips > 1").isEmpty():
        probe_keys = materialize(
            probes.select(group, meet_on, "probe_strip").distinct()
        )
        records = records.join(probe_keys, [group, meet_on])
    else:
        records = replicate_across_strips(records, "probe_strip")
    probes = replicate_across_strips(probes, "record_strip")
    return (
        group_by_tile(records)
        .cogroup(group_by_tile(probes))
        .applyInArrow(score_tile, schema)
    )
