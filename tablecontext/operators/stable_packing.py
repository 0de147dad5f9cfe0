"""Pack documents using key-based boundaries that stay stable when distant rows change.

A row's rank is the hash of its primary key. A sequence of lines that exceeds the byte budget is
split before its lowest-ranked row, recursively, until every chunk fits. Whether a row starts a
document therefore depends only on the rows within one byte budget on either side of it, so an
edit cannot move a boundary beyond that distance. Documents are half full on average.

The lowest-ranked rows, about one in `batch_size`, are anchors that always start a document.
Anchors divide a table into batches that tasks can pack independently.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablecontext.functions.sql import identifier, number_array
from tablecontext.operators.ordering import ORDINAL, NumberedRows, number_rows
from tablecontext.operators.packing import line_bytes, rows_per_run
from tablecontext.operators.render import render
from tablecontext.options import Options
from tablecontext.plans.table import Table

# Iterative form of the recursive split. The current chunk spans from the last of `cuts` to the
# first of `ends`. If it fits, its end moves to `cuts`; otherwise its split point is pushed onto `ends`.
_START = "element_at(s.cuts, -1)"
_END = "s.ends[0]"
_INNER_RANKS_SQL = f"slice(ranks, {_START} + 2, {_END} - {_START} - 1)"
_SPLIT_POINTS_SQL = f"""aggregate(
    sequence(1, 2 * size(ranks)),
    named_struct('cuts', array(0), 'ends', array(size(ranks))),
    (s, step) -> CASE
        WHEN size(s.ends) = 0 THEN s
        WHEN {_END} - {_START} = 1 OR upto[{_END} - 1] - before[{_START}] <= {{budget}}
            THEN struct(s.cuts || array({_END}) AS cuts, slice(s.ends, 2, size(s.ends)) AS ends)
        ELSE struct(s.cuts AS cuts, array_prepend(
            s.ends, {_START} + int(array_position({_INNER_RANKS_SQL}, array_min({_INNER_RANKS_SQL})))
        ) AS ends)
        END,
    done -> done.cuts)"""
_SLICES_SQL = """transform(
    slice(cuts, 2, size(cuts)), (cut, at) -> slice(batch, cuts[at] + 1, cut - cuts[at]))"""


def pack_stable_documents(
    table: Table, options: Options, summary_exprs: Sequence[str]
) -> DataFrame:
    """Pack a table with a primary key into one row per document, with `row_count` and a summary.

    `first_key`, `first_rank` and `first_row` are the record key, rank and ordinal of the document's
    first row. As in `pack_documents`, `summary_exprs` are evaluated over `lines`, and only source
    rows are shuffled.
    """
    rank_sql = f"xxhash64({', '.join(map(identifier, table.plan.primary_key))})"
    numbered_rows = number_rows(table.rows, table.order_columns)
    max_anchor_rank = 2**64 // options.batch_size - 2**63 - 1
    partitioned_df = _into_runs(
        numbered_rows, f"{rank_sql} <= {max_anchor_rank}", options
    )
    lines_df = render(
        table.with_rows(partitioned_df, ORDINAL, "_run"), options, {"_rank": rank_sql}
    )

    cumulative_window = (
        Window.partitionBy("_run")
        .orderBy(ORDINAL)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    batched_df = lines_df.select(
        "*",
        F.expr(f"count_if(_rank <= {max_anchor_rank})")
        .over(cumulative_window)
        .alias("_batch"),
        F.expr(f"sum({line_bytes('line')})").over(cumulative_window).alias("_upto"),
    )
    line_struct = f"""struct({ORDINAL}, _rank, _upto, _upto - {line_bytes("line")} AS _before,
                        record_key, line, event_time, length(label) AS label_size)"""
    return (
        batched_df.groupBy("_run", "_batch")
        .agg(F.expr(f"sort_array(collect_list({line_struct})) AS batch"))
        .selectExpr(
            "batch", "batch._rank AS ranks", "batch._upto upto", "batch._before before"
        )
        .selectExpr(
            "batch", f"{_SPLIT_POINTS_SQL.format(budget=options.target_bytes)} AS cuts"
        )
        .selectExpr(f"explode_outer({_SLICES_SQL}) AS lines")
        .selectExpr(
            "lines[0].record_key AS first_key",
            "lines[0]._rank AS first_rank",
            f"lines[0].{ORDINAL} AS first_row",
            "CAST(size(lines) AS bigint) AS row_count",
            *summary_exprs,
        )
    )


def _into_runs(
    numbered_rows: NumberedRows, is_anchor: str, options: Options
) -> DataFrame:
    """Partition rows into runs of whole batches, advancing evenly spaced boundaries to the next anchor."""
    bucket_size = rows_per_run(numbered_rows, options)
    bucket_sql = f"CAST(({ORDINAL} - 1) div {bucket_size} AS int)"
    anchors_df = (
        numbered_rows.rows.filter(is_anchor).groupBy(F.expr(bucket_sql)).min(ORDINAL)
    )
    first_anchors = dict(anchors_df.collect())
    run_starts, previous_runs, current_run = [], [], 0
    for bucket in range(max(1, math.ceil(numbered_rows.count / bucket_size))):
        run_starts.append(first_anchors.get(bucket, numbered_rows.count + 1))
        previous_runs.append(current_run)
        current_run = bucket if bucket in first_anchors else current_run
    starts_sql = number_array(run_starts, "bigint")
    previous_runs_sql = number_array(previous_runs, "int")
    run_sql = f"IF({ORDINAL} >= {starts_sql}[{bucket_sql}], {bucket_sql}, {previous_runs_sql}[{bucket_sql}]) AS _run"
    return numbered_rows.rows.selectExpr("*", run_sql).repartitionById(
        len(run_starts), "_run"
    )
