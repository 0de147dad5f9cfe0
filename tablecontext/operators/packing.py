"""Greedy packing of a table's lines into documents of bounded size.

Greedy packing is sequential, but it restarts with every batch of rows, so batches are
independent. The job sorts and numbers the rows. A large table is then rendered and packed within
its sorted partitions, while a small one is repartitioned into runs of complete batches to use
all cores.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecontext.functions.sql import identifier
from tablecontext.operators.frames import create_local_df
from tablecontext.operators.gathering import collect_batches
from tablecontext.operators.ordering import (
    ORDINAL,
    NumberedRows,
    ascending,
    number_rows,
    number_sorted,
    range_sort,
)
from tablecontext.operators.printing import record_key_sql
from tablecontext.operators.render import render
from tablecontext.options import DEFAULT_OPTIONS, Options
from tablecontext.plans.table import Table
from tablecontext.scratch import SORTED_ROW_WRITE_OPTIONS, materialize

# If more rows of a keyless table share a first-column value, their text is added to the range key.
MAX_TIES_PER_TASK = 50_000

# Rendered lines are many times larger than the shuffled source rows. Rendering tasks are therefore
# sized by row count, with limits low enough to aggregate or sort their lines without spilling.
MAX_ROWS_PER_RUN = 120_000
MAX_LINES_PER_SORT = 500_000

# Up to this size a second shuffle is cheaper than starting Python workers and an extra write.
MAX_ROWS_TO_DEAL_OUT = 500_000

_MIN_ROWS_PER_RUN = 2_000
# Small row groups let a single task's output be read in parallel.
_DOCUMENT_WRITE_OPTIONS = {"parquet.block.row.count.limit": "1000"}

# Folds a batch's line sizes into the offsets of its document boundaries.
# `used` starts at the byte budget, so the first line overflows and starts a new document.
_SPLIT_POINTS_SQL = """aggregate(
    transform(batch, member -> octet_length(member.line) + 1L),
    named_struct('seen', 0, 'used', {budget}L, 'cuts', CAST(array() AS array<int>)),
    (so_far, size) -> IF(
        so_far.used + size > {budget},
        struct(so_far.seen + 1 AS seen, size AS used, so_far.cuts || array(so_far.seen) AS cuts),
        struct(so_far.seen + 1 AS seen, so_far.used + size AS used, so_far.cuts AS cuts)),
    done -> done.cuts || array(done.seen))"""
_SLICES_SQL = """transform(
    slice(cuts, 2, size(cuts)),
    (upto, at) -> struct(at AS place_in_batch, cuts[at] AS skipped,
                         slice(batch, cuts[at] + 1, upto - cuts[at]) AS lines))"""


def line_bytes(line: str) -> str:
    """Return the SQL expression for a line's size in UTF-8 bytes, including its newline."""
    return f"(octet_length({line}) + 1)"


def compute_row_positions(
    table: Table, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return each row's `record_key`, its `ordinal` in the canonical order, and its `batch_no`."""
    order = list(dict.fromkeys(table.order_columns))
    keys = table.rows.select(*map(identifier, order))
    if not table.plan.primary_key:
        keys = _add_tiebreaker(keys)
        order = [*order, "_copy"]
    return number_rows(keys, order).rows.selectExpr(
        f"{record_key_sql(keys, table.key_columns, options)} AS record_key",
        f"{ORDINAL} AS ordinal",
        f"{_batch_no_sql(options)} AS batch_no",
    )


def pack_documents(
    table: Table,
    options: Options,
    doc_exprs: Sequence[str],
    keep: Mapping[str, str] | None = None,
) -> DataFrame:
    """Pack a table's lines into documents, returning one row per document.

    The result has `doc_index`, `place_in_batch`, `row_from`, `row_count` and the `doc_exprs`
    columns.

    Args:
        doc_exprs: Aliased SQL expressions over `lines`, the document's array of structs with
            `line`, `event_time`, `label_size` and the columns of `keep`.
    """
    keep = keep or {}
    if table.row_count <= options.batch_size or not table.key_columns:
        return pack_first_batch(table, options, doc_exprs, keep)
    if table.row_count > MAX_ROWS_TO_DEAL_OUT:
        return _pack_within_partitions(
            _load_numbered_lines(table, options, keep), options, doc_exprs
        )
    batches = (
        _partition_lines_into_runs(table, options, keep)
        .groupBy("_run", F.expr(f"{_batch_no_sql(options)} AS _batch"))
        .agg(F.expr(_collect_batch_sql([ORDINAL], keep)))
        .sortWithinPartitions("_batch")
    )
    numbered = number_sorted(
        _split_batches(batches, options, ["_run", *doc_exprs]), block="_run"
    )
    return numbered.rows.selectExpr(
        f"* EXCEPT (_run, {ORDINAL})", f"{ORDINAL} - 1 AS doc_index"
    )


def pack_first_batch(
    table: Table,
    options: Options,
    doc_exprs: Sequence[str],
    keep: Mapping[str, str] | None = None,
) -> DataFrame:
    """Like `pack_documents` for batch 0 only, using a top-k query with no full sort or offsets."""
    keep = keep or {}
    order = {
        f"_order_{i}": identifier(name) for i, name in enumerate(table.order_columns)
    }
    if table.plan.primary_key:
        first_rows = table.rows.orderBy(*ascending(table.order_columns)).limit(
            options.batch_size
        )
        lines = _render_lines(table.with_rows(first_rows), options, {**keep, **order})
    else:
        # A table with no columns has nothing to render, so it produces no lines.
        row_limit = options.batch_size if order else 0
        lines = _render_lines(table, options, {**keep, **order})
        lines = lines.orderBy(*ascending([*order, "line"])).limit(row_limit)
    nulls_last = [expr for name in order for expr in (f"{name} IS NULL", name)]
    batch = lines.selectExpr("0L AS _batch", _collect_batch_sql(nulls_last, keep))
    return _split_batches(
        batch, options, [*doc_exprs, "CAST(place_in_batch AS bigint) AS doc_index"]
    )


def assign_lines(
    table: Table, keep: Mapping[str, str], options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return each row's `keep` columns with its `doc_index`, `line_no` and `line_bytes`."""
    keep_exprs = [f"member.{name} AS {name}" for name in keep]
    fields_sql = ", ".join([*keep_exprs, f"{line_bytes('member.line')} AS line_bytes"])
    doc_expr = f"transform(lines, member -> struct({fields_sql})) AS sized"
    documents = pack_documents(table, options, [doc_expr], keep)
    exploded = documents.selectExpr(
        "doc_index", "posexplode_outer(sized) AS (at, member)"
    )
    return exploded.selectExpr(
        *keep_exprs, "doc_index", "at + 1 AS line_no", "member.line_bytes"
    )


def rows_per_run(numbered: NumberedRows, options: Options) -> int:
    """Return how many consecutive rows each task should pack, as a multiple of the batch size."""
    num_tasks = max(
        numbered.blocks, numbered.rows.sparkSession.sparkContext.defaultParallelism
    )
    rows_per_task = max(numbered.count / num_tasks, _MIN_ROWS_PER_RUN)
    return math.ceil(rows_per_task / options.batch_size) * options.batch_size


def _render_lines(table: Table, options: Options, keep: Mapping[str, str]) -> DataFrame:
    """Render rows as lines, keeping only the label's length since the line contains the label."""
    rendered = render(table, options, keep)
    return rendered.selectExpr(
        "* EXCEPT (record_key, label)", "length(label) AS label_size"
    )


def _batch_no_sql(options: Options) -> str:
    return f"({ORDINAL} - 1) div {options.batch_size}"


def _collect_batch_sql(order: Sequence[str], keep: Mapping[str, str]) -> str:
    fields_sql = ", ".join([*order, "line", "event_time", "label_size", *keep])
    return f"sort_array(collect_list(struct({fields_sql}))) AS batch"


def _split_batches(
    batches: DataFrame, options: Options, doc_exprs: Sequence[str]
) -> DataFrame:
    """Split each batch into documents.

    A line starts a new document if it would push the current one over `target_bytes`. An exact
    fit stays in the current document, and an oversized line gets a document of its own.
    """
    return (
        batches.selectExpr(
            "*", f"{_SPLIT_POINTS_SQL.format(budget=options.target_bytes)} AS cuts"
        )
        .selectExpr("*", f"inline({_SLICES_SQL})")
        .selectExpr(
            "place_in_batch",
            f"_batch * {options.batch_size} + skipped + 1 AS row_from",
            "CAST(size(lines) AS bigint) AS row_count",
            *doc_exprs,
        )
    )


def _load_numbered_lines(
    table: Table, options: Options, keep: Mapping[str, str]
) -> DataFrame:
    """Return the table's numbered lines, read from files that each hold a sorted range of rows."""
    if not table.plan.primary_key:
        return number_sorted(
            _sort_keyless_lines(table, options, keep), layout=SORTED_ROW_WRITE_OPTIONS
        ).rows
    sorted_rows = range_sort(
        table.rows, ascending(table.order_columns), _sort_task_count(table)
    )
    rows = number_sorted(sorted_rows, layout=SORTED_ROW_WRITE_OPTIONS).rows
    return _render_lines(table.with_rows(rows, ORDINAL), options, keep)


def _sort_task_count(table: Table) -> int:
    return math.ceil(table.row_count / MAX_LINES_PER_SORT)


def _pack_within_partitions(
    lines: DataFrame, options: Options, doc_exprs: Sequence[str]
) -> DataFrame:
    """Like `pack_documents`, but shuffle only the few batches that are incomplete within a task.

    Partial batches are staged alongside the documents of the complete ones, then reassembled and
    packed.
    """
    partial_batch_sql = f"IF(size(batch) < {options.batch_size}, batch, NULL) AS _part"
    lines = lines.withColumn("_batch", F.expr(_batch_no_sql(options)))
    batches = collect_batches(lines, options.batch_size)
    documents = _split_batches(
        batches, options, ["_run", "_batch", partial_batch_sql, *doc_exprs]
    )
    with_position = documents.filter("place_in_batch = 0 OR _part IS NULL").selectExpr(
        "*", "_part IS NULL AS _is_packed", "monotonically_increasing_id() AS _position"
    )
    staged = materialize(with_position, layout=_DOCUMENT_WRITE_OPTIONS)
    reassembled = (
        staged.filter("NOT _is_packed")
        .selectExpr("_batch", f"struct(_part[0].{ORDINAL}, _part) AS part")
        .groupBy("_batch")
        .agg(F.expr("flatten(sort_array(collect_list(part))._part) AS batch"))
    )
    position_exprs = ["_batch AS _run", "bigint(place_in_batch) AS _position"]
    repacked = materialize(
        _split_batches(reassembled, options, [*position_exprs, *doc_exprs]),
        layout=_DOCUMENT_WRITE_OPTIONS,
    )
    return _add_doc_index(
        staged.filter("_is_packed").select(repacked.columns).union(repacked)
    )


def _add_doc_index(documents: DataFrame) -> DataFrame:
    """Number documents by `_run`, then by `_position`, which is consecutive within a run."""
    offsets, doc_count = [], 0
    extents = documents.groupBy("_run").agg(F.min("_position"), F.count("*")).collect()
    for run_id, first_position, run_size in sorted(extents):
        offsets.append((run_id, doc_count - first_position))
        doc_count += run_size
    offsets = create_local_df(
        documents.sparkSession, offsets, "_run bigint, _shift bigint"
    )
    return documents.join(F.broadcast(offsets), "_run").selectExpr(
        "* EXCEPT (_run, _position, _shift)", "_position + _shift AS doc_index"
    )


def _partition_lines_into_runs(
    table: Table, options: Options, keep: Mapping[str, str]
) -> DataFrame:
    """Return the table's numbered lines, partitioned into runs of complete batches."""
    if not table.plan.primary_key:
        return _into_runs(
            number_sorted(_sort_keyless_lines(table, options, keep)), options
        )
    rows = _into_runs(number_rows(table.rows, table.order_columns), options)
    return _render_lines(table.with_rows(rows, ORDINAL, "_run"), options, keep)


def _into_runs(numbered: NumberedRows, options: Options) -> DataFrame:
    max_run_size = math.ceil(MAX_ROWS_PER_RUN / options.batch_size) * options.batch_size
    run_size = min(rows_per_run(numbered, options), max_run_size)
    with_run_id = numbered.rows.selectExpr(
        "*", f"CAST(({ORDINAL} - 1) div {run_size} AS int) AS _run"
    )
    return with_run_id.repartitionById(
        max(1, math.ceil(numbered.count / run_size)), "_run"
    )


def _sort_keyless_lines(
    table: Table, options: Options, keep: Mapping[str, str]
) -> DataFrame:
    """Sort lines by the first column and then by their text, giving a total order.

    Usually the first column alone distributes the rows evenly and they are rendered after the
    shuffle. If that column is skewed, the text and a tiebreaker are added to the range key, so
    even identical rows can be split across tasks.
    """
    keep = {**keep, "_lead": identifier(table.key_columns[0])}
    if table.most_rows_per_key <= MAX_TIES_PER_TASK:
        parallelism = table.rows.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(parallelism, _sort_task_count(table))
        partitioned = table.rows.repartitionByRange(
            num_partitions, *ascending(table.key_columns)
        )
        lines = _render_lines(table.with_rows(partitioned), options, keep)
        lines = lines.sortWithinPartitions(*ascending(["_lead", "line"]))
    else:
        with_tiebreaker = _add_tiebreaker(_render_lines(table, options, keep))
        lines = range_sort(
            with_tiebreaker,
            ascending(["_lead", "line", "_copy"]),
            _sort_task_count(table),
        )
    return lines.drop("_lead", "_copy")


def _add_tiebreaker(rows: DataFrame) -> DataFrame:
    """Add a unique `_copy` id to each row, materialized so that task retries cannot change it."""
    return materialize(rows.withColumn("_copy", F.monotonically_increasing_id()))
