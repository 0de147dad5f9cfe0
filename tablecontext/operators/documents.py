"""Build record and episode documents from packed lines, adding headers, ids and metadata."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tablecontext.functions.naming import definition_id, document_id, stable_document_id
from tablecontext.functions.sql import literal
from tablecontext.operators.corpus import (
    DEFINITION_LAYER,
    DOCUMENT_COLUMNS,
    conform_to_layout,
    origin_metadata,
)
from tablecontext.operators.frames import broadcast_if_small
from tablecontext.operators.ordering import ascending, number_within_groups
from tablecontext.operators.packing import pack_documents, pack_first_batch
from tablecontext.operators.stable_packing import pack_stable_documents
from tablecontext.options import DEFAULT_OPTIONS, Options
from tablecontext.plans.table import EPISODE, Table, TablePlan
from tablecontext.scratch import materialize

_CONTENT_EXPRS = (
    r"array_join(lines.line, '\n') AS body",
    "array_min(lines.event_time) AS event_start",
    "array_max(lines.event_time) AS event_end",
    "IF(array_max(lines.event_time) IS NULL, NULL, lines.event_time) AS line_times",
    "lines.label_size AS label_sizes",
)
# Length of the shortest possible line, `t/1 - a: b.`, including its newline.
_MIN_LINE_LENGTH = 12


@dataclass(frozen=True)
class TableOffset:
    """The number of documents and rows of a table that precede the rows being processed."""

    documents: int = 0
    rows: int = 0


START_OFFSET = TableOffset()


def uses_stable_packing(plan: TablePlan, options: Options) -> bool:
    """Return whether document boundaries and ids derive from keys instead of row positions."""
    return options.stable_documents and bool(plan.primary_key)


def table_documents(
    table: Table, options: Options = DEFAULT_OPTIONS, after: TableOffset = START_OFFSET
) -> DataFrame:
    """Convert all rows of a table to documents with the `DOCUMENT_COLUMNS` schema.

    Every row is in exactly one document, and the result does not depend on the order or the
    partitioning of the input.
    """
    if uses_stable_packing(table.plan, options):
        packed = _disambiguate_keys(
            materialize(pack_stable_documents(table, options, _CONTENT_EXPRS))
        )
        return _add_header(packed, table.plan, options)
    packed = pack_documents(table, options, _CONTENT_EXPRS).selectExpr(
        "* EXCEPT (doc_index, row_from)",
        f"doc_index + {after.documents} AS doc_index",
        f"row_from + {after.rows} AS row_from",
    )
    return _add_header(packed, table.plan, options)


def build_first_document(table: Table, options: Options = DEFAULT_OPTIONS) -> DataFrame:
    """Build the table's first document from its leading rows, avoiding a full sort."""
    if uses_stable_packing(table.plan, options):
        # The document ends within `target_bytes`, but choosing the boundary needs another
        # `target_bytes` of lookahead.
        row_limit = 2 * options.target_bytes // _MIN_LINE_LENGTH + 2
        head_table = table.with_rows(
            table.rows.orderBy(*ascending(table.order_columns)).limit(row_limit)
        )
        packed = pack_stable_documents(head_table, options, _CONTENT_EXPRS).filter(
            "first_row = 1"
        )
    else:
        packed = pack_first_batch(table, options, _CONTENT_EXPRS).filter(
            "doc_index = 0"
        )
    return _add_header(packed, table.plan, options)


def explode_document_lines(documents: DataFrame, *keep_columns: str) -> DataFrame:
    """Explode record documents into one row per line.

    Returns `keep_columns`, `line_no`, `row_no`, `event_time`, `label` and `line`. A key may
    contain arbitrary text, so the label is extracted by its stored length.
    """
    # Lines contain no newlines and the text ends with one, so they can be sliced from the end.
    lines_sql = (
        r"slice(split(text, '\n'), -CAST(row_count AS int) - 1, CAST(row_count AS int))"
    )
    line_exprs = [
        "_at + 1 AS line_no",
        "row_from + _at AS row_no",
        "line_times[_at] AS event_time",
    ]
    label_start_sql = "IF(line_times[_at] IS NULL, 1, instr(line, ', ') + 2)"
    line_exprs.append(f"substr(line, {label_start_sql}, label_sizes[_at]) AS label")
    return (
        documents.filter(f"source_layer != '{DEFINITION_LAYER}'")
        .selectExpr("*", f"posexplode({lines_sql}) AS (_at, line)")
        .selectExpr(*keep_columns, *line_exprs, "line")
    )


def remove_lines(documents: DataFrame, line_numbers_column: str) -> DataFrame:
    """Remove the lines listed in `line_numbers_column`, leaving each header unchanged."""

    def filter_lines_sql(array_column: str, offset: str = "0") -> str:
        is_removed = f"array_contains({line_numbers_column}, at + 1 - {offset})"
        return f"filter({array_column}, (value, at) -> NOT {is_removed})"

    header_line_count = "int(size(_parts) - 1 - row_count)"
    updates = {
        "text": rf"array_join({filter_lines_sql('_parts', header_line_count)}, '\n')",
        "row_count": f"row_count - size({line_numbers_column})",
        "event_start": f"array_min({filter_lines_sql('line_times')})",
        "event_end": f"array_max({filter_lines_sql('line_times')})",
        "line_times": filter_lines_sql("line_times"),
        "label_sizes": filter_lines_sql("label_sizes"),
    }
    with_parts = documents.selectExpr("*", r"split(text, '\n') AS _parts")
    return with_parts.selectExpr(
        *(f"{updates.get(name, name)} AS {name}" for name in documents.columns)
    )


def _disambiguate_keys(packed: DataFrame) -> DataFrame:
    """Append the key's hash and a sequence number to each duplicate `first_key`.

    The hash separates distinct keys that render to the same string. The sequence number handles
    tables that violate their primary key.
    """
    duplicate_keys = packed.groupBy("first_key").count().filter("count > 1")
    if duplicate_keys.isEmpty():
        return packed
    first_keys = packed.select("first_key", "first_rank", "first_row")
    first_keys = first_keys.join(
        broadcast_if_small(duplicate_keys), "first_key", "left_semi"
    )
    suffixes = number_within_groups(
        first_keys, ["first_rank"], ["first_row"], "copy"
    ).selectExpr("first_row", "format_string('::%016x-%d', first_rank, copy) AS suffix")
    return packed.join(broadcast_if_small(suffixes), "first_row", "left").selectExpr(
        "* EXCEPT (first_key, suffix)", "first_key || coalesce(suffix, '') AS first_key"
    )


def _add_header(packed: DataFrame, plan: TablePlan, options: Options) -> DataFrame:
    is_episode = plan.layer == EPISODE
    introduction = literal(
        f"{'Time-ordered events' if is_episode else 'Records'} from {plan.qualified_name}, "
        f"a {options.source_system} {plan.kind}. "
        f"Each line is one row identified by {' and '.join(plan.primary_key) or 'position'}."
    )
    table_name = literal(plan.qualified_name)
    doc_type = literal("episodes" if is_episode else "rows")
    if uses_stable_packing(plan, options):
        id_exprs = {"id": stable_document_id(table_name, doc_type, "first_key")}
        span = f"{doc_type}, ' from key ', first_key"
        title = f"{span}, coalesce(', ' || event_start || ' to ' || event_end, '')"
    else:
        id_exprs = {
            "id": document_id(table_name, doc_type, "doc_index"),
            "row_to": "row_from + row_count - 1",
        }
        title = span = f"{doc_type}, ' ', row_from, '-', {id_exprs['row_to']}"
    definition_ids = [
        definition_id(name) for name in (table_name, *map(literal, plan.related_tables))
    ]
    return conform_to_layout(
        packed,
        DOCUMENT_COLUMNS,
        filename=f"concat({table_name}, ' (', {span}, ').md')",
        collection=literal(options.collection),
        text=rf"concat('# ', {table_name}, ' - ', {title}, '\n\n', {introduction}, '\n\n', body, '\n')",
        relations=f"array({', '.join(definition_ids)})",
        **id_exprs,
        **origin_metadata(plan, "episode" if is_episode else "rows", options),
        **{column: column for column in packed.columns},
    )
