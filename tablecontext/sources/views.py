"""Compute a view that was not exported by running its PostgreSQL definition on Spark.

The SQL comes from a catalog rather than the caller, so it must be a single query over the exported
tables that uses only constructs listed in `dialect`. Timestamps are UTC and strings compare by
code point. A computed numeric column has the same scale in every row.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from contextlib import suppress

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecontext.functions.numbers import SERIALIZED_NUMBER_SCHEMA
from tablecontext.functions.sql import identifier
from tablecontext.scratch import materialize
from tablecontext.sources.base import ViewError
from tablecontext.sources.translation import Edit, PlanNode, ParsedQuery

# Each view is analysed in an isolated session so that the caller's config cannot affect it.
_SESSION_SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.decimalOperations.allowPrecisionLoss": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variable.substitute": "false",
}
# SQLSTATE classes that indicate a query or data error rather than a cluster or storage failure.
_VIEW_ERROR_SQLSTATE_CLASSES = ("0A", "21", "22", "42", "P0")
_ORIGINAL_COLUMN_SUFFIX = " as written"
_SELECT_WRAPPER_NODES = (
    "UnresolvedWith",
    "GlobalLimit",
    "LocalLimit",
    "Offset",
    "Sort",
)


def run_view(
    spark: SparkSession,
    view_sql: str | None,
    schema: str,
    load_table: Callable[[str], DataFrame],
) -> DataFrame:
    """Return the rows of a view in `schema`, reading its input relations with `load_table`."""
    session = spark.newSession()
    for name, value in _SESSION_SETTINGS.items():
        session.conf.set(name, value)
    try:
        query = ParsedQuery(session, _strip_schema_prefix(view_sql or "", schema))
        inputs = {
            name: _cast_numerics_to_decimal(df)
            for name, df in _resolve_inputs(query, schema, load_table).items()
        }
        if passthrough_edit := _build_passthrough_edit(query, inputs):
            # Analysis fails if a name resolves to a subquery column; retry without the edit.
            with suppress(AnalysisException):
                return _transfer_to_session(
                    spark, _run(query, inputs, passthrough_edit)
                )
        return _transfer_to_session(spark, _run(query, inputs, None))
    except AnalysisException as error:
        raise to_view_error(error) from error


def materialize_view(view_df: DataFrame) -> DataFrame:
    """Materialize a view, raising `ViewError` if its SQL fails on the data."""
    try:
        return materialize(view_df)
    except (PySparkException, Py4JJavaError) as error:
        for line in str(error).splitlines():
            if any(
                f"SQLSTATE: {state}" in line for state in _VIEW_ERROR_SQLSTATE_CLASSES
            ):
                raise ViewError(line[max(line.find("["), 0) :]) from error
        raise


def to_view_error(error: AnalysisException) -> ViewError:
    return ViewError(str(error).strip().partition("\n")[0])


def _strip_schema_prefix(sql: str, schema: str) -> str:
    quoted = re.escape('"' + schema.replace('"', '""') + '"')
    prefix = rf"(?:{quoted}|(?<![\w.]){re.escape(schema)})\."
    return re.sub(rf"""{prefix}|('[^']*'|"[^"]*")""", lambda match: match[1] or "", sql)


def _resolve_inputs(
    query: ParsedQuery, schema: str, load_table: Callable[[str], DataFrame]
) -> dict[str, DataFrame]:
    nodes, inputs = list(query.root.walk()), {}
    cte_names = {
        name for node in nodes if node.name == "UnresolvedWith" for name in node.detail
    }
    for *qualifiers, name in (
        node.detail for node in nodes if node.name == "UnresolvedRelation"
    ):
        if qualifiers:
            raise ViewError(f"{'.'.join(qualifiers)}.{name} is not in the export")
        try:
            inputs[name] = inputs.get(name) or load_table(name)
        except FileNotFoundError as error:
            if name not in cte_names or query.spark.catalog.tableExists(
                identifier(name)
            ):
                raise ViewError(f"{schema}.{name} is not in the export") from error
    return inputs


def _cast_numerics_to_decimal(df: DataFrame) -> DataFrame:
    """Cast serialized numbers to decimals at each column's maximum scale, keeping the originals."""
    for field in df.schema:
        if field.dataType.simpleString() == SERIALIZED_NUMBER_SCHEMA:
            column = identifier(field.name)
            scale_expr = f"length(split_part({column}._written, '.', 2))"
            (scale,) = df.selectExpr(f"max({scale_expr})").first()
            decimal_col = F.expr(
                f"CAST({column}._written AS decimal(38, {scale or 0}))"
            )
            df = df.withColumns(
                {
                    field.name + _ORIGINAL_COLUMN_SUFFIX: F.col(column),
                    field.name: decimal_col,
                }
            )
    return df


def _build_passthrough_edit(
    query: ParsedQuery, inputs: dict[str, DataFrame]
) -> Edit | None:
    """Build an edit that also selects the originals of serialized numbers projected unchanged."""
    original_cols = {
        name for df in inputs.values() for name in _original_column_names(df)
    }
    select = query.root
    while select.name in _SELECT_WRAPPER_NODES:
        select = select.children[0 if select.name == "UnresolvedWith" else -1]
    select_items = _listed(select)
    subquery_items = [
        child
        for node in query.root.walk()
        if node is not select
        for child in _listed(node)
    ]
    if (
        not original_cols
        or not select_items
        or any(item.name == "UnresolvedStar" for item in subquery_items)
    ):
        return None
    extra_sql = ""
    for item in select_items:
        column = item.children[0] if item.name == "Alias" else item
        if (
            column.name == "UnresolvedAttribute"
            and column.detail[-1] + _ORIGINAL_COLUMN_SUFFIX in original_cols
        ):
            parts = map(
                identifier,
                [*column.detail[:-1], column.detail[-1] + _ORIGINAL_COLUMN_SUFFIX],
            )
            extra_sql += f", {'.'.join(parts)} AS {identifier(item.detail[-1] + _ORIGINAL_COLUMN_SUFFIX)}"
    return select_items[-1].stop, select_items[-1].stop, extra_sql


def _listed(node: PlanNode) -> list[PlanNode]:
    return node.children[:-1] if node.name == "Project" else []


def _original_column_names(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name.endswith(_ORIGINAL_COLUMN_SUFFIX)]


def _run(
    query: ParsedQuery, inputs: dict[str, DataFrame], passthrough_edit: Edit | None
) -> DataFrame:
    for name, df in inputs.items():
        df = df if passthrough_edit else df.drop(*_original_column_names(df))
        _transfer_to_session(query.spark, df).createOrReplaceTempView(identifier(name))
    df = query.run(passthrough_edit) if passthrough_edit else query.run()
    restored_cols = {
        n.removesuffix(_ORIGINAL_COLUMN_SUFFIX): F.col(identifier(n))
        for n in _original_column_names(df)
    }
    return df.withColumns(restored_cols).drop(*_original_column_names(df))


def _transfer_to_session(session: SparkSession, df: DataFrame) -> DataFrame:
    """Return `df` in another session, preserving the semantics it was originally analysed with."""
    name = f"handed_over_{uuid.uuid4().hex}"
    df.createGlobalTempView(name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{name}"
        )
    finally:
        session.catalog.dropGlobalTempView(name)
