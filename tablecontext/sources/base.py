"""The interface that every migration source implements."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecontext.functions.parsed_json import normalize_json_column
from tablecontext.functions.sql import identifier
from tablecontext.plans.catalog import Catalog
from tablecontext.plans.table import Table, TablePlan, require_columns


class ViewError(ValueError):
    """Raised when a view cannot be computed. The message gives the reason."""


class Source(Protocol):
    """Provides a catalog and the rows of the tables it lists.

    Attributes:
        is_live: Whether repeated reads of a table may return different rows.
    """

    spark: SparkSession
    is_live: bool

    def catalog(self) -> Catalog:
        """Return the tables, columns and constraints that the source declares."""

    def rows(self, plan: TablePlan) -> DataFrame:
        """Read one table or view. Raises `ViewError` if a view cannot be computed."""

    def damaged(self, plan: TablePlan) -> DataFrame | None:
        """Return `file` and `raw_text` for corrupt records `rows` skips, or None if not applicable."""
        return None


def open_table(source: Source, plan: TablePlan) -> Table:
    """Load a table with exactly its declared columns, in order. Raises if one is missing."""
    df = source.rows(plan)
    if plan.columns is None:
        return Table(plan, df)
    require_columns(df, list(plan.columns), plan.qualified_name)
    if df.columns != list(plan.columns):
        df = df.select(*map(identifier, plan.columns))
    for name, spark_type in df.dtypes:
        if spark_type == "string" and plan.columns[name].lower() in ("json", "jsonb"):
            df = df.withColumn(name, normalize_json_column(F.col(identifier(name))))
    return Table(plan, df, damaged=source.damaged(plan))
