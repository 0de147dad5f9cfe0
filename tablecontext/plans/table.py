"""Table plans: the per-table metadata needed for rendering and packing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from tablecontext.functions.sql import identifier

KNOWLEDGE = "knowledge"
EPISODE = "episode"
MEMORY = "memory"
LAYERS = (KNOWLEDGE, EPISODE, MEMORY)

_ROWS_PER_SAMPLED_KEY = 200


@dataclass(frozen=True)
class ForeignKey:
    """Columns that reference a row in `target`, an unqualified table name.

    If `target_columns` is empty, the key references the target's primary key.
    """

    columns: Sequence[str]
    target: str
    target_columns: Sequence[str] = ()


@dataclass(frozen=True)
class TablePlan:
    """A table's keys, layer and relationships to other tables.

    Attributes:
        foreign_keys: Listed in the order in which a row's links are rendered.
        time_column: The event time column used to order the rows of an episode table.
        kind: `table` or `view`.
        related_tables: Qualified names of the tables that this table's documents link to.
        columns: Column names and types in catalog order, if a catalog is available.
    """

    name: str
    primary_key: Sequence[str] = ()
    foreign_keys: Sequence[ForeignKey] = ()
    layer: str = KNOWLEDGE
    time_column: str | None = None
    schema: str = "public"
    kind: str = "table"
    related_tables: Sequence[str] = ()
    columns: Mapping[str, str] | None = None

    def __post_init__(self) -> None:
        if self.layer not in LAYERS:
            raise ValueError(f"layer must be one of {LAYERS}, got {self.layer!r}")
        if self.layer != KNOWLEDGE and not self.primary_key:
            raise ValueError(
                f"{self.qualified_name} needs a primary key for layer {self.layer}"
            )
        if self.time_column is not None and self.layer != EPISODE:
            raise ValueError(
                f"{self.qualified_name} has a time column but holds no episodes"
            )

    @property
    def qualified_name(self) -> str:
        return f"{self.schema}.{self.name}"

    @property
    def entity(self) -> str:
        """The entity name for a single row: the table name without a trailing `s`."""
        return self.name.removesuffix("s")


@dataclass(frozen=True)
class Table:
    """A table plan and its data. Columns are rendered in DataFrame column order.

    Attributes:
        carried: Passthrough columns of `rows`, kept alongside each line but not rendered.
        damaged: The `file` and `raw_text` of corrupt source records that could not be parsed.
    """

    plan: TablePlan
    rows: DataFrame
    carried: Sequence[str] = ()
    damaged: DataFrame | None = None

    def __post_init__(self) -> None:
        plan = self.plan
        required_columns = [
            *plan.primary_key,
            *(name for key in plan.foreign_keys for name in key.columns),
        ]
        if plan.time_column is not None:
            required_columns.append(plan.time_column)
        require_columns(self.rows, required_columns, plan.qualified_name)

    def with_rows(self, df: DataFrame, *passthrough_columns: str) -> Table:
        """Return a copy with `df` as its rows and any additional passthrough columns."""
        return Table(self.plan, df, [*self.carried, *passthrough_columns], self.damaged)

    @property
    def row_count(self) -> int:
        return self._measures[0]

    @property
    def most_rows_per_key(self) -> int:
        """The estimated maximum row count per `key_columns` value, used to choose a query plan."""
        return self._measures[1]

    @cached_property
    def _measures(self) -> tuple[int, int]:
        """Count all rows and estimate key skew in one pass, grouping only a sample by key."""
        if self.plan.primary_key or not self.key_columns:
            return self.rows.count(), 1
        is_sampled = f"rand(0) * {_ROWS_PER_SAMPLED_KEY} < 1"
        key_expr = f"IF({is_sampled}, xxhash64({identifier(self.key_columns[0])}), NULL) AS key"
        counts_df = self.rows.selectExpr(key_expr).groupBy("key").count()
        total, max_count = counts_df.selectExpr(
            "sum(count)", "max(IF(key IS NULL, 0, count))"
        ).first()
        return total or 0, (max_count or 0) * _ROWS_PER_SAMPLED_KEY

    @property
    def key_columns(self) -> list[str]:
        """The columns that label a row: the primary key, or the first column if there is none."""
        return list(self.plan.primary_key) or self.rows.columns[:1]

    @property
    def order_columns(self) -> list[str]:
        """The canonical sort columns: the time column for episodes, then the key columns."""
        time_columns = [] if self.plan.time_column is None else [self.plan.time_column]
        return time_columns + self.key_columns


def require_columns(df: DataFrame, columns: Sequence[str], table_name: str) -> None:
    """Raise a `ValueError` naming the table and any `columns` missing from `df`."""
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise ValueError(f"{table_name} has no column {', '.join(map(repr, missing))}")
