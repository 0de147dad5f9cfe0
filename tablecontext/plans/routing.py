"""Route each table to the knowledge, episode or memory layer.

All expressions in this module apply to the output of `get_table_structures`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tablecontext.functions.sql import is_in
from tablecontext.functions.text import is_in_ignore_case
from tablecontext.options import DEFAULT_OPTIONS, Options
from tablecontext.plans.table import EPISODE, KNOWLEDGE, MEMORY

# Catalog names of the date and timestamp types.
TEMPORAL_TYPE_NAMES = (
    "timestamp",
    "timestamptz",
    "timestamp_ntz",
    "timestamp with time zone",
    "timestamp without time zone",
    "date",
)
# Event time column names, in order of preference.
TIME_COLUMN_NAMES = (
    "occurred_at",
    "happened_at",
    "event_time",
    "placed_at",
    "created_at",
    "inserted_at",
    "recorded_at",
    "updated_at",
)
# Table names that indicate person records.
PERSON_TABLE_NAMES = (
    "users",
    "user",
    "customers",
    "customer",
    "accounts",
    "people",
    "persons",
    "members",
    "profiles",
    "contacts",
)
# Column names that indicate person records.
PERSON_COLUMN_NAMES = ("email", "email_address", "username", "full_name")

# The table's date and timestamp columns, in schema order.
TEMPORAL_COLUMNS_EXPR = (
    f"filter(columns, c -> {is_in_ignore_case('c.data_type', TEMPORAL_TYPE_NAMES)})"
)

HAS_PERSON_NAME_EXPR = is_in_ignore_case("table_name", PERSON_TABLE_NAMES)
# A person column only counts if a single-column primary key identifies the person.
HAS_PERSON_COLUMN_EXPR = f"""(size(primary_key) = 1
    AND exists(columns, c -> {is_in_ignore_case("c.name", PERSON_COLUMN_NAMES)}))"""


def time_column_expr() -> str:
    """Return SQL for the name of the preferred temporal column, else the first, else null."""
    rank_cases = " ".join(
        f"WHEN {is_in_ignore_case('c.name', [name])} THEN {rank}"
        for rank, name in enumerate(TIME_COLUMN_NAMES)
    )
    sort_key = f"struct(CASE {rank_cases} ELSE {len(TIME_COLUMN_NAMES)} END, c.ordinal, c.name AS name)"
    return f"array_min(transform({TEMPORAL_COLUMNS_EXPR}, c -> {sort_key})).name"


def layer(options: Options = DEFAULT_OPTIONS) -> str:
    """Return SQL for the table's layer.

    Tables without a primary key go to the knowledge layer because their rows are not addressable.
    """
    if options.memory_tables or options.episode_tables:
        is_memory = is_in("table_name", options.memory_tables)
        is_episode = is_in("table_name", options.episode_tables)
    else:
        is_memory = (
            f"kind = 'table' AND ({HAS_PERSON_NAME_EXPR} OR {HAS_PERSON_COLUMN_EXPR})"
        )
        is_episode = f"kind = 'table' AND size({TEMPORAL_COLUMNS_EXPR}) > 0"
    return f"""CASE WHEN size(primary_key) = 0 THEN '{KNOWLEDGE}'
                    WHEN {is_memory} THEN '{MEMORY}'
                    WHEN {is_episode} THEN '{EPISODE}'
                    ELSE '{KNOWLEDGE}' END"""


def with_routing(
    structures_df: DataFrame, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Add each table's `layer`, `time_column` (episode tables only) and `entity` name."""
    return structures_df.selectExpr("*", f"{layer(options)} AS layer").selectExpr(
        "*",
        f"CASE layer WHEN '{EPISODE}' THEN {time_column_expr()} END AS time_column",
        r"regexp_replace(table_name, r's\z', '') AS entity",
    )
