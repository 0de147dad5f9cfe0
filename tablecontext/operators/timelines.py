"""Build episode timelines per entity and per calendar day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecontext.functions.sql import identifier
from tablecontext.operators.frames import top_per_group
from tablecontext.operators.memories import table_memories
from tablecontext.operators.render import render
from tablecontext.options import DEFAULT_OPTIONS, Options
from tablecontext.plans.table import Table


def build_entity_timelines(
    entities: Table,
    episodes: Table,
    latest: int = 5,
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    """Build a `text` per entity `collection`: its memory, then its latest episodes, oldest first.

    Episodes are joined on their first foreign key to the entity table, and only those with a
    timestamp appear in the text. Also returns `episode_count`, which includes episodes without a
    timestamp, and `last_event_time`. Only the selected episodes are rendered.
    """
    foreign_keys = [
        key for key in episodes.plan.foreign_keys if key.target == entities.plan.name
    ]
    if not foreign_keys or episodes.plan.time_column is None:
        raise ValueError(
            f"{episodes.plan.name} holds no dated episodes of {entities.plan.name}"
        )
    join_key_exprs = _owner_columns(foreign_keys[0].columns)
    join_keys = list(join_key_exprs)
    target_columns = foreign_keys[0].target_columns or entities.plan.primary_key

    keyed_df = episodes.rows.withColumns(
        {alias: F.col(name) for alias, name in join_key_exprs.items()}
    )
    counts_df = keyed_df.groupBy(*join_keys).agg(F.count("*").alias("episode_count"))
    newest_first = [F.desc(identifier(name)) for name in episodes.order_columns]
    timestamped_df = keyed_df.filter(
        f"{identifier(episodes.plan.time_column)} IS NOT NULL"
    )
    latest_df = top_per_group(timestamped_df, join_keys, newest_first, latest, "_age")
    episode_struct = F.struct("_age", "line", "event_time")
    recent_lines_df = (
        render(episodes.with_rows(latest_df, *join_keys, "_age"), options)
        .groupBy(*join_keys)
        .agg(F.sort_array(F.collect_list(episode_struct), asc=False).alias("recent"))
    )
    memories_df = table_memories(entities, options, _owner_columns(target_columns))
    return (
        memories_df.join(counts_df, join_keys, "left")
        .join(recent_lines_df, join_keys, "left")
        .select(
            "collection",
            F.coalesce("episode_count", F.lit(0)).alias("episode_count"),
            F.try_element_at("recent.event_time", F.lit(-1)).alias("last_event_time"),
            F.concat_ws("\n", "text", "recent.line").alias("text"),
        )
    )


def explode_documents_by_day(documents_df: DataFrame) -> DataFrame:
    """Return one row per episode document `id` and UTC `event_day` in its time range.

    `events` counts the document's lines for that day, and `first_line` is the 1-based position of
    the first one.
    """
    to_date_sql = "CAST(substring_index({}, 'T', 1) AS date)".format
    date_ranges_df = documents_df.filter("event_start IS NOT NULL").selectExpr(
        "id",
        f"transform(line_times, moment -> {to_date_sql('moment')}) AS line_days",
        f"sequence({to_date_sql('event_start')}, {to_date_sql('event_end')}) AS span",
    )
    return date_ranges_df.selectExpr(
        "*", "explode_outer(span) AS event_day"
    ).selectExpr(
        "event_day",
        "id",
        "size(line_days) - size(array_remove(line_days, event_day)) AS events",
        "CAST(nullif(array_position(line_days, event_day), 0) AS int) AS first_line",
    )


def _owner_columns(key_columns: Sequence[str]) -> dict[str, str]:
    return {f"_owner_{i}": identifier(name) for i, name in enumerate(key_columns)}
