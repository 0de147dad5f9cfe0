"""Audits of a migration's output against its source. They report issues but never fail a job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tablecontext.functions.naming import definition_id
from tablecontext.functions.sql import identifier, literal
from tablecontext.functions.values import is_never_truncated, untruncated_format_steps
from tablecontext.operators.documents import explode_document_lines
from tablecontext.operators.frames import broadcast_if_small, lookup_join, union_all
from tablecontext.operators.printing import record_key_sql, select_stepwise
from tablecontext.operators.render import extract_all_links, row_label
from tablecontext.operators.replies import IS_ACCEPTED_DOCUMENT
from tablecontext.options import DEFAULT_OPTIONS, Options
from tablecontext.plans.table import Table

# Substrings indicating that a transport envelope or escaped JSON has leaked into the text.
DIRTY_MARKERS = {"base64": "html_base64", "tenant": '"tenant_id"', "escaped": '\\"'}

_TARGET_COLUMNS = ["table_name", "column_name", "target_label"]


def is_dirty(text: Column) -> Column:
    return F.greatest(*[text.contains(marker) for marker in DIRTY_MARKERS.values()])


def flag_dirty_items(items: DataFrame) -> DataFrame:
    """Return each item's `id`, `table_name`, `source_layer`, one flag per marker, and `dirty`."""
    flag_cols = [
        F.col("text").contains(marker).alias(name)
        for name, marker in DIRTY_MARKERS.items()
    ]
    flags = items.select("id", "table_name", "source_layer", *flag_cols)
    return flags.withColumn("dirty", F.greatest(*DIRTY_MARKERS))


def count_dirty(flags: DataFrame) -> DataFrame:
    """Aggregate the output of `flag_dirty_items` into counts per table and layer."""
    counts = [
        F.count_if(name).alias(f"{name}_items") for name in ("dirty", *DIRTY_MARKERS)
    ]
    return flags.groupBy("table_name", "source_layer").agg(
        F.count("*").alias("items"), *counts
    )


def summarize_link_targets(
    tables: Sequence[Table], options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Count `links` per foreign key and `target_label`, and flag whether the target row `exists`.

    Links are aggregated before the join, so a heavily referenced record does not cause skew.
    """
    target_names = {key.target for table in tables for key in table.plan.foreign_keys}
    target_tables = [
        table for table in tables if table.plan.name in target_names
    ] or tables[:1]
    labels = union_all(
        table.rows.selectExpr(f"{row_label(table, options)} AS target_label")
        for table in target_tables
    )
    links_by_target = extract_all_links(tables, options).groupBy(*_TARGET_COLUMNS)
    return (
        links_by_target.agg(F.count("*").alias("links"))
        .join(
            labels.distinct().withColumn("exists", F.lit(True)), "target_label", "left"
        )
        .fillna({"exists": False})
    )


def dangling_links(
    tables: Sequence[Table], targets: DataFrame, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the links whose target is missing, given the output of `summarize_link_targets`."""
    missing_targets = broadcast_if_small(
        targets.filter(~F.col("exists")).select(*_TARGET_COLUMNS)
    )
    return extract_all_links(tables, options).join(
        missing_targets, _TARGET_COLUMNS, "left_semi"
    )


def count_dangling(targets: DataFrame) -> DataFrame:
    """Aggregate the output of `summarize_link_targets` per foreign key."""
    exists, links = F.col("exists"), F.col("links")
    return targets.groupBy("table_name", "column_name").agg(
        F.sum(links).alias("links"),
        F.sum(F.when(exists, links).otherwise(0)).alias("resolved"),
        F.sum(F.when(~exists, links).otherwise(0)).alias("dangling"),
        F.count_if(~exists).alias("missing_targets"),
        F.min(F.when(~exists, F.col("target_label"))).alias("first_missing"),
    )


def check_edge_resolution(
    tables: DataFrame, neighbours: DataFrame, replies: DataFrame
) -> DataFrame:
    """Count resolved and dangling edges for each table whose definition the store accepted.

    An edge is resolved if the definition of its target table was also accepted.
    """
    accepted_replies = replies.filter(
        f"{IS_ACCEPTED_DOCUMENT} AND item_id LIKE {definition_id(literal('%'))}"
    )
    accepted_tables = tables.selectExpr(
        "rel_id", f"{definition_id('qualified_name')} AS id"
    ).join(accepted_replies.selectExpr("item_id AS id").distinct(), "id", "left_semi")
    first_missing_expr = (
        "min(IF(found IS NULL, struct(first_end, related_table), NULL)).related_table"
    )
    lookup_df = accepted_tables.selectExpr("rel_id AS related_rel_id", "id AS found")
    counts = (
        lookup_join(neighbours, lookup_df, "related_rel_id", "left")
        .groupBy("rel_id")
        .agg(
            F.count("*").alias("edges"),
            F.count("found").alias("resolved"),
            F.expr("count_if(found IS NULL) AS dangling"),
            F.expr(f"{definition_id(first_missing_expr)} AS first_missing"),
        )
    )
    return accepted_tables.join(counts, "rel_id", "left").fillna(
        0, ["edges", "resolved", "dangling"]
    )


def find_key_collisions(
    df: DataFrame,
    candidate_key: Sequence[str],
    id_column: str,
    options: Options = DEFAULT_OPTIONS,
) -> DataFrame:
    """Return the record keys that would be duplicated if `candidate_key` were the primary key."""
    return (
        df.groupBy(
            F.expr(f"{record_key_sql(df, candidate_key, options)} AS record_key")
        )
        .agg(
            F.count("*").alias("row_count"),
            F.min(identifier(id_column)).alias("first_id"),
            F.max(identifier(id_column)).alias("last_id"),
        )
        .filter(F.col("row_count") > 1)
    )


def value_losses(table: Table, options: Options = DEFAULT_OPTIONS) -> DataFrame:
    """Count the null, omitted, truncated and fully rendered values per column in a single scan."""
    max_chars = options.max_value_chars
    lengths, stats_exprs = {}, []
    for i, field in enumerate(table.rows.schema):
        value = identifier(field.name)
        length = f"_length_{i}"
        if is_never_truncated(field.dataType, max_chars):
            # No need to format the value: it only matters whether it produces any text.
            has_text = int(not isinstance(field.dataType, BinaryType))
            lengths[length] = f"IF({value} IS NULL, NULL, {has_text})", []
        else:
            lengths[length] = value, [
                *untruncated_format_steps(field.dataType),
                "length({})".format,
            ]
        stats_exprs.append(f"""struct(
            {literal(field.name)} AS column_name,
            count_if({length} IS NULL) AS null_values,
            count_if({length} = 0) AS omitted_values,
            count_if({length} > {max_chars}) AS cut_values,
            count_if({length} > 0 AND {length} <= {max_chars}) AS whole_values,
            coalesce(sum(greatest({length} - {max_chars}, 0)), 0) AS lost_chars)""")
    return (
        select_stepwise(table.rows, lengths)
        .selectExpr(f"array({', '.join(stats_exprs)}) AS per_column")
        .selectExpr(
            f"{literal(table.plan.name)} AS table_name", "inline_outer(per_column)"
        )
    )


def check_row_coverage(expectations: DataFrame, documents: DataFrame) -> DataFrame:
    """Compare each `label`'s line count in the stored documents with its `expected` count.

    Adds `copies`, `last_doc_index` and a `verdict`: ok, missing, stale or duplicated.
    """
    stored_counts = (
        explode_document_lines(documents, "doc_index")
        .groupBy("label")
        .agg(
            F.count("*").cast("int").alias("copies"),
            F.max("doc_index").alias("last_doc_index"),
        )
    )
    copies = F.col("copies")
    expected = F.col("expected")
    verdict = (
        F.when(copies == expected, "ok")
        .when(copies < expected, "missing")
        .when(expected == 0, "stale")
        .otherwise("duplicated")
    )
    joined_df = expectations.join(stored_counts, "label", "left").fillna({"copies": 0})
    return joined_df.withColumn("verdict", verdict)
