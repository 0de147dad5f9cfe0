"""Suggestions for the keys of tables that come without a catalog, from their values alone."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from tablecontext.functions.sql import identifier, literal
from tablecontext.operators.frames import union_all
from tablecontext.scratch import materialize


def suggest_keys(
    tables: Mapping[str, DataFrame], min_contained: float = 0.95
) -> DataFrame:
    """Single columns that look like foreign keys, each with the key columns it may point at.

    A key column is never null and never repeats. `contained` is the share of a column's distinct
    values that the key has, and `covered` the share of the key's values that the column uses.
    Small numbers are contained in every id column, so `choice` ranks by their product. A column
    that `is_key` itself is either a one-to-one link or, more often, just another serial id.

    As in SINDY (Kruse, Papenbrock and Naumann, 2015), one shuffle by value finds all inclusions:
    each value yields the set of columns that hold it, and only those sets are counted.
    """
    cells = union_all(_hash_column_values(name, rows) for name, rows in tables.items())
    holders = (
        cells.groupBy("value", "holder")
        .count()
        .groupBy("value")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(holder, count = 1 AS once))) AS holders"
            )
        )
    )
    patterns = materialize(
        holders.groupBy(F.expr("value IS NULL AS absent"), "holders").count()
    )
    held = patterns.selectExpr("*", "inline(holders)")
    columns = held.groupBy("holder").agg(
        F.expr("sum(IF(absent, 0, count)) AS distinct_values"),
        F.expr("bool_and(once AND NOT absent) AS is_key"),
    )
    keys = columns.filter("is_key").selectExpr(
        "holder AS target", "distinct_values AS key_values"
    )
    overlaps = (
        held.filter("NOT absent")
        .selectExpr("holder", "explode(holders.holder) AS target", "count")
        .filter("holder != target")
        .groupBy("holder", "target")
        .agg(F.sum("count").alias("shared"))
    )
    likeliest = Window.partitionBy("holder").orderBy(
        F.expr("-contained * covered"), "target"
    )
    return (
        overlaps.join(columns, "holder")
        .join(keys, "target")
        .selectExpr(
            "*",
            "shared / distinct_values AS contained",
            "shared / key_values AS covered",
        )
        .filter(F.col("contained") >= min_contained)
        .select(
            "holder.*",
            "is_key",
            F.row_number().over(likeliest).alias("choice"),
            F.col("target.table_name").alias("target_table"),
            F.col("target.column_name").alias("target_column"),
            "contained",
            "covered",
        )
    )


def _hash_column_values(table: str, rows: DataFrame) -> DataFrame:
    """The 128-bit digest of every integer or text `value`, and the column that is its `holder`."""
    cells = [
        f"""struct(struct({literal(table)} AS table_name, {literal(field.name)} AS column_name),
                   unhex(md5('{tag}' || CAST({identifier(field.name)} AS string))))"""
        for field in rows.schema
        for tag, kind in (("i", IntegralType), ("s", StringType))
        if isinstance(field.dataType, kind)
    ]
    cell_type = (
        "struct<holder:struct<table_name:string,column_name:string>,value:binary>"
    )
    return rows.selectExpr(
        f"inline(CAST(array({', '.join(cells)}) AS array<{cell_type}>))"
    )
