"""General-purpose DataFrame helpers that tolerate key skew."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_schema

from tablecontext.functions.sql import identifier, literal
from tablecontext.scratch import materialize

MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 32 << 20
MAX_VALUES_IN_FILTER = 2000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("union_all needs at least one frame")
    if len(dfs) == 1:
        return dfs[0]
    middle = len(dfs) // 2
    left = union_all(dfs[:middle])
    right = union_all(dfs[middle:])
    return left.unionByName(right, allowMissingColumns=True)


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join rows with a potentially skewed join key to an aggregate with one row per key.

    Adaptive query execution (AQE) splits a hot key across tasks only if both sides come directly
    from a shuffle. An aggregate that is already partitioned by the key would prevent that, so the
    lookup side is rebalanced first.
    """
    return rows.join(lookup.hint("rebalance"), on, how)


def is_small(rows: DataFrame) -> bool:
    """Return whether the row count and the size as text are within the broadcast limits."""
    casts_sql = ", ".join(
        f"CAST({identifier(name)} AS string)" for name in rows.columns
    )
    row_count, size_bytes = rows.selectExpr(
        "count(*)", f"sum(octet_length(concat_ws('', {casts_sql})))"
    ).first()
    return row_count <= MAX_BROADCAST_ROWS and (size_bytes or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame and add a broadcast hint if it is within the broadcast limits."""
    rows = materialize(rows)
    return F.broadcast(rows) if is_small(rows) else rows


def filter_by_keys(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Keep rows whose key appears in `wanted`, which has a single string or integer column.

    A small key set becomes an IN predicate that is pushed down to the scan, letting it skip most
    of a sorted table. Larger sets use a semi join.
    """
    (key_column,) = wanted.columns
    wanted = wanted.dropna().distinct()
    values = [value for (value,) in wanted.take(MAX_VALUES_IN_FILTER + 1)]
    if len(values) > MAX_VALUES_IN_FILTER:
        return rows.join(broadcast_if_small(wanted), key_column, "left_semi")
    in_list = ", ".join(
        literal(v) if isinstance(v, str) else str(v) for v in sorted(values)
    )
    return rows.where(f"{identifier(key_column)} IN ({in_list})" if values else "false")


def repartition_by_key(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition by key ahead of work that is far more expensive than the input size suggests.

    The explicit partition count prevents AQE from coalescing the partitions.
    """
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key
    )


def top_per_group(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    count: int,
    rank: str,
) -> DataFrame:
    """Return the top `count` rows of each group, with their 1-based rank in the column `rank`.

    Spark applies a rank limit of up to 1,000 on the map side as well, so a large group sends
    at most `count` rows per input partition to the task that ranks it.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn(rank, row_number).where(F.col(rank) <= count)


def latest_per_key(
    rows: DataFrame, key: Sequence[str], sequence_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `sequence_by` for each key. Also supports streaming."""
    value_columns = [name for name in rows.columns if name not in key]
    latest = F.max_by(F.struct(*value_columns), F.struct(*sequence_by))
    return (
        rows.groupBy(*key)
        .agg(latest.alias("_latest"))
        .select(*key, "_latest.*")[rows.columns]
    )


def drop_duplicate_rows(rows: DataFrame) -> DataFrame:
    """Apply `distinct`, adding the map-side deduplication that Spark omits for streams."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(batch.schema.names).aggregate(
                []
            ).to_batches()

    return (
        rows.mapInArrow(deduplicate_batches, rows.schema) if rows.isStreaming else rows
    ).distinct()


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small metadata DataFrame as a local relation embedded in the query plan."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))
