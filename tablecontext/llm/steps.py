"""Spark helpers shared by the corpus operators."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecontext.operators.frames import broadcast_if_small
from tablecontext.scratch import scratch_scope

# Maps (session, config key) to the original value followed by each active override.
_overrides: dict[tuple[SparkSession, str], list[str]] = {}
_overrides_lock = threading.Lock()


@contextmanager
def working_tables(
    spark: SparkSession, batch_bytes: int | None = None
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a `scratch_scope` that deletes each step's shuffle files once its table is written.

    By default Spark keeps shuffle files until the next garbage collection, so peak disk usage
    would be the sum of all steps rather than the largest one. `batch_bytes` limits the size of
    the Arrow batches passed to tasks within the scope. The session config is restored when the
    last active scope exits, regardless of thread.
    """
    settings = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    if batch_bytes:
        settings["spark.sql.execution.arrow.maxBytesPerBatch"] = str(batch_bytes)
    with ExitStack() as stack:
        for name, value in settings.items():
            stack.enter_context(_override_conf(spark, name, value))
        yield stack.enter_context(scratch_scope())


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    with _overrides_lock:
        previous_value = spark.conf.get(name)
        spark.conf.set(name, value)
        values = _overrides.setdefault((spark, name), [previous_value])
        values.append(value)
    try:
        yield
    finally:
        with _overrides_lock:
            del values[values.index(value, 1)]
            if len(values) == 1:
                del _overrides[spark, name]
            spark.conf.set(name, values[-1])


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def select_texts(docs: DataFrame, *extra_cols) -> DataFrame:
    """Select `doc_id` and `text`, cast to the types that tasks expect, plus any `extra_cols`."""
    return docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), *extra_cols
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name = f"_{base_name}"
    return base_name


def join_as_struct(
    docs: DataFrame, lookup_df: DataFrame, join_keys: dict[str, str]
) -> tuple[DataFrame, str]:
    """Left join `lookup_df` as a single struct column, returning the result and the column name.

    `join_keys` maps columns of `lookup_df` to SQL expressions over `docs`. The join is null-safe,
    column names cannot collide, and unmatched documents get a null struct.
    """
    name = unique_column_name(docs, "facts")
    join_condition = " AND ".join(
        f"{name}.{column} <=> {value}" for column, value in join_keys.items()
    )
    return (
        docs.join(
            lookup_df.selectExpr(f"struct(*) AS {name}"), F.expr(join_condition), "left"
        ),
        name,
    )


def collect_in_slices(
    df: DataFrame, key_cols: Sequence[str], salt_col: str, value: str, slice_size: int
) -> DataFrame:
    """Collect the `value` column into sorted lists per key, of up to about `slice_size` elements.

    Skewed keys are salted by the hash of `salt_col` into as many lists as needed, so no rows are
    dropped and no task has to hold all of a skewed key's values. `df` is evaluated twice.
    """
    slice_counts = df.groupBy(*key_cols).agg(
        F.ceil(F.count("*") / slice_size).alias("slices")
    )
    skewed_keys = broadcast_if_small(slice_counts.filter("slices > 1"))
    slice_id = F.expr(f"pmod(xxhash64({salt_col}), coalesce(slices, 1))").alias("slice")
    sorted_values = F.sort_array(F.collect_list(value)).alias(value)
    return (
        df.join(skewed_keys, list(key_cols), "left")
        .groupBy(*key_cols, slice_id)
        .agg(sorted_values)
        .drop("slice")
    )
