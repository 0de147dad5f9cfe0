"""Helpers for resolving output paths and writing job results."""

from __future__ import annotations

from itertools import chain, count

from pyspark.sql import DataFrame, SparkSession

from tablecontext.files import HadoopDirectory
from tablecontext.scratch import new_folder, save_table
from tablecontext.sinks.store import ContextStore


def next_output_path(spark: SparkSession, output: str | None, name: str) -> str:
    """Return an unused path under `output`, or under the shared scratch directory if it is None.

    The first run in a directory uses `name`; later runs use `name-2`, `name-3` and so on.
    """
    if output is None:
        return new_folder(spark, name)
    directory = HadoopDirectory(spark, output)
    candidates = chain([name], (f"{name}-{run}" for run in count(2)))
    return f"{directory.path}/{next(candidate for candidate in candidates if not directory.holds(candidate))}"


def save_output(df: DataFrame, output: str | None, name: str) -> DataFrame:
    """Write `df` as the Parquet table `name` and return the written data."""
    return save_table(df, next_output_path(df.sparkSession, output, name))


def open_output_store(spark: SparkSession, output: str | None) -> ContextStore:
    """Open the store under `output`. All runs that write to that directory update it."""
    path = (
        new_folder(spark, "store") if output is None else f"{output.rstrip('/')}/store"
    )
    return ContextStore(spark, path)
