"""Intermediate tables stored in the shared folder configured by `spark.checkpoint.dir`.

Lineage is truncated by writing tables instead of caching, because a written table survives
executor loss, supports column pruning, and gives the optimiser accurate size statistics.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablecontext.files import HadoopTempDirectory

# Rendered lines repeat their column names, so Zstandard compresses far better than the default.
COMPRESSION = "zstd"

# Parquet buffers 100 rows before its first size check, and Spark reads up to 4,096 rows of a row
# group per batch. Multi-megabyte rows therefore need small row groups and a size check per row.
LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.block.row.count.limit": "4",
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
}

# The v2 writer uses delta encoding, so row numbers and sorted keys take up almost no storage
# space.
SORTED_ROW_WRITE_OPTIONS = {"parquet.writer.version": "v2"}

_scoped_folders: ContextVar[list[HadoopTempDirectory] | None] = ContextVar(
    "scratch", default=None
)


def get_scratch_folder(spark: SparkSession) -> str:
    """Return the scratch folder shared by all executors.

    A checkpoint directory must be configured unless Spark runs in local mode, which falls back to
    a temporary folder that is deleted when the application exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = HadoopTempDirectory(
        spark, f"file:{tempfile.gettempdir()}", "tablecontext"
    )
    sc.setCheckpointDir(temp_dir.path)
    temp_dir.remove_on_exit()
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path for results that should outlive the application."""
    return f"{get_scratch_folder(spark)}/tablecontext/{prefix}-{uuid.uuid4().hex}"


def save_table(
    rows: DataFrame,
    path: str,
    read_as: StructType | None = None,
    layout: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write `rows` to a new Parquet table and read it back. Fails if the path exists.

    `read_as` overrides the read schema, for example to apply user-defined types.
    `layout` holds Parquet writer options, such as `LARGE_ROW_WRITE_OPTIONS`.
    """
    rows.write.options(**(layout or {})).parquet(path, compression=COMPRESSION)
    return rows.sparkSession.read.schema(read_as or rows.schema).parquet(path)


def materialize(
    rows: DataFrame,
    read_as: StructType | None = None,
    layout: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write `rows` to a temporary table and read it back, truncating the lineage.

    The table is deleted when the enclosing `scratch_scope` exits, or otherwise on application exit.
    """
    spark = rows.sparkSession
    temp_dir = HadoopTempDirectory(
        spark, f"{get_scratch_folder(spark)}/tablecontext", "scratch"
    )
    scoped_dirs = _scoped_folders.get()
    if scoped_dirs is not None:
        scoped_dirs.append(temp_dir)
    materialized_df = save_table(rows, temp_dir.path, read_as, layout)
    if scoped_dirs is None:
        temp_dir.remove_on_exit()
    return materialized_df


def checkpoint(rows: DataFrame) -> DataFrame:
    """Create a reliable checkpoint. It starts faster than `materialize`, so it suits metadata."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_scratch_folder(rows.sparkSession))
    return rows.checkpoint()


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete all tables materialized inside the `with` block when it exits.

    Yields a function that materializes a DataFrame in the outer scope, so it outlives the block.
    """
    outer_context = copy_context()
    scoped_dirs: list[HadoopTempDirectory] = []
    token = _scoped_folders.set(scoped_dirs)
    try:
        yield lambda rows: outer_context.copy().run(materialize, rows)
    finally:
        _scoped_folders.reset(token)
        for temp_dir in scoped_dirs:
            temp_dir.remove()
