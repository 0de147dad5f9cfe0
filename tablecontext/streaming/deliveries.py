"""Helpers for reading incoming files as a stream and processing it in micro-batches."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tablecontext.files import HadoopDirectory


def read_file_stream(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read Parquet files under `path` and its subdirectories as a streaming DataFrame."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .parquet(path)
    )


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_location: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a `foreachBatch` query over new or updated rows, resuming from `checkpoint_location`.

    Args:
        trigger_interval: A processing-time interval such as `1 minute`. If omitted, the query
            processes all available data and stops, which suits scheduled jobs.
    """
    trigger = (
        {"availableNow": True}
        if trigger_interval is None
        else {"processingTime": trigger_interval}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", checkpoint_location).start()


def get_stream_id(spark: SparkSession, checkpoint_location: str) -> str:
    """Return the query ID of a started stream. Batch IDs reset if and only if this ID changes."""
    return json.loads(
        HadoopDirectory(spark, checkpoint_location).read_text("metadata")
    )["id"]
