"""Group contiguous rows into batches without a shuffle.

Spark does not know that a written table is still sorted, so `groupBy` would reshuffle every row.
The module is pickled by value, so executors do not need this package.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StructType

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def collect_batches(rows: DataFrame, batch_size: int) -> DataFrame:
    """Collect adjacent rows with the same `_batch` into a `batch` array of their other columns.

    A batch that is not contiguous within one partition is returned in several parts, each smaller
    than `batch_size`. Consecutive complete batches in a task share a `_run`, which is the number
    of the first of those batches.
    """
    payload = rows.drop("_batch")
    batch_type = ArrayType(payload.schema.toNullable())
    schema = (
        StructType().add("_run", "long").add("_batch", "long").add("batch", batch_type)
    )
    return rows.mapInArrow(
        partial(_collect_partition_batches, batch_size=batch_size), schema
    )


def _collect_partition_batches(
    chunks: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    run_id = expected_batch_no = None
    for batch_no, parts in groupby(_split_at_batch_boundaries(chunks), itemgetter(0)):
        records = pa.concat_arrays([part for _, part in parts])
        run_id = run_id if batch_no == expected_batch_no else batch_no
        expected_batch_no = batch_no + 1 if len(records) == batch_size else None
        batch = pa.ListArray.from_arrays([0, len(records)], records)
        yield pa.record_batch({"_run": [run_id], "_batch": [batch_no], "batch": batch})


def _split_at_batch_boundaries(
    chunks: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.Array]]:
    for chunk in filter(len, chunks):
        batch_numbers = chunk["_batch"].to_numpy()
        payload = chunk.drop_columns("_batch")
        records = pa.StructArray.from_arrays(payload.columns, payload.schema.names)
        for start, stop in pairwise(
            [0, *np.flatnonzero(np.diff(batch_numbers)) + 1, len(chunk)]
        ):
            yield int(batch_numbers[start]), records[start:stop]
