"""A Spark data source that writes items to a folder or bucket with an atomic commit::

    <folder>/items/<write>/<attempt>.jsonl[.gz]
    <folder>/deliveries/0000000003.<name>.json

Each task attempt writes its own file. Spark reports one successful attempt per task, and a single
numbered manifest then lists those files. Retried, speculative or lost attempts therefore add no
duplicates, and data files are never renamed, which would require a copy on an object store.

The module is pickled by value, so executors do not need this package installed.
"""

from __future__ import annotations

import gzip
import json
import re
import sys
import uuid
from collections.abc import Iterable
from contextlib import nullcontext
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    WriterCommitMessage,
)
from pyspark.sql.types import StringType, StructType

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_GZIP_LEVEL = 3


class ItemFolderSource(DataSource):
    """Writes a single column of JSON strings, in `append` mode, to the URI in the `path` option.

    The `delivery` option is an idempotency key: a name that is already committed is not committed
    again, so jobs and micro-batches are safe to replay. The `gzipped` option compresses the files.
    """

    @classmethod
    def name(cls) -> str:
        return "context_items"

    def writer(self, schema: StructType, overwrite: bool) -> ItemWriter:
        if overwrite or [field.dataType for field in schema] != [StringType()]:
            raise ValueError("items are appended, as one column of JSON texts")
        gzipped = self.options.get("gzipped", "false").lower() == "true"
        return ItemWriter(self.options["path"], self.options.get("delivery"), gzipped)


@dataclass
class WrittenFile(WriterCommitMessage):
    """Commit message for one task. `name` is None if the task had no items."""

    name: str | None
    items: int


class ItemWriter(DataSourceArrowWriter):
    """Writes one delivery. Cleanup only deletes files in this writer's own output folder."""

    def __init__(
        self, uri: str, delivery: str | None = None, gzipped: bool = False
    ) -> None:
        write_id = uuid.uuid4().hex
        self._gzipped = gzipped
        self._uri = uri
        self._folder = f"items/{write_id}"
        self._delivery = delivery or write_id
        if not re.fullmatch(r"[\w-]+", self._delivery, re.ASCII):
            raise ValueError(
                f"a delivery's name takes letters, digits, _ and -, got {delivery!r}"
            )

    def write(self, iterator: Iterable[pa.RecordBatch]) -> WrittenFile:
        arrays = filter(len, (batch.column(0).drop_null() for batch in iterator))
        if (first_array := next(arrays, None)) is None:
            return WrittenFile(None, 0)
        filesystem, root = fs.FileSystem.from_uri(self._uri)
        suffix = "jsonl.gz" if self._gzipped else "jsonl"
        relative_path = f"{self._folder}/{uuid.uuid4().hex}.{suffix}"
        item_count = 0
        filesystem.create_dir(f"{root}/{self._folder}")
        # Use Python's gzip because Arrow's gzip stream only supports the slowest compression level.
        with (
            filesystem.open_output_stream(
                f"{root}/{relative_path}", compression=None
            ) as raw_stream,
            (
                gzip.open(raw_stream, "wb", _GZIP_LEVEL)
                if self._gzipped
                else nullcontext(raw_stream)
            ) as file,
        ):
            for items in chain([first_array], arrays):
                lines = pc.binary_join_element_wise(items.cast(pa.string()), "", "\n")
                _, offsets, data = lines.buffers()
                file.write(data[: np.frombuffer(offsets, np.int32)[len(lines)]])
                item_count += len(items)
        return WrittenFile(relative_path, item_count)

    def commit(self, messages: list[WrittenFile]) -> None:
        if self._delivery in dict(list_deliveries(self._uri)):
            self._remove_all_but([])
            return
        filesystem, root = fs.FileSystem.from_uri(self._uri)
        relative_paths = [message.name for message in messages if message.name]
        self._remove_all_but(relative_paths)
        manifest = f"{len(list_deliveries(self._uri)) + 1:010d}.{self._delivery}.json"
        temp_path = f"{root}/deliveries/.draft-{uuid.uuid4().hex}"
        filesystem.create_dir(f"{root}/deliveries")
        with filesystem.open_output_stream(temp_path) as file:
            item_count = sum(message.items for message in messages)
            file.write(
                json.dumps({"files": relative_paths, "items": item_count}).encode()
            )
        filesystem.move(temp_path, f"{root}/deliveries/{manifest}")

    def abort(self, messages: list[WrittenFile | None]) -> None:
        """Delete uncommitted files.

        Spark also calls this when a commit succeeded but its response was lost.
        """
        manifest = dict(list_deliveries(self._uri)).get(self._delivery)
        self._remove_all_but(
            list_delivered_files(self._uri, manifest) if manifest else []
        )

    def _remove_all_but(self, relative_paths: list[str]) -> None:
        filesystem, root = fs.FileSystem.from_uri(self._uri)
        retained_paths = set(relative_paths)
        for file_info in filesystem.get_file_info(
            fs.FileSelector(f"{root}/{self._folder}", True)
        ):
            if f"{self._folder}/{file_info.base_name}" not in retained_paths:
                filesystem.delete_file(file_info.path)


def list_deliveries(uri: str) -> list[tuple[str, str]]:
    """Return the name and manifest file name of each committed delivery, oldest first."""
    filesystem, root = fs.FileSystem.from_uri(uri)
    file_infos = filesystem.get_file_info(
        fs.FileSelector(f"{root}/deliveries", allow_not_found=True)
    )
    manifests = sorted(
        info.base_name for info in file_infos if info.extension == "json"
    )
    return [(manifest.split(".")[1], manifest) for manifest in manifests]


def list_delivered_files(uri: str, manifest: str) -> list[str]:
    """Return the data file paths listed in a delivery's manifest, relative to `uri`."""
    filesystem, root = fs.FileSystem.from_uri(uri)
    with filesystem.open_input_stream(f"{root}/deliveries/{manifest}") as file:
        return json.loads(file.read())["files"]
