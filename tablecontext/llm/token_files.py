"""Store a tokenized corpus as flat binary files that a trainer can memory-map.

Documents are sorted by ascending `doc_id` and split into shards of three files each:

- `NAME.tokens`: all token ids, as little-endian unsigned 16-bit integers (32-bit if needed);
- `NAME.offsets`: the 64-bit start offset of each document, plus the end offset of the last one;
- `NAME.docs`: the document ids, as an Arrow file.

`manifest.json` lists the shards in order, each with its `base`: the total token count of the
preceding shards. Every task attempt writes under a unique name, and the manifest is written last
and lists only the attempts that Spark accepted, so failed or duplicate tasks cannot corrupt the
output.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecontext.files import HadoopDirectory
from tablecontext.functions.sql import number_array
from tablecontext.llm.arrays import (
    binary_array,
    to_byte_buffer,
    list_array,
    sizes_to_offsets,
    batch_slices,
)
from tablecontext.llm.steps import get_shuffle_partitions, select_texts, working_tables
from tablecontext.llm.token_ids import IdEncoder
from tablecontext.operators.frames import create_local_df

MANIFEST = "manifest.json"
DOCUMENTS_PER_SHARD = 100_000

_ID_BATCH_SIZE = 1 << 21
_MAX_DOC_ID = (1 << 63) - 1
_TIE_RANKS = 1 << 31


def write_token_files(
    docs: DataFrame,
    path: str,
    encoder: IdEncoder,
    documents_per_shard: int = DOCUMENTS_PER_SHARD,
) -> None:
    """Tokenize each `text` in full and write the ids as a new dataset. Other columns are ignored.

    A null text is treated as empty and produces only the end id. Null `doc_id`s sort last. Rows
    with a duplicate `doc_id` are all written, ordered by a hash of their text, and may span
    several shards. An empty input produces a manifest with no shards.
    """
    spark = docs.sparkSession
    texts = select_texts(docs)
    dtype = encoder.dtype
    directory = HadoopDirectory(spark, path)
    if directory.holds(MANIFEST):
        raise FileExistsError(f"{path} already holds a data set")
    bounds = _compute_shard_bounds(texts, documents_per_shard)
    # Use a broadcast as a per-worker cache: a Python worker reuses its copy across tasks and
    # releases it afterwards.
    cache = spark.sparkContext.broadcast({})

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in encoder.encode(batches, cache.value):
            yield batch.append_column("shard", _assign_shards(batch, bounds))

    # Null ids are sharded as the maximum id, so rows that really have that id get rank 0 to stay
    # ahead of them.
    tie_rank = F.expr(
        f"IF(doc_id = {_MAX_DOC_ID}, 0, pmod(xxhash64(text), {_TIE_RANKS}))"
    )
    ranked_df = texts.withColumn("tie_rank", tie_rank)
    encoded_df = ranked_df.mapInArrow(
        encode, "doc_id long, tie_rank long, ids binary, shard int"
    )
    sorted_df = encoded_df.repartitionById(
        len(bounds) + 1, "shard"
    ).sortWithinPartitions(F.asc_nulls_last("doc_id"), "tie_rank", "ids")
    shard_metadata_df = sorted_df.mapInArrow(
        partial(_write_shard, uri=directory.uri, dtype=dtype),
        "shard long, name string, documents long, tokens long",
    )
    with working_tables(spark):
        written_shards = sorted(shard_metadata_df.collect())
    bases = sizes_to_offsets([shard.tokens for shard in written_shards]).tolist()
    shards = [
        {**shard.asDict(), "base": base} for shard, base in zip(written_shards, bases)
    ]
    manifest = {
        "dtype": dtype,
        "end_id": encoder.end_id,
        "tokens": bases[-1],
        "shards": shards,
    }
    directory.publish_text(MANIFEST, json.dumps(manifest, indent=1))


def read_token_files(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Read each document's `doc_id`, global `start` offset, `n_tokens` and `ids`.

    `ids` is an array, or a binary of little-endian unsigned 32-bit integers if `packed` is set.
    """
    directory = HadoopDirectory(spark, path)
    manifest = json.loads(directory.read_text(MANIFEST))
    entries = [
        (task, shard["name"], shard["base"])
        for task, shard in enumerate(manifest["shards"])
    ]
    shards_df = create_local_df(spark, entries, "task int, name string, base long")
    return shards_df.repartitionById(max(len(entries), 1), "task").mapInArrow(
        partial(
            _read_shards, uri=directory.uri, dtype=manifest["dtype"], packed=packed
        ),
        f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<long>'}",
    )


class TokenShard:
    """Random-access shard reader. Local files are memory-mapped; remote files use range reads."""

    def __init__(self, uri: str, name: str, dtype: str) -> None:
        fs, directory = pyarrow.fs.FileSystem.from_uri(uri)
        is_local = isinstance(fs, pyarrow.fs.LocalFileSystem)
        open_file = pa.memory_map if is_local else fs.open_input_file
        with open_file(f"{directory}/{name}.offsets") as file:
            self.offsets = np.frombuffer(file.read_buffer(), "<i8")
        with open_file(f"{directory}/{name}.docs") as file:
            self.doc_ids = pa.ipc.open_file(file).read_all()["doc_id"].combine_chunks()
        self._tokens = open_file(f"{directory}/{name}.tokens")
        self._dtype = np.dtype(dtype)

    def __enter__(self) -> TokenShard:
        return self

    def __exit__(self, *error) -> None:
        self._tokens.close()

    def ids(self, start_doc: int, end_doc: int) -> np.ndarray:
        """Return the token ids of the documents at shard positions `[start_doc, end_doc)`."""
        start, stop = (
            int(self.offsets[i]) * self._dtype.itemsize for i in (start_doc, end_doc)
        )
        self._tokens.seek(start)
        return np.frombuffer(self._tokens.read_buffer(stop - start), self._dtype)


def _compute_shard_bounds(texts: DataFrame, documents_per_shard: int) -> np.ndarray:
    """Return the upper `doc_id` bound of every shard but the last, using only the id column.

    Precomputing the bounds avoids a sampling pass through the tokenizer and ensures that a
    retried task sends its rows to the same shards.
    """
    num_shards = max(
        get_shuffle_partitions(texts.sparkSession),
        texts.count() // documents_per_shard,
        2,
    )
    quantiles = F.expr(
        number_array([shard / num_shards for shard in range(1, num_shards)], "double")
    )
    doc_ids = F.coalesce("doc_id", F.lit(_MAX_DOC_ID))
    (bounds,) = texts.agg(
        F.percentile_approx(doc_ids, quantiles, max(10_000, 10 * num_shards))
    ).first()
    return np.array(bounds or [], np.int64)


def _assign_shards(batch: pa.RecordBatch, bounds: np.ndarray) -> np.ndarray:
    """Return each row's shard. An id that bounds several shards is split by `tie_rank`."""
    doc_ids = batch["doc_id"].fill_null(_MAX_DOC_ID).to_numpy()
    left = np.searchsorted(bounds, doc_ids)
    right = np.searchsorted(bounds, doc_ids, "right")
    return (left + (right - left) * batch["tie_rank"].to_numpy() // _TIE_RANKS).astype(
        np.int32
    )


def _write_shard(
    batches: Iterable[pa.RecordBatch], uri: str, dtype: str
) -> Iterator[pa.RecordBatch]:
    batches = iter(batches)
    first_batch = next(batches, None)
    if first_batch is None:
        return
    fs, directory = pyarrow.fs.FileSystem.from_uri(uri)
    fs.create_dir(directory)
    shard = first_batch["shard"][0].as_py()
    num_docs = 0
    num_tokens = 0
    name = f"{shard:06d}-{uuid.uuid4().hex}"
    with (
        fs.open_output_stream(f"{directory}/{name}.tokens") as token_file,
        fs.open_output_stream(f"{directory}/{name}.offsets") as offset_file,
        fs.open_output_stream(f"{directory}/{name}.docs") as doc_file,
        pa.ipc.new_file(doc_file, first_batch.select(["doc_id"]).schema) as doc_writer,
    ):
        offset_file.write(bytes(8))
        for batch in chain([first_batch], batches):
            data, offsets = to_byte_buffer(batch["ids"])
            offsets = num_tokens + offsets // np.dtype(dtype).itemsize
            token_file.write(data)
            offset_file.write(offsets[1:].astype("<u8"))
            doc_writer.write(batch.select(["doc_id"]))
            num_docs, num_tokens = num_docs + len(batch), int(offsets[-1])
    metadata = {
        "shard": shard,
        "name": name,
        "documents": num_docs,
        "tokens": num_tokens,
    }
    yield pa.RecordBatch.from_pylist([metadata])


def _read_shards(
    batches: Iterable[pa.RecordBatch], uri: str, dtype: str, packed: bool
) -> Iterator[pa.RecordBatch]:
    build_array, output_dtype = (
        (binary_array, "<u4") if packed else (list_array, np.int64)
    )
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with TokenShard(uri, entry["name"], dtype) as shard:
            sizes = np.diff(shard.offsets)
            for doc_slice in batch_slices(sizes, _ID_BATCH_SIZE):
                ids = shard.ids(doc_slice.start, doc_slice.stop).astype(output_dtype)
                yield pa.record_batch(
                    {
                        "doc_id": shard.doc_ids[doc_slice],
                        "start": entry["base"] + shard.offsets[doc_slice],
                        "n_tokens": sizes[doc_slice],
                        "ids": build_array(sizes_to_offsets(sizes[doc_slice]), ids),
                    }
                )
