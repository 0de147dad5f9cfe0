"""Test token files against direct tokenizer output and check their raw binary contents."""

import json
import zlib
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from tablecontext.llm import jobs
from tablecontext.llm.token_files import TokenShard, read_token_files, write_token_files
from tablecontext.llm.token_ids import IdEncoder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    read_table_rows,
    tokenizer_path,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows

BYTE_TOKENIZER = "byte_bpe_50k.json"


def encode_texts(tokenizer_name, texts, eos_id):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, eos_id] for encoding in encodings]


@pytest.mark.parametrize(
    "name, by_word, end_id, dtype",
    [(jobs.WORD_TOKENIZER, True, 1, "<u2"), (BYTE_TOKENIZER, False, 70_000, "<u4")],
)
def test_files_contain_token_ids_ordered_by_doc_id(
    spark, tmp_path, name, by_word, end_id, dtype
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(0, 30_000),
        "ΟΔΟΣ e ́ it 's 'twas so",
        "twin",
        "twin",
        "last",
    ]
    doc_ids = [*range(-5, len(texts) - 8), 2**62, 2**62, None]
    docs = with_clashing_columns(documents(spark, texts[::-1], doc_ids[::-1]))
    output_dir = tmp_path / "né 1"
    write_token_files(
        docs, str(output_dir), IdEncoder(tokenizer_path(name), end_id, by_word)
    )
    (output_dir / "000000-abandoned.tokens").write_bytes(b"left by a lost task")
    expected = encode_texts(name, texts, end_id)
    starts = [0, *accumulate(map(len, expected))]
    actual = collect_sorted_rows(read_token_files(spark, str(output_dir)))
    assert actual == list(zip(doc_ids, starts, map(len, expected), expected))

    manifest = json.loads((output_dir / "manifest.json").read_text())
    token_ids, offsets = [], []
    for shard in manifest["shards"]:
        token_ids += np.memmap(
            output_dir / f"{shard['name']}.tokens", dtype, "r"
        ).tolist()
        offsets += list(
            shard["base"]
            + np.fromfile(output_dir / f"{shard['name']}.offsets", "<u8")[1:]
        )
    assert (
        len(manifest["shards"]) > 1
        and token_ids == sum(expected, [])
        and offsets == starts[1:]
    )
    with TokenShard(
        output_dir.as_uri(), manifest["shards"][0]["name"], manifest["dtype"]
    ) as shard:
        assert shard.ids(0, 1).tolist() == expected[0]


def test_skewed_doc_id_is_split_across_shards_in_deterministic_order(spark, tmp_path):
    texts = [f"text {i}" for i in range(900)]
    doc_ids = [*range(298), *[298] * 300, *[2**63 - 1] * 2, *[None] * 300]
    docs = documents(spark, texts, doc_ids)
    encoder = IdEncoder(tokenizer_path(jobs.WORD_TOKENIZER), 1)
    write_token_files(docs, str(tmp_path / "few"), encoder)
    write_token_files(
        docs.repartition(3), str(tmp_path / "many"), encoder, documents_per_shard=60
    )
    default_rows, resharded_rows = (
        read_token_files(spark, str(tmp_path / name)).orderBy("start").collect()
        for name in ("few", "many")
    )
    assert (
        default_rows == resharded_rows
        and [row.doc_id for row in resharded_rows] == doc_ids
    )
    assert sorted(row.ids for row in resharded_rows) == sorted(
        encode_texts(jobs.WORD_TOKENIZER, texts, 1)
    )
    shards = json.loads((tmp_path / "many" / "manifest.json").read_text())["shards"]
    assert max(shard["documents"] for shard in shards) < 150


def test_empty_input_writes_empty_dataset_that_cannot_be_overwritten(spark, tmp_path):
    encoder = IdEncoder(tokenizer_path(jobs.WORD_TOKENIZER), 1)
    write_token_files(documents(spark, []), str(tmp_path), encoder)
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, ["a"]), str(tmp_path), encoder)


def test_by_word_encoding_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError):
        IdEncoder(tokenizer_path(BYTE_TOKENIZER), 1, by_word=True)


def test_job_round_trips_every_document(spark, tiny_dir):
    rows = sorted(
        (row["doc_id"], row["text"]) for row in read_table_rows(tiny_dir, "documents")
    )
    doc_ids, texts = zip(*rows)
    token_ids = encode_texts(jobs.WORD_TOKENIZER, texts, jobs.EOS_TOKEN_ID)
    checksums = [
        zlib.crc32(np.array(doc_tokens, "<u4").tobytes()) for doc_tokens in token_ids
    ]
    expected = zip(
        doc_ids, [0, *accumulate(map(len, token_ids))], map(len, token_ids), checksums
    )
    assert collect_sorted_rows(jobs.token_files(spark, tiny_dir)) == list(expected)
