"""Synthetic documents and reference implementations for the operator tests."""

import os
import random
import re

import pyarrow.parquet as pq

from tablecontext.operators.frames import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "facts",
    "_facts",
    "words",
    "kept",
    "copy",
    "copies",
    "size",
    "text_hash",
    "fingerprint",
    "count",
    "n_removed",
    "part",
    "seed",
    "samples",
    "ids",
    "host",
    "quality",
    "matches",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "  ÉCOLE école İ 😀\x85x\x00y ▁ \n\nend\r\n",
    "a a a a a a a a a a a a",
    "x" * 5000 + " <|endoftext|> </s> 漢字かな",
]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def generate_prose(seed, num_words=120):
    """Generate synthetic text with sentences and paragraphs."""
    rng = random.Random(seed)
    syllables = ["an", "be", "co", "du", "el", "fi", "go", "hu", "in", "ka", "lo", "mu"]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    sentences = [
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, num_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 4]) for i in range(0, len(sentences), 4)
    )


def documents(spark, texts, ids=None, sources=None):
    ids, sources = ids or range(len(texts)), sources or ["web"] * len(texts)
    rows = [
        (doc_id, text, "en", source, text and len(text) or None)
        for doc_id, text, source in zip(ids, texts, sources, strict=True)
    ]
    return create_local_df(spark, rows, DOCUMENT_SCHEMA)


def with_clashing_columns(docs):
    return docs.selectExpr("*", *(f"'mine' AS {name}" for name in CLASHING_COLUMNS))


def read_table_rows(data_dir, name):
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
