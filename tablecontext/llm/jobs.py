"""Predefined corpus processing jobs, each callable as `job(spark, data_dir)`.

`data_dir` contains the Parquet tables `documents` (doc_id, text, lang, source, n_chars), `labels`
(doc_id, quality, toxic) for a subset of the documents, `pages` (page_id, url, html) and
`embeddings` (vec_id, embedding). Tokenizer files are loaded from `tokenizer_dir`, which defaults
to the `TOKENIZER_DIR` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecontext.files import HadoopDirectory
from tablecontext.llm.classifier import Classifier, fit_classifiers
from tablecontext.llm.hash_forest import build_forest, nearest_neighbours
from tablecontext.llm.language_id import fit_language_identifier, identify_languages
from tablecontext.llm.language_model import score_documents
from tablecontext.llm.licenses import scan_licenses
from tablecontext.llm.mixing import assign_cyclic_weights, plan_mix
from tablecontext.llm.pieces import Vocabulary, load_vocabulary
from tablecontext.llm.quality_rules import (
    QualityRules,
    fit_line_model,
    evaluate_quality,
)
from tablecontext.llm.segmentation import sample_segmentations
from tablecontext.llm.simhash import find_near_duplicate_groups
from tablecontext.llm.site_quality import classify_pages, classify_quality
from tablecontext.llm.substrings import remove_repeated_spans
from tablecontext.llm.token_files import read_token_files, write_token_files
from tablecontext.llm.token_ids import IdEncoder
from tablecontext.llm.words import words_sql
from tablecontext.scratch import new_folder

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
SOURCE_WEIGHTS = (1, 2, 3)
NUM_NEIGHBOURS = 20

# DuckDB reference implementation of `substring_dedup`, used by tests to verify its output.
SUBSTRING_DEDUP_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM split
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS passage
    FROM placed
), judged AS (
    SELECT doc_id, place, word,
           place + 49 <= n_words AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS repeats
    FROM windows
), marked AS (
    SELECT *, bool_or(repeats) OVER (
        PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def load_piece_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    return load_vocabulary(_resolve_tokenizer_path(tokenizer_dir, PIECE_MODEL))


def train_quality_rules(spark: SparkSession, data_dir: str) -> QualityRules:
    """Return the default quality rules, with a trained line model if `data_dir` has labels."""
    if not HadoopDirectory(spark, data_dir).holds("labels.parquet"):
        return QualityRules()
    docs_df, labels_df = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return QualityRules(fit_line_model(docs_df, labels_df))


def train_document_classifiers(spark: SparkSession, data_dir: str) -> list[Classifier]:
    """Train the quality and toxicity classifiers on the labelled documents."""
    docs_df, labels_df = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return list(fit_classifiers(docs_df, labels_df, ["quality", "toxic"]).values())


def sampled_segmentations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample three distinct SentencePiece segmentations per document, each verified by decoding."""
    docs_df = read_table(spark, data_dir, "documents")
    return sample_segmentations(docs_df, load_piece_vocabulary(tokenizer_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram model trained on an 80% split.

    `perplexity` excludes a document's own counts, so it is comparable across all documents.
    """
    is_training = F.expr("crc32(string(doc_id)) % 5 != 1")
    scored = score_documents(read_table(spark, data_dir, "documents"), is_training)
    train_tokens = F.lit(scored.training.tokens).cast("long").alias("train_tokens")
    count_cols = ["n_tokens", "n_known", train_tokens]
    perplexity = F.expr("pow(10, -left_out_score / n_tokens) AS perplexity")
    return scored.scores.select(
        "doc_id", "held_out", *count_cols, "base_score", "score", perplexity
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word windows seen in an earlier document, returning word counts and a checksum."""
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated_df = remove_repeated_spans(docs_df, count_as="n_removed")
    return deduplicated_df.withColumn("kept", F.expr(words_sql("text"))).selectExpr(
        "doc_id",
        "size(kept) + n_removed AS n_words",
        "n_removed",
        "sha2(array_join(kept, ' '), 256) AS kept_sha256",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document and how restrictive they are."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's length, repetition and content ratio, and whether to keep it."""
    return evaluate_quality(
        read_table(spark, data_dir, "documents"), train_quality_rules(spark, data_dir)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how many words to take from each document, with source weights cycling over 1, 2, 3."""
    docs_df = read_table(spark, data_dir, "documents")
    plan_df = plan_mix(docs_df, assign_cyclic_weights(docs_df, SOURCE_WEIGHTS))
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality and toxicity probabilities, and whether to keep it.

    Documents have no URL, so `source` is used as the host and `lang` as the site section.
    """
    docs_df = read_table(spark, data_dir, "documents")
    site_cols = (F.col("source"), F.col("lang"))
    return classify_quality(
        docs_df, *site_cols, *train_document_classifiers(spark, data_dir)
    )


def page_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify web page quality and toxicity, using pages in the same host and folder as context."""
    pages_df = read_table(spark, data_dir, "pages")
    return classify_pages(pages_df, *train_document_classifiers(spark, data_dir))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    hex_fingerprint_sql = "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint"
    return groups_df.selectExpr("doc_id", hex_fingerprint_sql, "component_id")


def forest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbours by inner product for every 20th embedding."""
    vectors_df = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_forest(vectors_df), vectors_df.filter("vec_id % 20 = 0"), NUM_NEIGHBOURS
    )


def token_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents' token ids to flat files, then read them back and compute checksums."""
    output = output or new_folder(spark, "tokens")
    encoder = IdEncoder(
        _resolve_tokenizer_path(tokenizer_dir, WORD_TOKENIZER),
        EOS_TOKEN_ID,
        by_word=True,
    )
    write_token_files(read_table(spark, data_dir, "documents"), output, encoder)
    tokens_df = read_token_files(spark, output, packed=True)
    return tokens_df.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text, using a model trained on a 75% split."""
    docs_df = read_table(spark, data_dir, "documents")
    held_out_sql = "crc32(string(doc_id)) % 4 <=> 2"
    predictions_df = identify_languages(
        docs_df, fit_language_identifier(docs_df.filter(f"NOT ({held_out_sql})"))
    )
    return predictions_df.selectExpr(
        "doc_id", f"{held_out_sql} AS held_out", "* EXCEPT (doc_id)"
    )


def _resolve_tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
