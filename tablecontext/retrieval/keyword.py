"""Keyword retrieval with BM25 (Robertson and Zaragoza, 2009).

Documents have columns `id` and `text`; questions have `question_id` and `question`. If both
also have a `corpus` column, each corpus is searched independently with its own statistics.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tablecontext.operators.frames import broadcast_if_small, lookup_join, union_all
from tablecontext.retrieval.kernels import best_matches
from tablecontext.retrieval.ranking import DEFAULT_TOP_K, SCORE_DECIMALS, get_top_hits
from tablecontext.retrieval.tiles import score_in_tiles
from tablecontext.retrieval.tokens import build_posting_batches
from tablecontext.scratch import SORTED_ROW_WRITE_OPTIONS, materialize, save_table

# Query terms up to this total size are broadcast to the tasks that read the documents.
MAX_BROADCAST_BYTES = 4 << 20

_TERM_KEY = ["corpus", "term"]
# Scoring a posting holds its id, its term and about 100 bytes of numeric data in worker memory. At
# 32 bytes per cost unit, a tile takes about 16 MB regardless of the length of the ids and terms.
_POSTING_COST_EXPR = (
    "(coalesce(octet_length(string(id)), 0) + octet_length(term) + 100) / 32"
)


@dataclass(frozen=True)
class KeywordIndex:
    """Inverted index of `corpus`, `id`, `length`, `term` and the term's `occurrences` per document.

    Every document also has a sentinel row with an empty term. It records the length even for a
    document without terms, so the whole index can be built in one pass over the texts.
    """

    entries: DataFrame

    @classmethod
    def build(cls, documents: DataFrame, path: str) -> KeywordIndex:
        """Build and save a full-text index in a single pass without a shuffle."""
        return cls(
            save_table(
                build_postings(documents, "id", "text"),
                path,
                layout=SORTED_ROW_WRITE_OPTIONS,
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> KeywordIndex:
        return cls(spark.read.parquet(path))

    def lengths(self) -> DataFrame:
        """Return each document's term count, including repeated terms."""
        return self.entries.filter("term = ''").select("corpus", "id", "length")

    def postings(self) -> DataFrame:
        return self.entries.filter("term != ''")

    def vocabulary(self) -> DataFrame:
        """Return each term's `document_count`, total `occurrences` and per-document maximum."""
        return (
            self.postings()
            .groupBy(*_TERM_KEY)
            .agg(
                F.count("*").alias("document_count"),
                F.sum("occurrences").alias("occurrences"),
                F.max("occurrences").alias("max_occurrences"),
            )
        )

    def search(self, questions: DataFrame, hits: int = DEFAULT_TOP_K) -> DataFrame:
        """Return the top documents per question as `question_id`, `id`, `score` and `hit_rank`."""
        query_terms = extract_query_terms(questions)
        distinct_terms = broadcast_if_small(query_terms.select(*_TERM_KEY).distinct())
        postings = materialize(
            self.entries.join(distinct_terms, _TERM_KEY, "left_semi")
        )
        return _rank(postings, self.lengths(), query_terms, hits)

    def search_each(
        self, question_sets: Sequence[DataFrame], hits: int = DEFAULT_TOP_K
    ) -> list[DataFrame]:
        """Run `search` for several question sets, reading and shuffling the postings only once.

        A `question_id` is a string or an integer, and only needs to be unique within its set.
        """
        tagged_questions = union_all(
            questions.withColumn(
                "question_id", F.expr(f"'{set_index}:' || string(question_id)")
            )
            for set_index, questions in enumerate(question_sets)
        )
        results = materialize(self.search(tagged_questions, hits))
        id_parts = F.split("question_id", ":", 2)
        id_types = [
            questions.schema["question_id"].dataType for questions in question_sets
        ]
        return [
            results.filter(id_parts[0] == str(set_index)).withColumn(
                "question_id", id_parts[1].try_cast(id_type)
            )
            for set_index, id_type in enumerate(id_types)
        ]


def keyword_search(
    documents: DataFrame, questions: DataFrame, hits: int = DEFAULT_TOP_K
) -> DataFrame:
    """Run a one-off `KeywordIndex.search`, indexing only the query terms if they fit a broadcast."""
    query_terms = extract_query_terms(questions)
    term_filter = None
    if (
        query_terms.selectExpr("coalesce(sum(octet_length(term)), 0)").first()[0]
        <= MAX_BROADCAST_BYTES
    ):
        term_filter = query_terms.select("term").toArrow()["term"].unique()
    index = KeywordIndex(
        materialize(build_postings(documents, "id", "text", term_filter))
    )
    return _rank(index.postings(), index.lengths(), query_terms, hits)


def extract_query_terms(questions: DataFrame) -> DataFrame:
    """Return the distinct terms of each question as `question_id`, `corpus` and `term`."""
    entries = build_postings(questions, "question_id", "question")
    return materialize(entries.filter("term != ''").select("question_id", *_TERM_KEY))


def build_postings(
    rows: DataFrame, key: str, text: str, wanted: pa.Array | None = None
) -> DataFrame:
    """Build `KeywordIndex` entries from the `text` column, optionally only for `wanted` terms."""
    corpus_expr = "corpus" if "corpus" in rows.columns else "0 AS corpus"
    texts = rows.selectExpr(corpus_expr, key, f"{text} AS text")
    term_schema = DataType.fromDDL("length bigint, term string, occurrences bigint")
    schema = StructType([*texts.schema.fields[:2], *term_schema.fields]).toNullable()
    broadcast_terms = rows.sparkSession.sparkContext.broadcast(wanted)
    return texts.mapInArrow(
        lambda batches: build_posting_batches(batches, broadcast_terms.value), schema
    )


def _rank(
    postings: DataFrame, lengths: DataFrame, asked: DataFrame, hits: int
) -> DataFrame:
    """Rank by BM25, joining statistics to the query terms, which are far fewer than the postings."""
    corpus_stats = lengths.groupBy("corpus").agg(
        F.count("*").alias("documents"), F.avg("length").alias("mean_length")
    )
    doc_frequencies = postings.groupBy(*_TERM_KEY).agg(F.count("*").alias("holders"))
    idf_expr = "ln(1 + (documents - holders + 0.5D) / (holders + 0.5D)) AS rarity"
    terms_with_stats = lookup_join(
        lookup_join(asked, doc_frequencies, _TERM_KEY), corpus_stats, "corpus"
    )
    probes = materialize(
        terms_with_stats.selectExpr("question_id", *_TERM_KEY, idf_expr, "mean_length")
    )
    score_fn = partial(best_matches, hits=hits, decimals=SCORE_DECIMALS)
    scored = score_in_tiles(
        postings,
        probes,
        "corpus",
        "1",
        score_fn,
        meet_on="term",
        record_cost=_POSTING_COST_EXPR,
    )
    return get_top_hits(scored, hits)
