"""Spelling correction for questions, based on the vocabulary of a corpus.

Comparing every unknown word with every term would require a cross join. Instead, each term is
indexed by its single-character deletions and their positions (Mor and Fraenkel, 1982). A word is
one edit from a term if and only if one of its few variants matches such an entry, so an equi-join
finds all matches with no verification step. Only the most frequent term per join key is kept,
which makes the join many-to-one regardless of how dense the vocabulary is.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecontext.operators.frames import broadcast_if_small
from tablecontext.retrieval.keyword import KeywordIndex
from tablecontext.retrieval.tokens import split_terms
from tablecontext.scratch import materialize, save_table

# Shorter words are within one edit of too many other words.
MIN_CORRECTABLE_LENGTH = 3

# Terms contain only letters and numbers, so any non-numeric character is a letter.
_NUMBER_PATTERN = r"r'\p{N}'"
_MOST_FREQUENT_TERM_EXPR = "min_by(term, struct(-document_count, term))"


@dataclass(frozen=True)
class CorrectionResult:
    """Corrected `questions` and the `replacements` applied, as `term` and `replacement` pairs.

    `questions` has one row per `question_id` with at least one term. `question` holds its terms in
    order, joined by single spaces, and `corrections` counts the terms that were replaced.
    """

    questions: DataFrame
    replacements: DataFrame


@dataclass(frozen=True)
class SpellingIndex:
    """Deletion index mapping each `variant` and `gap` to the `term` with the top `document_count`.

    The variant is the term with the code point at 1-based position `gap` removed, or the
    unchanged term if `gap` is 0.
    """

    entries: DataFrame

    @classmethod
    def build(cls, index: KeywordIndex, path: str) -> SpellingIndex:
        """Build and save the index for a single corpus.

        Terms with two or more digits are skipped, as no all-letter word is one edit from them.
        """
        eligible_postings = index.postings().filter(
            f"regexp_count(term, {_NUMBER_PATTERN}) < 2"
        )
        terms = eligible_postings.groupBy("term").agg(
            F.count("*").alias("document_count")
        )
        variants_expr = f"array({_variant_expr('term')}) || {_map_positions_expr(_variant_expr(_delete_char_expr('at'), 'at'))}"
        entries = (
            terms.selectExpr("*", f"inline({variants_expr})")
            .groupBy("variant", "gap")
            .agg(
                F.expr(f"{_MOST_FREQUENT_TERM_EXPR} AS term"),
                F.expr("max(document_count) AS document_count"),
            )
        )
        return cls(save_table(entries, path))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SpellingIndex:
        return cls(spark.read.parquet(path))

    def replacements(self, words: DataFrame) -> DataFrame:
        """Find a `replacement` for each out-of-vocabulary, all-letter `term` that is long enough.

        The replacement is the most frequent term one insertion, deletion, substitution or adjacent
        transposition away, with ties broken by code point order. Words with no match are omitted.
        """
        (max_term_length,) = self.entries.selectExpr("coalesce(max(gap), 0)").first()
        length_filter = (
            f"length(term) BETWEEN {MIN_CORRECTABLE_LENGTH} AND {max_term_length + 1}"
        )
        eligible_words = (
            words.filter(f"{length_filter} AND NOT term RLIKE {_NUMBER_PATTERN}")
            .select("term")
            .distinct()
        )
        edit_exprs = [
            _variant_expr(_delete_char_expr("at")),
            _variant_expr(_delete_char_expr("at"), "at"),
            _variant_expr("term", "at"),
            _variant_expr("term", "at + 1"),
            # At the last position the transposition is a no-op, so it looks up the word itself.
            _variant_expr("overlay(term, reverse(substr(term, at, 2)), at)"),
        ]
        variants_expr = (
            f"array_distinct({' || '.join(map(_map_positions_expr, edit_exprs))})"
        )
        probes = broadcast_if_small(
            eligible_words.selectExpr("term AS word", f"inline({variants_expr})")
        )
        return (
            self.entries.join(probes, ["variant", "gap"])
            .groupBy("word")
            .agg(
                F.expr(f"{_MOST_FREQUENT_TERM_EXPR} AS replacement"),
                F.expr("bool_or(term = word) AS is_known"),
            )
            .filter("NOT is_known")
            .selectExpr("word AS term", "replacement")
        )

    def correct(self, questions: DataFrame) -> CorrectionResult:
        """Replace misspelled terms in each `question`, looking up each distinct word only once."""
        tokens = F.arrow_udf(split_terms, "array<string>")("question")
        terms = questions.select(
            "question_id", F.posexplode_outer(tokens).alias("at", "term")
        )
        terms = materialize(terms.filter("term != ''"))
        replacements = broadcast_if_small(self.replacements(terms))
        ordered_terms_expr = "sort_array(collect_list(struct(at, coalesce(replacement, term) AS term))).term"
        corrected = (
            terms.join(replacements, "term", "left")
            .groupBy("question_id")
            .agg(
                F.expr(f"array_join({ordered_terms_expr}, ' ') AS question"),
                F.expr("int(count(replacement)) AS corrections"),
            )
        )
        return CorrectionResult(corrected, replacements)


def _variant_expr(text: str, gap: str = "0") -> str:
    return f"struct({text} AS variant, {gap} AS gap)"


def _delete_char_expr(position: str) -> str:
    return f"overlay(term, '', {position}, 1)"


def _map_positions_expr(variant: str) -> str:
    return f"transform(sequence(1, length(term)), at -> {variant})"
