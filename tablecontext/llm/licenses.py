"""Detect licence statements by Dice similarity of word bigrams, using only built-in SQL.

The scan is a single projection. Templates are embedded in the query plan as literals, so no
shuffle is needed.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tablecontext.functions.sql import literal, string_array
from tablecontext.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    CATEGORIES,
    NEGATION_BIGRAMS,
    TEMPLATES,
    LicenseTemplate,
)

MIN_DICE_SIMILARITY = 0.8

_WORD_PATTERN = r"[\p{L}\p{N}]+"
# Lines with no words, such as a lone asterisk in a block comment, separate paragraphs.
_PARAGRAPH_BREAK = r"\n[^\p{L}\p{N}]*\n"
# A pipe counts as a sentence delimiter because it separates the items in page footers.
_SENTENCE_BREAK = r"[.!?|]\s"
# Matches a copyright year and holder followed by a licence notice in the same sentence.
_COPYRIGHT_CLAIM = (
    r"(?:copyright|©) [(c)© ]{0,5}\d{4}[^.|\n]{0,200}?"
    r"(?=all rights reserved|(?:licensed|released|distributed|available) under)"
)
# Matches an SPDX tag, or its remainder after the previous match, up to the next `OR` or `AND`.
_SPDX_TAG = "spdx-license-identifier:"
_SPDX_OPERAND = (
    rf"((?:{_SPDX_TAG}|\G(?!\A))[ (]*[\w.+-]+(?: with [\w.-]+)?\)*) (?:or|and) "
)
_TEMPLATE_INDEX_SCHEMA = "license string, category string, fewest int, most int, bigrams array<long>, naming array<long>"
_ROUNDING_TOLERANCE = 1e-9


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_dice: float = MIN_DICE_SIMILARITY,
) -> DataFrame:
    """Match each document's sentences, lines, paragraphs and full text against the templates.

    Case, punctuation and line wrapping are ignored, and a copyright claim is treated as a separate
    sentence. A passage matches its most similar template if the Dice coefficient of their distinct
    bigrams is at least `min_dice`. This threshold bounds the ratio of their sizes, so templates
    outside the bounds are skipped. A template is also skipped if the passage lacks its licence
    name and version, or contains a negation such as "not licensed". A licence grant overrides
    "All rights reserved".

    Returns one row per input row, including duplicates, with `doc_id`, the best `license` and its
    `dice` score, all matched `licenses`, and the most restrictive `category` among them. Ties go
    to the longer template, then to the name that sorts last. If nothing matches, as for null or
    empty text, `licenses` is empty and the other result columns are null. Extra columns are
    ignored, empty input returns no rows, and texts of any length are scanned in full in linear time.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    min_size_ratio = min_dice / (2 - min_dice) - _ROUNDING_TOLERANCE
    template_index = _build_template_index(docs.sparkSession, templates, min_size_ratio)
    known_bigrams = ", ".join(
        f"{bigram}L"
        for bigram in sorted({b for t in template_index for b in t["bigrams"]})
    )
    negations = ", ".join(
        f"{bigram}L"
        for (bigram,) in _collect_bigram_sets(docs.sparkSession, NEGATION_BIGRAMS)
    )
    index_sql = f"from_json({literal(json.dumps(template_index))}, 'array<struct<{_TEMPLATE_INDEX_SCHEMA}>>')"
    sentences = f"transform(split(line, {literal(_SENTENCE_BREAK)}), part -> {_tokenize('part')})"
    lines = rf"transform(split(paragraph, '\n'), line -> {sentences})"
    paragraphs = f"split({_normalise_text('text')}, {literal(_PARAGRAPH_BREAK)})"
    passages = """flatten(flatten(paragraphs))
        || transform(filter(flatten(paragraphs), line -> size(line) > 1), line -> flatten(line))
        || transform(filter(paragraphs, lines -> size(lines) > 1), lines -> flatten(flatten(lines)))
        || IF(size(paragraphs) > 1, array(flatten(flatten(flatten(paragraphs)))), array())"""
    # The size ratio is also a lower bound on the fraction of a passage's bigrams found in any template.
    is_candidate = f"""size(own) BETWEEN 1 AND {max(template["most"] for template in template_index)}
        AND size(filter(own, bigram -> bigram IN ({known_bigrams}))) >= {min_size_ratio}D * size(own)"""
    best_match = f"""array_max(transform(
        filter({index_sql}, t -> size(own) BETWEEN t.fewest AND t.most
            AND forall(t.naming, bigram -> array_contains(own, bigram))
            AND forall(own, b -> b NOT IN ({negations}) OR array_contains(t.bigrams, b))),
        t -> struct(
            2 * size(array_intersect(own, t.bigrams)) / (size(own) + size(t.bigrams)) AS dice,
            size(t.bigrams) AS length, t.license AS license, t.category AS category)))"""
    candidates = f"filter(transform({passages}, words -> {_hash_bigrams('words')}), own -> {is_candidate})"
    matches = f"filter(transform({candidates}, own -> {best_match}), best -> best.dice >= {min_dice}D)"
    grants = f"filter(matches, found -> found.license != '{ALL_RIGHTS_RESERVED}')"
    categories = f"array_intersect({string_array(CATEGORIES)}, matches.category)"
    return (
        docs.selectExpr(
            "doc_id", f"transform({paragraphs}, paragraph -> {lines}) AS paragraphs"
        )
        .selectExpr("doc_id", f"{matches} AS matches")
        .selectExpr("doc_id", f"IF(size({grants}) > 0, {grants}, matches) AS matches")
        .selectExpr(
            "doc_id",
            "array_max(matches).license AS license",
            "array_max(matches).dice AS dice",
            "array_sort(array_distinct(matches.license)) AS licenses",
            f"try_element_at({categories}, -1) AS category",
        )
    )


def _build_template_index(
    spark: SparkSession, templates: Sequence[LicenseTemplate], min_size_ratio: float
) -> list[dict]:
    """Return each template's bigrams, required identifying bigrams and passage size bounds."""
    names = list({name for template in templates for name in template.naming})
    bigrams_by_name = dict(zip(names, _collect_bigram_sets(spark, names)))
    bigram_sets = _collect_bigram_sets(spark, [template.text for template in templates])
    if not bigram_sets or not all(bigram_sets):
        raise ValueError("there must be templates, and each needs at least two words")
    return [
        {
            "license": template.license,
            "category": template.category,
            "fewest": math.ceil(len(bigrams) * min_size_ratio),
            "most": math.floor(len(bigrams) / min_size_ratio),
            "bigrams": bigrams,
            "naming": [
                bigram for name in template.naming for bigram in bigrams_by_name[name]
            ],
        }
        for template, bigrams in zip(templates, bigram_sets)
    ]


def _collect_bigram_sets(spark: SparkSession, texts: Sequence[str]) -> list[list[int]]:
    """Collect each text's bigram hashes, using the same SQL that is applied to documents."""
    tokenized = f"transform({string_array(texts)}, text -> {_tokenize(_normalise_text('text'))})"
    return spark.sql(
        f"SELECT transform({tokenized}, words -> {_hash_bigrams('words')})"
    ).first()[0]


def _normalise_text(text_expr: str) -> str:
    lowercased = f"replace(lower(coalesce({text_expr}, '')), 'licence', 'license')"
    expanded_tags = (
        f"regexp_replace(low, {literal(_SPDX_OPERAND)}, '$1 | {_SPDX_TAG} ')"
    )
    expanded_text = f"transform(array({lowercased}), low -> IF(contains(low, '{_SPDX_TAG}'), {expanded_tags}, low))[0]"
    return f"regexp_replace({expanded_text}, {literal(_COPYRIGHT_CLAIM)}, '$0| ')"


def _tokenize(text_expr: str) -> str:
    return f"regexp_extract_all({text_expr}, {literal(_WORD_PATTERN)}, 0)"


def _hash_bigrams(words_expr: str) -> str:
    next_words = f"slice({words_expr}, 2, size({words_expr}))"
    return f"array_distinct(transform({next_words}, (word, i) -> xxhash64({words_expr}[i], word)))"
