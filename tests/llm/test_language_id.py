"""Tests for language identification: subword features, held-out accuracy and calibration."""

import random
import unicodedata
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex

from tablecontext.llm import jobs
from tablecontext.llm.language_id import (
    TrainingConfig,
    fit_language_identifier,
    identify_languages,
)
from tablecontext.llm.subwords import Network, build_subword_bags
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    read_table_rows,
    with_clashing_columns,
    words_of,
)
from tests.support import collect_as_dict, collect_sorted_rows

# Synthetic languages, each defined by a list of syllables.
SYLLABLES = {
    "north": ["ka", "lo", "mi", "tuk", "ran", "ä"],
    "south": ["ba", "de", "zo", "que", "ñi", "ra"],
    "east": ["か", "の", "漢", "字", "し"],
    "unseen": ["жи", "ло", "пра", "ст"],
}


def generate_phrase(language, seed, num_words=30):
    rng = random.Random(seed)
    word_syllables = (
        rng.choices(SYLLABLES[language], k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return ("" if language == "east" else " ").join(map("".join, word_syllables))


def make_labelled_df(spark, counts):
    rows = [
        (generate_phrase(lang, seed), lang)
        for lang, count in counts.items()
        for seed in range(count)
    ]
    return spark.createDataFrame(rows, "text string, lang string")


@pytest.fixture(scope="module")
def made_up_model(spark):
    invalid_df = spark.createDataFrame(
        [(None, "void"), ("1 2", "digits"), ("ka lo", None)]
    )
    docs = make_labelled_df(spark, {"north": 900, "south": 60, "east": 60}).union(
        invalid_df
    )
    return fit_language_identifier(
        with_clashing_columns(docs), TrainingConfig(max_documents=200)
    )


def test_logits_use_mean_of_subword_embeddings():
    def reference_subwords(text):
        words = regex.findall(
            r"[\p{L}\p{M}]+", unicodedata.normalize("NFD", text or "").lower()
        )
        padded = [f" {word} " for word in words]
        ngrams = [
            w[i : i + n]
            for w in padded
            for n in range(1, 5)
            for i in range(len(w) - n + 1)
        ]
        return [ngram for ngram in ngrams if ngram != " "]

    texts = [*EDGE_CASE_TEXTS, "l'été, l'été 2x4"]
    rng = np.random.default_rng(0)
    network = Network(rng.normal(size=(3, 1 << 20)), rng.normal(size=(3, 2)))
    logits, sizes = network.logits(network.bags(pa.array(texts)))
    for text, actual, size in zip(texts, logits, sizes, strict=True):
        bags = build_subword_bags(pa.array([text], pa.string()), 1 << 20)
        spans = [
            bags.buckets[bags.word_offsets[w] : bags.word_offsets[w + 1]]
            for w in bags.words
        ]
        buckets = [bucket for span in spans for bucket in span]
        assert sorted(Counter(buckets).values()) == sorted(
            Counter(reference_subwords(text)).values()
        )
        expected = (
            network.embeddings[:, buckets].sum(axis=1) / max(size, 1) @ network.output
        )
        assert size == len(buckets) and actual == pytest.approx(
            expected - expected.mean()
        )


def test_learns_rare_languages_and_rejects_unknown_ones(spark, made_up_model):
    assert made_up_model.languages == ["east", "north", "south"]
    languages = [language for language in SYLLABLES for _ in range(20)]
    texts = [
        generate_phrase(language, 5000 + i, 60) for i, language in enumerate(languages)
    ]
    predictions = (
        identify_languages(documents(spark, texts), made_up_model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.lang_pred for row in predictions[:60]] == languages[:60]
    assert sum(row.accepted for row in predictions[:60]) >= 54
    assert not any(row.accepted for row in predictions[60:])


def test_handles_edge_cases_and_does_not_truncate_long_texts(spark, made_up_model):
    long_text = (
        f"{generate_phrase('north', 0, 20_000)} {generate_phrase('east', 1, 200_000)}"
    )
    texts = [*EDGE_CASE_TEXTS, "12 345 -- 😀 ́", long_text, long_text]
    docs = with_clashing_columns(
        documents(spark, texts, [*range(len(texts) - 2), None, None])
    )
    predictions = collect_sorted_rows(identify_languages(docs, made_up_model))
    assert [row[0] for row in predictions if row[1:] == ("und", 0.0, False)] == [
        0,
        1,
        2,
        8,
    ]
    assert all(
        1 / 3 <= score <= 1 for _, lang, score, _ in predictions if lang != "und"
    )
    assert [row[:2] for row in predictions[-2:]] == [(None, "east")] * 2
    assert identify_languages(documents(spark, []), made_up_model).isEmpty()


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    model = fit_language_identifier(documents(spark, []))
    assert collect_sorted_rows(
        identify_languages(documents(spark, ["word"]), model)
    ) == [(0, "und", 0, False)]


def test_model_is_invariant_to_duplicates_and_partitioning(spark):
    docs = make_labelled_df(spark, {"north": 30, "south": 30})
    config = TrainingConfig(40, epochs=1)
    duplicated = docs.union(docs).repartition(5)
    expected = fit_language_identifier(docs, config)
    actual = fit_language_identifier(duplicated, config)
    assert np.array_equal(np.hstack(expected.network), np.hstack(actual.network))
    assert expected.calibration == actual.calibration


def test_scores_are_calibrated_on_short_held_out_texts(spark, small_dir):
    model = fit_language_identifier(
        jobs.read_table(spark, small_dir, "documents").filter("doc_id % 4 > 0")
    )
    held_out = [
        row for row in read_table_rows(small_dir, "documents") if row["doc_id"] % 4 == 0
    ]
    texts, labels = zip(
        *[(w, row["lang"]) for row in held_out for w in words_of(row["text"])[:12]]
    )
    predictions = (
        identify_languages(documents(spark, texts), model).orderBy("doc_id").collect()
    )
    correct = np.array(
        [row.lang_pred == lang for row, lang in zip(predictions, labels)]
    )
    scores, accepted = (
        np.array([row[name] for row in predictions]) for name in ("score", "accepted")
    )
    assert scores.mean() == pytest.approx(correct.mean(), abs=0.03)
    assert (
        correct[accepted].mean() > correct.mean() > correct[scores < 0.7].mean() + 0.2
    )


def test_job_is_accurate_on_held_out_documents(spark, small_dir):
    labels = collect_as_dict(
        jobs.read_table(spark, small_dir, "documents"), "doc_id", "lang"
    )
    predictions = jobs.document_languages(spark, small_dir).collect()
    held_out = [row for row in predictions if row.held_out]
    assert (
        len(predictions) == len(labels) and 0.2 < len(held_out) / len(predictions) < 0.3
    )
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) >= 0.98
    assert np.mean([row.accepted for row in held_out]) >= 0.97
