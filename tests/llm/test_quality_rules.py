"""Test the CRF against brute-force enumeration and the quality rules against reference counts."""

from collections import Counter
from itertools import pairwise, product
from textwrap import fill

import numpy as np
import pytest

from tablecontext.llm import jobs
from tablecontext.llm.crf import LinearChainCRF
from tablecontext.llm.quality_rules import (
    PRIOR_MODEL,
    QualityRules,
    drop_low_quality,
    fit_line_model,
    evaluate_quality,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    read_table_rows,
    with_clashing_columns,
    words_of,
)
from tests.support import collect_sorted_rows

RNG = np.random.default_rng(0)
MODEL = LinearChainCRF(RNG.normal(size=3), RNG.normal(size=(2, 2)) * 2)
OFFSETS = np.array([0, 1, 1, 8, 12])
FEATURES = RNG.normal(size=(12, 3))
# A synthetic site navigation menu.
NAV_MENU_TEXT = "\n".join(
    f"Home | Page {n} | Log in {n} | Cart {n} | Help {n}" for n in range(6)
)


def score_all_labellings(start, end):
    scores = FEATURES[start:end] @ MODEL.emission
    return {
        labels: scores @ labels
        + sum(MODEL.transition[pair] for pair in pairwise(labels))
        for labels in product((0, 1), repeat=end - start)
    }


def measures(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for i in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_viterbi_finds_the_best_labelling():
    all_scores = [score_all_labellings(*span) for span in pairwise(OFFSETS)]
    best_labels = [
        label for scores in all_scores for label in max(scores, key=scores.get)
    ]
    assert (
        MODEL.decode(FEATURES, OFFSETS).tolist()
        == best_labels
        != list(FEATURES @ MODEL.emission > 0)
    )


@pytest.mark.parametrize(
    "transition", [[[2, -1], [0, 3]], [[-2, 1], [2, -1]], [[0, 0], [0, 0]]]
)
def test_decoding_long_sequences_with_ties_matches_sequential_viterbi(transition):
    model = LinearChainCRF(np.ones(1), np.array(transition, float))
    offsets = np.array([0, 3, 3, 9000])
    features = np.random.default_rng(1).integers(-4, 4, (9000, 1))
    expected = []
    for scores in (features[:3, 0], features[3:, 0]):
        best_scores = np.array([0, scores[0]])
        backpointers = []
        for score in scores[1:]:
            path_scores = best_scores[:, None] + model.transition
            backpointers.append(path_scores.argmax(axis=0))
            best_scores = path_scores.max(axis=0) + (0, score)
        labels = [best_scores.argmax()]
        for pointers in reversed(backpointers):
            labels.append(pointers[labels[-1]])
        expected += reversed(labels)
    assert model.decode(features, offsets).tolist() == expected
    assert model.decode(features[:0], offsets[:1]).tolist() == []


def test_text_with_many_lines_is_evaluated_in_full(spark):
    text = "\n".join(f"w{i}" for i in range(200_000))
    (row,) = evaluate_quality(documents(spark, [text])).collect()
    assert (row.n_words, row.n_dup_lines, row.base_failed) == (200_000, 0, False)


def test_loss_matches_brute_force_and_gradient_matches_finite_differences():
    labels, expected = np.arange(12) % 3 // 2, 0
    for start, end in pairwise(OFFSETS):
        scores = score_all_labellings(start, end)
        expected += (
            np.logaddexp.reduce([*scores.values()]) - scores[tuple(labels[start:end])]
        )
    loss, gradient = MODEL.loss(FEATURES, OFFSETS, labels)
    assert loss == pytest.approx(expected)
    for step, derivative in zip(1e-6 * np.eye(7), np.append(*gradient)):
        perturbed_model = LinearChainCRF(
            MODEL.emission + step[:3], MODEL.transition + step[3:].reshape(2, 2)
        )
        loss_delta = perturbed_model.loss(FEATURES, OFFSETS, labels)[0] - loss
        assert loss_delta / 1e-6 == pytest.approx(derivative, abs=1e-3)


def test_metrics_match_reference_for_edge_case_and_long_texts(spark):
    repeated_phrase = "p q r s t p q r s t "
    texts = [
        *EDGE_CASE_TEXTS,
        "a\n\n \na\na \n \n<a>",
        repeated_phrase + generate_prose(0, 40),
        repeated_phrase + generate_prose(0, 39),
        NAV_MENU_TEXT,
    ]
    texts += [generate_prose(1, 50_000), "u v w", "x y", "u v w x y"]
    docs = with_clashing_columns(documents(spark, texts)).coalesce(1)
    assert [row[1:7] for row in collect_sorted_rows(evaluate_quality(docs))] == list(
        map(measures, texts)
    )


def test_content_ratio_determines_whether_document_is_kept(spark):
    texts = [
        f"{NAV_MENU_TEXT}\n\n{generate_prose(0, 200)}",
        f"{NAV_MENU_TEXT}\n\n{generate_prose(0, 20)}",
    ]
    quality_df = evaluate_quality(documents(spark, texts))
    assert collect_sorted_rows(
        quality_df, "doc_id", "base_failed", "kept", "boilerplate_lines"
    ) == [
        (0, False, True, [1, 2, 3, 4, 5, 6]),
        (1, False, False, [1, 2, 3, 4, 5, 6]),
    ]


def test_filtering_preserves_columns_and_duplicate_rows(spark):
    texts = [
        generate_prose(0),
        generate_prose(0),
        generate_prose(1),
        NAV_MENU_TEXT,
        None,
    ]
    docs = with_clashing_columns(documents(spark, texts, [1, 1, None, 2, 3]))
    assert drop_low_quality(docs).collect() == docs.collect()[:3]


def test_empty_input_falls_back_to_prior_model(spark):
    empty_df = documents(spark, [])
    assert (
        fit_line_model(empty_df, empty_df.selectExpr("doc_id", "1 AS quality"))
        is PRIOR_MODEL
    )
    assert evaluate_quality(empty_df).isEmpty()


def test_trained_model_classifies_held_out_documents(spark, small_dir):
    docs, labels = (
        jobs.read_table(spark, small_dir, name) for name in ("documents", "labels")
    )
    model = fit_line_model(docs, labels.filter("doc_id % 2 = 0"))
    holdout_df = evaluate_quality(docs, QualityRules(model)).join(
        labels.filter("doc_id % 2 = 1"), "doc_id"
    )
    confusion_matrix = Counter(
        collect_sorted_rows(holdout_df.filter("NOT base_failed"), "quality", "kept")
    )
    assert confusion_matrix[1, True] > 50 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 5 * confusion_matrix[0, True]


def test_trained_model_keeps_prose_regardless_of_layout(spark, small_dir):
    unpunctuated = generate_prose(0, 200).lower().replace(".", "")
    texts = [
        generate_prose(1, 12),
        generate_prose(2).replace(". ", ".\n"),
        " ".join(unpunctuated.split()),
        fill(unpunctuated, 45),
    ]
    filtered_df = drop_low_quality(
        documents(spark, texts), jobs.train_quality_rules(spark, small_dir)
    )
    assert filtered_df.count() == len(texts)


def test_job_computes_metrics_for_every_document(spark, tiny_dir):
    rows = read_table_rows(tiny_dir, "documents")
    expected = [(row["doc_id"], *measures(row["text"])) for row in rows]
    assert [
        row[:7] for row in collect_sorted_rows(jobs.quality_rules(spark, tiny_dir))
    ] == sorted(expected)
