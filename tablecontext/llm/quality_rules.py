"""Quality filters on text length, repetition and the ratio of content to boilerplate.

A conditional random field labels each line as content or boilerplate from its own features and its
neighbours' labels, so a short line inside an article is kept and one inside a menu is not.
Each text is evaluated independently, so evaluation is a single pass with no shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecontext.llm.arrays import (
    list_array,
    sizes_to_offsets,
    offsets_to_row_indices,
    row_sums,
)
from tablecontext.llm.crf import LinearChainCRF
from tablecontext.llm.hashing import combine_hashes, hash_spans, window_hashes
from tablecontext.llm.learning import sample_labelled_documents
from tablecontext.llm.steps import select_texts
from tablecontext.llm.words import (
    Lines,
    Words,
    split_lines,
    split_words,
    rebatch_by_text_size,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
MAX_TRAINING_DOCUMENTS = 2_000
MAX_TRAINING_LINES = 50_000

# Line feature weights before training; positive values favour content. All features are of order 1
# in their relevant range, so that training can adjust every weight equally.
PRIOR_WEIGHTS = {
    "constant": -1.5,
    "log_words": 1.2,
    "share_of_longest": 2.0,
    "is_fragment": -1.0,
    "stutter_share": -16.0,
    "symbols_per_word": -12.0,
    "exclamations_per_word": -4.0,
    "capital_share": -8.0,
    "digit_share": -6.0,
    "is_repeat": -6.0,
    "is_first": -0.3,
    "is_last": -0.3,
}
PRIOR_MODEL = LinearChainCRF(
    np.array([*PRIOR_WEIGHTS.values()]), np.array([[0.5, -0.5], [-0.5, 0.5]])
)

_LONG_LINE_WORDS = 40
_FRAGMENT_WORDS = 5
_TEMPLATE_TEXTS = 3
_REPORT_SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
    "n_repeat_words long, base_failed boolean, kept boolean, content_share double, "
    "boilerplate_lines array<int>"
)


class QualityRules(NamedTuple):
    """The thresholds a text must meet, and the model that classifies its lines."""

    model: LinearChainCRF = PRIOR_MODEL
    min_words: int = 10
    max_repeat_percent: int = 20
    min_content_share: float = 0.5


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return `doc_id`, quality metrics and a pass/fail result for each row, including duplicates.

    `word_chars` counts the code points in words, `n_symbols` those among `SYMBOLS`, `n_dup_lines`
    the lines equal to an earlier one, and `n_repeat_words` the words in any 5-gram that occurs more
    than once in the text. `base_failed` means too few words or too many repeated ones. A text is
    `kept` if it passes those checks and `content_share`, the fraction of its words on content
    lines, meets the minimum. `boilerplate_lines` lists the 1-based numbers of the other lines.

    A null or blank text has 0 for every metric and is not kept. Other columns are ignored, and an
    empty table gives no rows. Texts are never truncated; one with n lines takes O(n log n) time.
    """

    def evaluate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **_evaluate_texts(batch["text"], rules)}
            )

    return select_texts(docs).mapInArrow(evaluate_batches, _REPORT_SCHEMA)


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that `evaluate_quality` marks as `kept`, with all columns unchanged."""

    def filter_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            yield batch.filter(_evaluate_texts(batch["text"], rules)["kept"])

    return docs.mapInArrow(filter_batches, docs.schema)


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_lines: int = MAX_TRAINING_LINES,
) -> LinearChainCRF:
    """Train the line classifier on at most `max_lines` lines of `max_documents` labelled texts.

    `labels` holds `doc_id` and a document-level `quality` of 0 or 1. A line is labelled as
    boilerplate if its document has quality 0, if it duplicates an earlier line, or if it is a
    template line: one that occurs in three or more sampled texts, within a text that is mostly
    original. Returns `PRIOR_MODEL` if there is no labelled text.
    """
    sample = sample_labelled_documents(docs, labels, ["quality"], max_documents)
    schema = "key long, number long, quality int, line long, words long, features array<double>"
    lines = sample.withColumn("key", F.xxhash64("text")).mapInArrow(
        _extract_line_features, schema
    )
    lines = lines.orderBy("key", "number").limit(max_lines).toArrow()
    if not len(lines):
        return PRIOR_MODEL
    features = (
        lines["features"].combine_chunks().flatten().to_numpy().reshape(len(lines), -1)
    )
    offsets = sizes_to_offsets(np.unique(lines["key"], return_counts=True)[1])
    is_repeat = features[:, list(PRIOR_WEIGHTS).index("is_repeat")] > 0
    line_ids = np.unique(lines["line"], return_inverse=True)[1]
    word_counts = lines["words"].to_numpy()
    is_shared = np.bincount(line_ids, ~is_repeat)[line_ids] >= _TEMPLATE_TEXTS
    is_original = 2 * row_sums(word_counts * is_shared, offsets) < row_sums(
        word_counts, offsets
    )
    is_template = is_shared & is_original[offsets_to_row_indices(offsets)]
    is_content = (lines["quality"].to_numpy() > 0) & ~is_repeat & ~is_template
    return PRIOR_MODEL.fitted_to(features, offsets, is_content.astype(np.int64))


def _evaluate_texts(texts: pa.Array, rules: QualityRules) -> dict:
    words = split_words(texts)
    hashes, lines = words.hashes(), split_lines(words)
    symbol_counts = lines.tally(SYMBOLS)
    is_repeat = lines.repeats()
    features = _compute_line_features(words, hashes, lines, symbol_counts, is_repeat)
    is_content = rules.model.decode(features, lines.offsets) > 0
    content_share = lines.per_text(lines.word_counts * is_content) / np.maximum(
        words.counts, 1
    )
    n_repeat_words = _count_repeated_words(words, hashes)
    too_repetitive = 100 * n_repeat_words > rules.max_repeat_percent * words.counts
    base_failed = (words.counts < rules.min_words) | too_repetitive
    continuation_bytes = lines.per_text(lines.tally(bytes(range(0x80, 0xC0))))
    boilerplate_lines = lines.numbers[~is_content].astype(np.int32)
    return {
        "n_words": words.counts,
        "word_chars": row_sums(words.ends - words.starts, words.offsets)
        - continuation_bytes,
        "n_symbols": lines.per_text(symbol_counts),
        "n_dup_lines": lines.per_text(is_repeat),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & (content_share >= rules.min_content_share),
        "content_share": content_share,
        "boilerplate_lines": list_array(
            sizes_to_offsets(lines.per_text(~is_content)), boilerplate_lines
        ),
    }


def _count_repeated_words(words: Words, hashes: np.ndarray) -> np.ndarray:
    starts = np.flatnonzero(words.remaining() >= REPEAT_WINDOW)
    keys = combine_hashes(
        window_hashes(hashes, REPEAT_WINDOW), offsets_to_row_indices(words.offsets)
    )[starts]
    order = np.argsort(keys)
    duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
    is_repeated = np.zeros(len(words.starts), bool)
    is_repeated[
        starts[order[np.append(duplicates, duplicates + 1)], None]
        + np.arange(REPEAT_WINDOW)
    ] = True
    return row_sums(is_repeated, words.offsets)


def _compute_line_features(
    words: Words,
    hashes: np.ndarray,
    lines: Lines,
    symbol_counts: np.ndarray,
    is_repeat: np.ndarray,
) -> np.ndarray:
    byte_counts = lines.ends - lines.starts
    text_ids = offsets_to_row_indices(lines.offsets)
    rows = np.arange(len(is_repeat))
    word_offsets = sizes_to_offsets(lines.word_counts)
    repeats_prev_word = hashes == np.roll(hashes, 1)
    repeats_prev_word[word_offsets[:-1]] = False
    last_bytes = words.data[words.ends[word_offsets[1:] - 1] - 1]
    is_first = rows == lines.offsets[text_ids]
    is_last = rows + 1 == lines.offsets[text_ids + 1]
    max_line_words = np.zeros(len(words.counts), np.int64)
    np.maximum.at(max_line_words, text_ids, lines.word_counts)
    features = {
        "constant": np.ones(len(rows)),
        "log_words": np.log(np.minimum(lines.word_counts, _LONG_LINE_WORDS)),
        "share_of_longest": lines.word_counts / max_line_words[text_ids],
        "is_fragment": (lines.word_counts <= _FRAGMENT_WORDS)
        & ~np.isin(last_bytes, list(b'.?!"')),
        "stutter_share": row_sums(repeats_prev_word, word_offsets) / lines.word_counts,
        "symbols_per_word": symbol_counts / lines.word_counts,
        "exclamations_per_word": lines.tally(b"!") / lines.word_counts,
        "capital_share": lines.tally(string.ascii_uppercase.encode()) / byte_counts,
        "digit_share": lines.tally(string.digits.encode()) / byte_counts,
        "is_repeat": is_repeat,
        "is_first": is_first & ~is_last,
        "is_last": is_last & ~is_first,
    }
    return np.column_stack([features[name] for name in PRIOR_WEIGHTS])


def _extract_line_features(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        words = split_words(batch["text"])
        lines = split_lines(words)
        features = _compute_line_features(
            words, words.hashes(), lines, lines.tally(SYMBOLS), lines.repeats()
        )
        feature_offsets = np.arange(len(features) + 1) * features.shape[1]
        yield pa.record_batch(
            {
                "key": batch["key"].take(offsets_to_row_indices(lines.offsets)),
                "number": lines.numbers,
                "quality": batch["quality"].take(offsets_to_row_indices(lines.offsets)),
                "line": hash_spans(lines.data, lines.starts, lines.ends).view(np.int64),
                "words": lines.word_counts,
                "features": list_array(feature_offsets, features.ravel()),
            }
        )
