"""Compare spelling corrections from the deletion index with a brute-force reference."""

import random
from collections import Counter

from tablecontext.operators.frames import create_local_df
from tablecontext.retrieval.keyword import KeywordIndex
from tablecontext.retrieval.spelling import SpellingIndex
from tests.support import get_physical_plan, collect_sorted_rows

# A small alphabet gives a dense vocabulary with many ties. Includes a digit and a non-BMP character.
ALPHABET = "abcé𐐨7"


def reference_correction(word, doc_freqs):
    if word in doc_freqs or len(word) < 3 or not word.isalpha():
        return word
    splits = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    edits = {
        a + c + b[skip:] for a, b in splits for c in [*ALPHABET, ""] for skip in (0, 1)
    }
    edits |= {a + b[:2][::-1] + b[2:] for a, b in splits}
    return min(
        edits & doc_freqs.keys(),
        key=lambda term: (-doc_freqs[term], term),
        default=word,
    )


def test_corrections_match_brute_force_without_cross_join(spark, tmp_path):
    rng = random.Random(0)

    def generate_words(count):
        return [
            "".join(rng.choices(ALPHABET, k=rng.randint(1, 6))) for _ in range(count)
        ]

    texts = [generate_words(8) for _ in range(60)]
    documents = create_local_df(
        spark, enumerate(map(" ".join, texts)), "id long, text string"
    )
    SpellingIndex.build(
        KeywordIndex.build(documents, f"{tmp_path}/terms"), f"{tmp_path}/spellings"
    )
    index = SpellingIndex.load(spark, f"{tmp_path}/spellings")
    question_terms = [generate_words(5) * 2 for _ in range(200)] + [["a" * 100_000]]
    raw_questions = [
        *(f"¿{', '.join(terms).upper()}?" for terms in question_terms),
        "?!",
        None,
    ]
    questions = create_local_df(
        spark, enumerate(raw_questions), "question_id long, question string"
    )
    corrected = index.correct(questions)

    doc_freqs = Counter(term for text in texts for term in set(text))
    corrections = {
        w: reference_correction(w, doc_freqs) if len(w) < 9 else w
        for terms in question_terms
        for w in terms
    }
    assert collect_sorted_rows(corrected.questions) == [
        (
            i,
            " ".join(map(corrections.get, terms)),
            sum(corrections[word] != word for word in terms),
        )
        for i, terms in enumerate(question_terms)
    ]
    expected_replacements = sorted(
        (word, term) for word, term in corrections.items() if word != term
    )
    assert (
        collect_sorted_rows(corrected.replacements) == expected_replacements
        and len(expected_replacements) > 100
    )
    plan = get_physical_plan(index.replacements(documents.selectExpr("text AS term")))
    assert "Cartesian" not in plan and "NestedLoop" not in plan
