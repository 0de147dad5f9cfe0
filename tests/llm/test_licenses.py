"""Tests for license scanning, compared with brute-force matching of passages to templates."""

import random
import re
import textwrap
from itertools import pairwise

import pytest

from tablecontext.llm import jobs
from tablecontext.llm.license_templates import TEMPLATES
from tablecontext.llm.licenses import scan_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import collect_as_dict, get_physical_plan, collect_sorted_rows


def bigrams(text):
    return set(pairwise(re.findall(r"[^\W_]+", text.lower())))


TEMPLATE_BIGRAMS = [
    (bigrams(t.text), set().union(*map(bigrams, t.naming))) for t in TEMPLATES
]


def best_dice_score(text, min_dice):
    sentences = re.split(r"[.!?|]\s|\n", text)
    passages = map(bigrams, {*sentences, *text.split("\n"), *text.split("\n\n"), text})
    pairs = (
        (a, b) for a in passages for b, required in TEMPLATE_BIGRAMS if required <= a
    )
    best = max(2 * len(a & b) / (len(a) + len(b)) for a, b in pairs)
    return best if best >= min_dice else None


@pytest.mark.parametrize("least", [0.5, 0.8])
def test_size_filter_does_not_drop_matches(spark, least):
    rng, texts = random.Random(0), []
    for template in [*TEMPLATES[::4], *TEMPLATES[-15:]] * 4:
        words = template.text.split()
        words = words[: round(len(words) * rng.uniform(0.3, 1.3))]
        words += generate_prose(
            len(texts), rng.randrange(len(words) + 1) // 2 + 1
        ).split()[1:]
        texts.append(f"{generate_prose(0, 20)}\n{' '.join(words)}")
    actual = collect_as_dict(
        scan_licenses(documents(spark, texts), min_dice=least), "doc_id", "dice"
    )
    assert actual == {i: best_dice_score(text, least) for i, text in enumerate(texts)}
    assert len(set(actual.values())) > 15


def test_detects_wrapped_commented_and_multiple_notices(spark):
    full_mit = max((template.text for template in TEMPLATES), key=len)
    header = next(
        t.text for t in TEMPLATES if "Affero" in t.text and "free software" in t.text
    )
    comment = textwrap.indent(textwrap.fill(header.upper(), 40), " * ")
    texts = [
        f"MIT Licence\r\n\r\nCopyright (c) 2031 A Made-Up Holder\r\n\r\n{full_mit}",
        f"/*\n{comment}\n *\n * {generate_prose(0)}",
        f"{generate_prose(1, 40_000)}\nReleased under the MIT licence\nLicensed under CC BY-NC 4.0.",
        "Copyright 2031 A Made-Up Holder. All rights reserved.",
        "The license of the pub was released under protest.",
    ]
    assert collect_sorted_rows(scan_licenses(documents(spark, texts)).drop("dice")) == [
        (0, "MIT", ["MIT"], "permissive"),
        (1, "AGPL-3.0", ["AGPL-3.0"], "copyleft"),
        (2, "CC-BY-NC-4.0", ["CC-BY-NC-4.0", "MIT"], "restricted"),
        (3, "All-Rights-Reserved", ["All-Rights-Reserved"], "restricted"),
        (4, None, [], None),
    ]


def test_detects_inline_notices_and_spdx_tags(spark):
    texts = [
        f"{generate_prose(0, 30)} Released under the MIT License. {generate_prose(1, 30)}",
        "Home | About this made-up site | Licensed under CC BY-SA 4.0 | Write to us",
        f"// SPDX-License-Identifier: GPL-2.0-only\n{generate_prose(2)}",
        f"// SPDX-License-Identifier: Made-Up-1.0\n{generate_prose(3)}",
    ]
    actual = collect_as_dict(
        scan_licenses(documents(spark, texts)), "doc_id", "licenses"
    )
    assert actual == {0: ["MIT"], 1: ["CC-BY-SA-4.0"], 2: ["GPL-2.0"], 3: []}


# Synthetic notices and license file headers, mapped to their expected licenses.
NOTICES = {
    "This work is licensed under the GPL.": ["GPL"],
    "This work is licensed under the SSPL.": ["SSPL-1.0"],
    "This work is licensed under the Beerware.": [],
    "Licensed under the Apache License, Version 1.1.": [],
    "This work is not licensed under the MIT License.": [],
    "This work isn't licensed under the Apache License, Version 2.0.": [],
    "This project is licensed under the MIT License.": ["MIT"],
    "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 "
    "International License.": ["CC-BY-NC-4.0"],
    "// SPDX-License-Identifier: (MIT OR Apache-2.0) AND ISC": [
        "Apache-2.0",
        "ISC",
        "MIT",
    ],
    "Copyright 2020 Acme Ltd, all rights reserved.": ["All-Rights-Reserved"],
    "Copyright 2020 Acme | Licensed under CC BY-NC 4.0 | Contact": ["CC-BY-NC-4.0"],
    "© 2020 Acme, released under the MIT License": ["MIT"],
    "Copyright (c) Acme.\nAll rights reserved.\n\nRedistribution and use in source and binary "
    "forms, with or without\nmodification, are permitted provided that the following conditions\n"
    "are met:": ["BSD-2-Clause"],
    "  GNU LESSER GENERAL PUBLIC LICENSE\n  Version 2.1, February 1999\n\nPreamble": [
        "LGPL-2.1"
    ],
    "  GNU LESSER GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007\n\nPreamble": [
        "LGPL-3.0"
    ],
    "Creative Commons Legal Code\n\nCC0 1.0 Universal\n\nStatement of Purpose": [
        "CC0-1.0"
    ],
}


def test_match_requires_license_name_and_version_without_negation(spark):
    rows = collect_sorted_rows(
        scan_licenses(documents(spark, list(NOTICES))), "doc_id", "licenses"
    )
    assert {text: licenses for text, (_, licenses) in zip(NOTICES, rows)} == NOTICES


def test_edge_case_texts_with_null_ids_have_no_matches(spark):
    docs = with_clashing_columns(
        documents(spark, EDGE_CASE_TEXTS, [None] * len(EDGE_CASE_TEXTS))
    )
    assert collect_sorted_rows(scan_licenses(docs)) == [
        (None, None, None, [], None)
    ] * len(EDGE_CASE_TEXTS)
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_job_matches_reference_without_python_udfs_or_shuffles(spark, tiny_dir):
    result = jobs.license_scan(spark, tiny_dir)
    rows = read_table_rows(tiny_dir, "documents")
    expected = {row["doc_id"]: best_dice_score(row["text"], 0.8) for row in rows}
    assert (
        any(expected.values()) and collect_as_dict(result, "doc_id", "dice") == expected
    )
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result))
