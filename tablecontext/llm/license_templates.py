"""Templates for detecting common licences: notices, SPDX tags and published licence texts."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
RESTRICTED = "restricted"
# Ordered from least to most restrictive.
CATEGORIES = (PERMISSIVE, COPYLEFT, RESTRICTED)
ALL_RIGHTS_RESERVED = "All-Rights-Reserved"


class LicenseTemplate(NamedTuple):
    """A reference text. `naming` holds the phrases that identify its licence and version."""

    license: str
    category: str
    text: str
    naming: tuple[str, ...] = ()


_NOTICE_VERBS = ("licensed", "released", "distributed", "available")
# Phrases that precede the licence name in a one-line notice.
_NOTICE_PREFIXES = (
    *(f"{verb} under" for verb in _NOTICE_VERBS),
    *(f"is {verb} under" for verb in _NOTICE_VERBS),
    *(f"is {verb} under the terms of" for verb in _NOTICE_VERBS),
    "This work is licensed under",
)
# Bigrams that negate a licence notice. `t` is the last token of contractions such as `isn't`.
NEGATION_BIGRAMS = tuple(
    map(" ".join, product(("not", "never", "longer", "t"), (*_NOTICE_VERBS, "be")))
)

# The SPDX identifier, category and common names of each licence.
_LICENSE_NAMES = (
    ("MIT", PERMISSIVE, "the MIT License"),
    ("ISC", PERMISSIVE, "the ISC License"),
    ("BSD-2-Clause", PERMISSIVE, "the BSD 2-Clause License"),
    ("BSD-3-Clause", PERMISSIVE, "the BSD 3-Clause License"),
    (
        "Apache-2.0",
        PERMISSIVE,
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
    ),
    ("BSL-1.0", PERMISSIVE, "the Boost Software License, Version 1.0"),
    ("Unlicense", PERMISSIVE, "the Unlicense"),
    ("CC0-1.0", PERMISSIVE, "CC0 1.0"),
    ("CC-BY-4.0", PERMISSIVE, "CC BY 4.0"),
    ("CC-BY-SA-4.0", COPYLEFT, "CC BY-SA 4.0"),
    ("MPL-2.0", COPYLEFT, "the Mozilla Public License 2.0"),
    ("GPL", COPYLEFT, "the GNU General Public License", "the GPL"),
    ("GPL-2.0", COPYLEFT, "the GNU General Public License, version 2", "the GPLv2"),
    ("GPL-3.0", COPYLEFT, "the GNU General Public License, version 3", "the GPLv3"),
    ("LGPL-2.1", COPYLEFT, "the GNU Lesser General Public License, version 2.1"),
    ("LGPL-3.0", COPYLEFT, "the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", COPYLEFT, "the GNU Affero General Public License, version 3"),
    ("CC-BY-NC-4.0", RESTRICTED, "CC BY-NC 4.0"),
    ("CC-BY-ND-4.0", RESTRICTED, "CC BY-ND 4.0"),
    ("CC-BY-NC-SA-4.0", RESTRICTED, "CC BY-NC-SA 4.0"),
    ("CC-BY-NC-ND-4.0", RESTRICTED, "CC BY-NC-ND 4.0"),
    ("SSPL-1.0", RESTRICTED, "the Server Side Public License", "the SSPL"),
)
# Full names of the Creative Commons licence conditions, keyed by abbreviation.
_CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
# Titles of licences whose full texts are long.
_LICENSE_TITLES = (
    ("Apache-2.0", PERMISSIVE, "Apache License, Version 2.0, January 2004"),
    ("CC0-1.0", PERMISSIVE, "CC0 1.0 Universal"),
    ("MPL-2.0", COPYLEFT, "Mozilla Public License Version 2.0"),
    ("GPL-2.0", COPYLEFT, "GNU General Public License, Version 2, June 1991"),
    ("GPL-3.0", COPYLEFT, "GNU General Public License, Version 3, 29 June 2007"),
    (
        "LGPL-2.1",
        COPYLEFT,
        "GNU Lesser General Public License, Version 2.1, February 1999",
    ),
    (
        "LGPL-3.0",
        COPYLEFT,
        "GNU Lesser General Public License, Version 3, 29 June 2007",
    ),
    (
        "AGPL-3.0",
        COPYLEFT,
        "GNU Affero General Public License, Version 3, 19 November 2007",
    ),
)

# Excerpts from the licence texts and their standard file headers.
_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:"""
_MIT_TERMS = """The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted, provided that the above copyright notice and this
permission notice appear in all copies."""
_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification,
are permitted provided that the following conditions are met:"""
_BSD_TWO_CLAUSES = """1. Redistributions of source code must retain the above copyright notice,
this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its
contributors may be used to endorse or promote products derived from this software without
specific prior written permission."""
_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at"""
_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at"""
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU {}General Public License as published by the Free Software Foundation, either
version {} of the License, or (at your option) any later version."""
_UNLICENSE = "This is free and unencumbered software released into the public domain."


def _build_notice_templates(
    spdx_id: str, category: str, *names: str
) -> Iterator[LicenseTemplate]:
    if spdx_id.startswith("CC-"):
        *conditions, version = spdx_id.split("-")[1:]
        full_name = f"Creative Commons {'-'.join(map(_CC_CONDITIONS.get, conditions))} {version}"
        for prefix in _NOTICE_PREFIXES:
            notice = f"{prefix} a {full_name} International License."
            yield LicenseTemplate(spdx_id, category, notice, (full_name,))
    for name, prefix in product(names, _NOTICE_PREFIXES):
        yield LicenseTemplate(spdx_id, category, f"{prefix} {name}.", (name,))
    tag = f"SPDX-License-Identifier: {spdx_id}"
    yield LicenseTemplate(spdx_id, category, tag, (tag,))


def _build_gnu_header_template(
    spdx_id: str, family: str, version: str
) -> LicenseTemplate:
    required_phrases = f"GNU {family}General", f"version {version} of"
    return LicenseTemplate(
        spdx_id, COPYLEFT, _GNU_HEADER.format(family, version), required_phrases
    )


TEMPLATES = (
    *(
        template
        for entry in _LICENSE_NAMES
        for template in _build_notice_templates(*entry)
    ),
    *(
        LicenseTemplate(spdx_id, category, title, (title,))
        for spdx_id, category, title in _LICENSE_TITLES
    ),
    LicenseTemplate("MIT", PERMISSIVE, _MIT_GRANT),
    LicenseTemplate("MIT", PERMISSIVE, f"{_MIT_GRANT}\n\n{_MIT_TERMS}"),
    LicenseTemplate("ISC", PERMISSIVE, _ISC_GRANT),
    LicenseTemplate("BSD-2-Clause", PERMISSIVE, _BSD_GRANT),
    LicenseTemplate("BSD-2-Clause", PERMISSIVE, f"{_BSD_GRANT}\n{_BSD_TWO_CLAUSES}"),
    LicenseTemplate("BSD-3-Clause", PERMISSIVE, _BSD_THIRD_CLAUSE),
    LicenseTemplate(
        "BSD-3-Clause",
        PERMISSIVE,
        f"{_BSD_GRANT}\n{_BSD_TWO_CLAUSES}\n{_BSD_THIRD_CLAUSE}",
    ),
    LicenseTemplate(
        "Apache-2.0", PERMISSIVE, _APACHE_HEADER, ("Apache License, Version 2.0",)
    ),
    LicenseTemplate("Unlicense", PERMISSIVE, _UNLICENSE, ("is free",)),
    LicenseTemplate(
        "MPL-2.0", COPYLEFT, _MOZILLA_HEADER, ("Mozilla Public License, v. 2.0",)
    ),
    _build_gnu_header_template("GPL-2.0", "", "2"),
    _build_gnu_header_template("GPL-3.0", "", "3"),
    _build_gnu_header_template("LGPL-2.1", "Lesser ", "2.1"),
    _build_gnu_header_template("LGPL-3.0", "Lesser ", "3"),
    _build_gnu_header_template("AGPL-3.0", "Affero ", "3"),
    LicenseTemplate(ALL_RIGHTS_RESERVED, RESTRICTED, "All rights reserved."),
)
