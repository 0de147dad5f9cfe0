"""Clean, truncate and split free text."""

from __future__ import annotations

import re
from collections.abc import Iterable

from tablecontext.functions.sql import literal
from tablecontext.options import MAX_VALUE_CHARS

SNIPPET_CHARS = 140

# ECMAScript whitespace, which includes U+00A0 and U+FEFF but not U+0085 or U+200B.
_WHITESPACE_PATTERN = r"[\s\p{Z}\x{FEFF}]"
_SINGLE_SPACED_ASCII_PATTERN = r"\A(?:[!-~]++ ?+)*+\z"


def collapse_spaces(text: str) -> str:
    """Replace each run of whitespace with a single space."""
    # Most values need no change, and checking for that is several times cheaper than replacing.
    collapsed = f"regexp_replace({text}, r'{_WHITESPACE_PATTERN}+', ' ')"
    return f"IF({text} RLIKE r'{_SINGLE_SPACED_ASCII_PATTERN}', {text}, {collapsed})"


def normalise_spaces(text: str) -> str:
    """Collapse whitespace and trim both ends."""
    return f"trim({collapse_spaces(text)})"


def strip_spaces(text: str) -> str:
    """Strip leading and trailing whitespace, preserving internal whitespace."""
    return rf"regexp_replace({text}, r'\A{_WHITESPACE_PATTERN}+|(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}++\z', '')"


def cap_length(text: str, max_chars: int = MAX_VALUE_CHARS) -> str:
    """Truncate text over `max_chars` code points and append `...`. Empty strings become null."""
    too_long = f"octet_length({text}) > {max_chars} AND length({text}) > {max_chars}"
    return f"""CASE WHEN {too_long} THEN substr({text}, 1, {max_chars}) || '...'
                    WHEN {text} != '' THEN {text} END"""


def snippet(text: str) -> str:
    """Return the start of the text on a single line, for display in search results."""
    return f"substr({collapse_spaces(text)}, 1, {SNIPPET_CHARS})"


def is_in_ignore_case(name: str, words: Iterable[str]) -> str:
    """Check whether `name` fully matches one of the ASCII `words`, ignoring case."""
    pattern = rf"(?i)\A(?:{'|'.join(map(re.escape, words))})\z"
    return f"({name} RLIKE {literal(pattern)})"


def has_text(text: str) -> str:
    """Check that the text is neither null nor empty. Never evaluates to null."""
    return f"(coalesce({text}, '') != '')"


def optional_clause(clause: str) -> str:
    """Replace a null clause with an empty string so the null does not propagate to the sentence."""
    return f"coalesce({clause}, '')"
