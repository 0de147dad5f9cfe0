"""Normalize JSON strings so that the output depends on the parsed value, not its formatting.

Spark's built-in parsers either require a schema or reorder keys, so this runs as a Python UDF, on
JSON columns only. Each distinct value is parsed and serialized by the standard library's C
implementation, then post-processed with regular expressions. The module is pickled by value, so
executors do not need this package installed.
"""

from __future__ import annotations

import json
import re
import sys
from bisect import bisect_left
from collections.abc import Callable
from decimal import Decimal

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_STRING_OR_BRACKET = re.compile(rf"({_STRING_PATTERN}|[][{{}}])")
_STRING_OR_REFERENCE = re.compile(rf"{_STRING_PATTERN}|\[(\d+)\]")
# Each pattern consumes unchanged text in one match, up to a redundant `.0` or a special number.
_ZERO_FRACTION_PATTERN = re.compile(
    rf'((?:{_STRING_PATTERN}|[^".-]++|\.(?!0\b)|-(?!0\.0\b))*+)(?:-(0))?(?:\.0)?'
)
_SPECIAL_NUMBER_PATTERN = re.compile(
    rf'((?:{_STRING_PATTERN}|[^"\dI-]++|-?[\d.]++(?!e))*+)(-?(?:Infinity|[\d.]+e[+-]\d+))?'
)
_SURROGATE = re.compile("[\ud800-\udfff]")
# ECMAScript lists keys that are array indexes first, in ascending order.
_ARRAY_INDEX_PATTERN = re.compile("0|[1-9][0-9]{0,9}")
_ARRAY_INDEX_LIMIT = 2**32 - 1


def normalize_json_column(text: Column) -> Column:
    """Apply `normalize_json` to a column."""

    def normalize_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.dictionary_encode()
        codec = _build_codec()
        normalized = [
            normalize_json(text, codec) for text in encoded.dictionary.to_pylist()
        ]
        return pa.array(normalized, pa.string()).take(encoded.indices)

    return F.arrow_udf(normalize_batch, "string")(text)


def normalize_json(text: str, codec: Callable[[str], str] | None = None) -> str | None:
    """Return compact JSON with numbers as doubles and minimal escaping, at any nesting depth.

    A duplicate key keeps its first position and its last value. A top-level string is returned
    unquoted and a top-level `null` returns None. Text that is not strict JSON is left unchanged.
    """
    codec = codec or _build_codec()
    try:
        try:
            normalized = codec(text)
        except RecursionError:
            normalized = _normalize_iteratively(text, codec)
    except ValueError:
        return text
    if normalized.startswith('"'):
        return _SURROGATE.sub("�", json.loads(normalized))
    return (
        None
        if normalized == "null"
        else _SURROGATE.sub(lambda match: f"\\u{ord(match[0]):04x}", normalized)
    )


def _build_codec() -> Callable[[str], str]:
    """Return a function that parses and re-serializes a JSON string."""
    decoder = json.JSONDecoder(
        parse_int=float,
        parse_constant=_reject_constant,
        object_hook=_order_index_keys_first,
    )
    encoder = json.JSONEncoder(
        ensure_ascii=False, check_circular=False, separators=(",", ":")
    )

    def codec(text: str) -> str:
        serialized = _ZERO_FRACTION_PATTERN.sub(
            r"\1\2", encoder.encode(decoder.decode(text))
        )
        is_normalized = (
            "e+" not in serialized
            and "e-" not in serialized
            and "Infinity" not in serialized
        )
        return (
            serialized
            if is_normalized
            else _SPECIAL_NUMBER_PATTERN.sub(_reformat_number_match, serialized)
        )

    return codec


def _reject_constant(word: str) -> None:
    raise ValueError(f"{word} is not JSON")


def _order_index_keys_first(members: dict) -> dict:
    if not any(map(str.isdigit, members)):
        return members
    indexes = sorted(filter(_ARRAY_INDEX_PATTERN.fullmatch, members), key=int)
    return (
        dict.fromkeys(indexes[: bisect_left(indexes, _ARRAY_INDEX_LIMIT, key=int)])
        | members
    )


def _reformat_number_match(found: re.Match) -> str:
    if found[2] is None or found[2].endswith("Infinity"):
        return found[1] + "null" * bool(found[2])
    return found[1] + format(
        Decimal(found[2]), "f" if 1e-6 <= abs(float(found[2])) < 1e21 else "e"
    )


def _normalize_iteratively(text: str, codec: Callable[[str], str]) -> str:
    """Serialize each container as it closes, using `[n]` as a placeholder for a parent's nth child."""
    stack: list[tuple[list[str], list[str]]] = [([], [])]

    def serialize(tokens: list[str], children: list[str], skip: int) -> str:
        template = codec("".join(tokens))
        expanded = _STRING_OR_REFERENCE.sub(
            lambda m: children[int(m[1])] if m[1] else m[0], template[skip:]
        )
        return template[:skip] + expanded

    for token in _STRING_OR_BRACKET.split(text):
        if token in ("[", "{"):
            stack.append(([], []))
        stack[-1][0].append(token)
        if token in ("]", "}") and len(stack) > 1:
            child_json, (tokens, children) = serialize(*stack.pop(), skip=1), stack[-1]
            tokens.append(f"[{len(children)}]")
            children.append(child_json)
    (root,) = stack
    return serialize(*root, skip=0)
