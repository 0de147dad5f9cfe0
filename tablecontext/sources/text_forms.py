"""SQL expressions that parse PostgreSQL text representations. Invalid input yields null."""

from __future__ import annotations

from pyspark.sql.types import ArrayType, DataType, StringType

from tablecontext.functions.json_text import (
    SERIALIZED_ARRAY_SCHEMA,
    SERIALIZED_INTERVAL_SCHEMA,
    json_text,
)
from tablecontext.sources.exports import SPARK_TYPES

# Matches an interval such as `1 year 2 mons -3 days +04:05:06.5`, followed by one space.
INTERVAL_PATTERN = (
    r"(?:([+-]?\d{1,9}) years? )?(?:([+-]?\d{1,9}) mon(?:th)?s? )?(?:([+-]?\d{1,10}) days? )?"
    r"(?:([+-]?)(\d{1,10}):([0-5]\d):([0-5]\d(?:\.\d{1,6})?) )?"
)
MAX_DIMENSIONS = 6

_QUOTED_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# Array element pattern and enclosing brackets for each file format.
_ELEMENT_PATTERNS = {
    "csv": rf'(?s:{_QUOTED_PATTERN}|[^{{}},"]++)',
    "json": rf'{_QUOTED_PATTERN}|[^\[\],"]++',
}
_BRACKETS = {"csv": "{}", "json": "[]"}
# Matches the bounds prefix of an array whose subscripts do not start at 1.
_BOUNDS_PATTERN = r"\A(?:\[-?\d+:-?\d+\])++="
# Maximum number of digits guaranteed not to overflow each integer type.
_SAFE_DIGITS = {"smallint": 4, "integer": 9, "bigint": 18}


def parse_scalar_expr(text: str, kind: str) -> str:
    """Build SQL that parses `text` as the PostgreSQL type `kind`. Unknown types remain strings."""
    if kind == "bytea":
        return rf"IF(startswith({text}, r'\x'), try_to_binary(substr({text}, 3), 'hex'), NULL)"
    if kind == "interval":
        return _parse_interval_expr(text)
    return f"try_cast({text} AS {_scalar_type(kind).simpleString()})"


def parse_array_expr(text: str, kind: str, file_format: str) -> str:
    """Build SQL that parses an array into a struct with either `flat` or `nested` (JSON) set.

    The number of dimensions can vary within a column, so no single Spark array type fits.
    """
    nested_pattern = r"\A(?:\{\{|\[)" if file_format == "csv" else r"\A\[\["
    has_json_elements = file_format == "json" and kind in ("json", "jsonb")
    is_nested = "false" if has_json_elements else f"{text} RLIKE r'{nested_pattern}'"
    flat = f"IF({is_nested}, NULL, {_flat_array_expr(text, kind, file_format)}) AS flat"
    nested = (
        f"IF({is_nested}, {_nested_json_expr(text, kind, file_format)}, NULL) AS nested"
    )
    struct_expr = f"struct({flat}, {nested})"
    return _let_expr(
        struct_expr, "a", "IF(a.flat IS NULL AND a.nested IS NULL, NULL, a)"
    )


def written_array_expr(value: str, kind: str) -> str:
    """Build SQL that converts any `parse_array_expr` result to `SERIALIZED_ARRAY_SCHEMA`."""
    flat_json = json_text(f"{value}.flat", ArrayType(_scalar_type(kind)))
    array_json = f"coalesce({value}.nested, {flat_json})"
    return f"IF({value} IS NULL, NULL, CAST(struct({array_json}) AS {SERIALIZED_ARRAY_SCHEMA}))"


def _scalar_type(kind: str) -> DataType:
    if kind == "interval":
        return DataType.fromDDL(SERIALIZED_INTERVAL_SCHEMA)
    return SPARK_TYPES.get(kind, StringType())


def _let_expr(value: str, name: str, body: str) -> str:
    """Bind `value` to `name` so it is evaluated once, however often `body` references it."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _element_text_expr(token: str, file_format: str) -> str:
    if file_format == "json":
        unescaped = f"from_json('[' || {token} || ']', 'array<string>')[0]"
    else:
        unescaped = rf"regexp_replace(substr({token}, 2, length({token}) - 2), r'(?s)\\(.)', '$1')"
    bare_value = f"IF(upper({token}) = 'NULL', NULL, {token})"
    return f"""IF(startswith({token}, '"'), {unescaped}, {bare_value})"""


def _flat_array_expr(text: str, kind: str, file_format: str) -> str:
    if file_format == "json":
        elements = f"from_json({text}, 'array<string>')"
    else:
        element_pattern = _ELEMENT_PATTERNS["csv"]
        tokens = f"regexp_extract_all({text}, r'{element_pattern}', 0)"
        is_flat_array = (
            rf"{text} RLIKE r'\A\{{(?:{element_pattern}(?:,{element_pattern})*+)?\}}\z'"
        )
        elements = f"IF({is_flat_array}, transform({tokens}, t -> {_element_text_expr('t', 'csv')}), NULL)"
    all_valid = (
        f"forall(texts, e -> e IS NULL OR {parse_scalar_expr('e', kind)} IS NOT NULL)"
    )
    values = f"transform(texts, e -> {parse_scalar_expr('e', kind)})"
    return _let_expr(elements, "texts", f"IF({all_valid}, {values}, NULL)")


def _nested_json_expr(text: str, kind: str, file_format: str) -> str:
    """Build SQL that converts a rectangular array to JSON, in bulk if its elements allow.

    After replacing each element with `e`, an array is rectangular if every list consists of
    repetitions of its first member.
    """
    element_pattern, (opening, closing) = (
        _ELEMENT_PATTERNS[file_format],
        _BRACKETS[file_format],
    )
    shape_pattern = "e"
    for group in range(MAX_DIMENSIONS, 0, -1):
        shape_pattern = rf"e|\{opening}({shape_pattern})(?:,\{group})*+\{closing}"
    is_rectangular = rf"regexp_replace(listed, r'{element_pattern}', 'e') RLIKE r'\A(?:{shape_pattern})\z'"
    json_expr = _respelled_by_token(kind, file_format)
    if file_format == "csv":
        json_expr = _respelled_at_once(kind, otherwise=json_expr)
    without_bounds = f"regexp_replace({text}, r'{_BOUNDS_PATTERN}', '')"
    return _let_expr(
        without_bounds, "listed", f"IF({is_rectangular}, {json_expr}, NULL)"
    )


def _respelled_at_once(kind: str, otherwise: str) -> str:
    """Build the fast path that converts the CSV array `listed` to JSON by string replacement.

    Applies only to plain integers or text without escapes. Other arrays fall back to `otherwise`.
    """
    if kind in _SAFE_DIGITS:
        integer_pattern = rf"0|-?[1-9]\d{{0,{_SAFE_DIGITS[kind] - 1}}}+"
        plain_pattern = rf"[{{}},]++|(?:{integer_pattern})(?=[,}}])"
        values = "listed"
    elif _scalar_type(kind) == StringType():
        plain_pattern = r'"[^"\\{}\x00-\x1f]*+"|[^"\\\x00-\x1f]++'
        # Wrap unquoted elements in tabs first, to distinguish NULL from the quoted string "NULL".
        unquoted_pattern = r'\G((?:"[^"]*+"|[{},]++)*+)([^{},"]++)'
        tab_wrapped = rf"regexp_replace(listed, r'{unquoted_pattern}', '$1\t$2\t')"
        values = rf"""replace(regexp_replace({tab_wrapped}, r'\t(?i:null)\t', 'null'), '\t', '"')"""
    else:
        return otherwise
    json_expr = f"replace(replace({values}, '{{', '['), '}}', ']')"
    return rf"IF(listed RLIKE r'\A(?:{plain_pattern})*+\z', {json_expr}, {otherwise})"


def _respelled_by_token(kind: str, file_format: str) -> str:
    """Build SQL that converts the array `listed` to JSON by token. Invalid elements make it null."""
    element_pattern = _ELEMENT_PATTERNS[file_format]
    brackets = _BRACKETS[file_format]
    value_json = (
        f"IF(v IS NULL, NULL, coalesce({json_text('v', _scalar_type(kind))}, 'null'))"
    )
    element_json = f"IF(e IS NULL, 'null', {_let_expr(parse_scalar_expr('e', kind), 'v', value_json)})"
    token_json = f"""IF(t IN ('{brackets[0]}', '{brackets[1]}', ','), translate(t, '{brackets}', '[]'),
                   {_let_expr(_element_text_expr("t", file_format), "e", element_json)})"""
    tokens = f"transform(regexp_extract_all(listed, r'{element_pattern}|.', 0), t -> {token_json})"
    return _let_expr(
        tokens, "ps", "IF(exists(ps, p -> p IS NULL), NULL, array_join(ps, ''))"
    )


def _parse_interval_expr(text: str) -> str:
    """Build SQL that parses an interval into `SERIALIZED_INTERVAL_SCHEMA`.

    Months, days and time are signed independently, which Spark's interval types cannot represent.
    The sort key counts a month as 30 days.
    """
    groups_csv = rf"regexp_replace({text} || ' ', r'\A{INTERVAL_PATTERN}\z', '$1,$2,$3,$4,$5,$6,$7')"
    years, months, days, sign, hours, minutes, seconds = (
        f"get(g, {i})" for i in range(7)
    )
    integer_parts = {"years": years, "months": months, "days": days}
    integer_parts |= {"hours": f"{sign} || {hours}", "minutes": f"{sign} || {minutes}"}
    fields = [
        f"coalesce(try_cast({part} AS bigint), 0) AS {name}"
        for name, part in integer_parts.items()
    ]
    fields.append(
        f"coalesce(try_cast({sign} || {seconds} AS decimal(8, 6)), 0BD) AS seconds"
    )
    json_fields = {name: f"string(nullif(p.{name}, 0))" for name in integer_parts}
    json_fields["seconds"] = "string(nullif(int(p.seconds), 0))"
    milliseconds = "string(nullif(p.seconds % 1 * 1000, 0))"
    json_fields["milliseconds"] = rf"regexp_replace({milliseconds}, r'\.?0*\z', '')"
    pairs = ", ".join(
        f"""'"{name}":' || {value}""" for name, value in json_fields.items()
    )
    base_seconds = "((((p.years * 12 + p.months) * 30 + p.days) * 24 + p.hours) * 60 + p.minutes) * 60"
    value = (
        f"struct({base_seconds} + p.seconds, '{{' || concat_ws(',', {pairs}) || '}}')"
    )
    parts = _let_expr(f"split({groups_csv}, ',')", "g", f"struct({', '.join(fields)})")
    parsed = _let_expr(parts, "p", f"CAST({value} AS {SERIALIZED_INTERVAL_SCHEMA})")
    return rf"IF({text} || ' ' RLIKE r'\A{INTERVAL_PATTERN}\z', {parsed}, NULL)"
