"""Token-level rewriting of PostgreSQL syntax that Spark's parser does not support."""

from __future__ import annotations

import re

from tablecontext.functions.sql import identifier, literal
from tablecontext.sources.base import ViewError
from tablecontext.sources.text_forms import INTERVAL_PATTERN

# Spark decimals require a fixed scale, so a type that PostgreSQL lacks is used as a placeholder.
UNBOUNDED_NUMERIC_TYPE = "variant"
# PostgreSQL-to-Spark type names for the casts supported in views.
_TYPE_MAPPING = {
    "bigint": "bigint",
    "boolean": "boolean",
    "character varying": "string",
    "date": "date",
    "double precision": "double",
    "integer": "int",
    "int": "int",
    "numeric": UNBOUNDED_NUMERIC_TYPE,
    "real": "float",
    "smallint": "smallint",
    "text": "string",
    "timestamp with time zone": "timestamp_ltz",
    "timestamp without time zone": "timestamp_ntz",
    "timestamp": "timestamp_ntz",
    "timestamptz": "timestamp_ltz",
    "varchar": "string",
}
_REWRITE_PATTERN = re.compile(
    rf"""(?P<like>!?~~\*?)
       | (?:(?P<match>!?~\*?)\s*)?'(?P<text>(?:[^']|'')*)'
         (?:::(?P<typed>bpchar|interval|numeric|text)\b(?![(\[]))?
       | "(?P<name>(?:[^"]|"")*)"
       | (?P<cast>::|\bAS\s+)
         (?P<type>{"|".join(map(re.escape, _TYPE_MAPPING))}|\w+)\b(?P<size>\([\d, ]+\))?(?P<array>\[\])?
       | (?P<bracket>(?:\bARRAY\s*)?\[|\])
       | (?P<parenthesis>(?:\bCAST\s*)?\(|\))
       | (?P<foreign>`|\bTRY_CAST\b)
       | --[^\n]* | /\*.*?\*/ | ;\s*\Z""",
    re.IGNORECASE | re.VERBOSE | re.DOTALL,
)
# Matches one regex token with the same semantics in PostgreSQL and Java, regardless of locale.
PORTABLE_REGEX_TOKEN = re.compile(
    r"(?:\\[dD\W]|\[\^?[^][\\&]+\]|[^][\\{}*+?(|^$])(?:[*+?]|\{\d+,?\d*\})?|[(|^$]",
    re.ASCII,
)


def rewrite_tokens(sql: str) -> str:
    """Rewrite PostgreSQL-specific tokens so that Spark can parse the query."""
    closing_brackets, in_cast_stack = [], [False]

    def rewrite_token(match: re.Match) -> str:
        if operator := match["like"]:
            return f" {'NOT ' * ('!' in operator)}{'I' * ('*' in operator)}LIKE "
        if match["text"] is not None:
            return _rewrite_literal(
                match["text"].replace("''", "'"), match["typed"], match["match"]
            )
        if match["name"] is not None:
            return identifier(match["name"].replace('""', '"'))
        if match["cast"] == "::" or match["cast"] and in_cast_stack[-1]:
            return match["cast"] + _to_spark_type_name(
                match["type"].lower(), match["size"], match["array"]
            )
        if match["parenthesis"] == ")":
            in_cast_stack[1:] = in_cast_stack[1:-1]
        elif match["parenthesis"]:
            in_cast_stack.append(match["parenthesis"] != "(")
        if match["cast"] or match["parenthesis"]:
            return match[0]
        if match["foreign"]:
            raise ViewError(f"PostgreSQL has no {match['foreign']}")
        if match["bracket"] == "]":
            return closing_brackets.pop() if closing_brackets else "]"
        if match["bracket"]:
            closing_brackets.append("]" if match["bracket"] == "[" else ")")
            return "[" if match["bracket"] == "[" else "array("
        return " "

    return _REWRITE_PATTERN.sub(rewrite_token, sql)


def _rewrite_literal(text: str, cast_type: str | None, regex_op: str | None) -> str:
    if regex_op:
        return f" {'NOT ' * ('!' in regex_op)}RLIKE {literal(to_java_regex(text, '*' in regex_op))}"
    pg_type = (cast_type or "text").lower()
    if pg_type == "text":
        return literal(text)
    if pg_type == "bpchar":
        return f"({literal(text)} COLLATE UTF8_BINARY_RTRIM)"
    if pg_type == "numeric" and re.fullmatch(r"-?\d+(\.\d+)?", text):
        return f"({text}BD)"
    if pg_type == "interval" and (match := re.fullmatch(INTERVAL_PATTERN, f"{text} ")):
        years, months, days, sign, hours, minutes, seconds = match.groups("0")
        date_parts = [f"{years} YEAR", f"{months} MONTH", f"{days} DAY"]
        time_parts = [
            f"{sign}{hours} HOUR",
            f"{sign}{minutes} MINUTE",
            f"{sign}{seconds} SECOND",
        ]
        nonzero_parts = [
            part for part in date_parts + time_parts if float(part.split()[0])
        ]
        return f"(INTERVAL {' '.join(nonzero_parts) or '0 SECOND'})"
    raise ViewError(f"the {pg_type} {text!r} has no equal in Spark")


def _to_spark_type_name(
    pg_type: str, type_modifier: str | None, array_suffix: str | None
) -> str:
    if pg_type not in _TYPE_MAPPING or type_modifier and pg_type != "numeric":
        raise ViewError(
            f"a cast to {pg_type}{type_modifier or ''} has no equal in Spark"
        )
    element_type = (
        f"decimal{type_modifier}" if type_modifier else _TYPE_MAPPING[pg_type]
    )
    return f"array<{element_type}> " if array_suffix else element_type


def to_java_regex(pattern: str, ignore_case: bool) -> str:
    """Convert a PostgreSQL regex to Java syntax, treating newlines as ordinary characters."""
    tokens = PORTABLE_REGEX_TOKEN.findall(pattern)
    if "".join(tokens) != pattern:
        raise ViewError(
            f"the regular expression {pattern!r} may match differently in Spark"
        )
    flags = "(?siu)" if ignore_case else "(?s)"
    return flags + "".join(r"\z" if token == "$" else token for token in tokens)
