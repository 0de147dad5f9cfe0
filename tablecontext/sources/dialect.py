"""PostgreSQL to Spark SQL translation: compatible constructs and rewrite rules for the rest.

Anything not listed here is rejected. Constructs are identified by their Spark parser names, and
functions by their lowercase names. The rules assume a UTC session with ANSI mode enabled.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from tablecontext.functions.sql import literal
from tablecontext.sources.base import ViewError
from tablecontext.sources.respelling import (
    UNBOUNDED_NUMERIC_TYPE,
    PORTABLE_REGEX_TOKEN,
    to_java_regex,
)


@dataclass(frozen=True)
class Operand:
    """A Spark SQL expression. For a literal, `constant` holds its value as a string."""

    sql: str
    constant: str | None
    find_type: Callable[[], str]

    def __format__(self, spec: str) -> str:
        return f"({self.sql})"

    @property
    def type(self) -> str:
        return self.find_type()

    @property
    def kind(self) -> str:
        """The type name without parameters; all integral types map to `integer`."""
        name = re.match(r"\w+", self.type)[0]
        return "integer" if name in _INTEGER_TYPES else name


SUPPORTED_CLAUSES = frozenset(
    """Aggregate Distinct Except Filter GlobalLimit Intersect Join LateralJoin LocalLimit Offset
    OneRowRelation Project Sort SubqueryAlias Union UnresolvedHaving UnresolvedRelation
    UnresolvedSubqueryColumnAliases UnresolvedWith""".split()
)
COMPARISON_OPERATORS = {
    "EqualTo": "=",
    "LessThan": "<",
    "LessThanOrEqual": "<=",
    "GreaterThan": ">",
    "GreaterThanOrEqual": ">=",
}
COMPATIBLE_EXPRESSIONS = frozenset(
    """Alias UnresolvedAlias UnresolvedAttribute UnresolvedOrdinal UnresolvedStar Literal Collate
    UnresolvedCollation And Or Not EqualNullSafe IsNull IsNotNull In between CaseWhen Like ILike
    RLike Exists InSubquery LateralSubquery ListQuery ScalarSubquery Multiply Remainder UnaryMinus
    BitwiseAnd BitwiseOr StringLocate StringTrim StringTrimLeft StringTrimRight WindowExpression
    WindowSpecDefinition SpecifiedWindowFrame UnspecifiedFrame CurrentRow UnboundedPreceding
    UnboundedFollowing abs array bool_and bool_or btrim char_length coalesce count cume_dist
    dense_rank every first_value greatest lag last_value lead least length lower max md5 min mod
    now ntile nullif octet_length percent_rank rank repeat replace reverse row_number split_part
    translate upper""".split()
)

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
_TEMPORAL_TYPES = ("date", "timestamp", "timestamp_ntz")
# Maps `to_char` tokens to Spark `date_format` patterns. Longer tokens precede their prefixes.
_DATETIME_FORMAT_TOKENS = {
    "YYYY": "yyyy",
    "YY": "yy",
    "Q": "Q",
    "MM": "MM",
    "Mon": "MMM",
    "DDD": "DDD",
    "DD": "dd",
    "Dy": "EEE",
    "HH24": "HH",
    "HH12": "hh",
    "HH": "hh",
    "MI": "mm",
    "SS": "ss",
    "MS": "SSS",
    "US": "SSSSSS",
    "AM": "a",
    "PM": "a",
}


def _dispatch_by_type(
    operand: Operand, action: str, **sql_by_type: str | None
) -> str | None:
    if operand.kind not in sql_by_type:
        raise ViewError(f"{action} {operand.type} may give another value in Spark")
    return sql_by_type[operand.kind]


def _require_literal(operand: Operand, description: str) -> str:
    if operand.constant is None:
        raise ViewError(f"{description} must be a constant")
    return operand.constant


def _raise_error_if(error_condition: str, message: str, value: str) -> str:
    """Build SQL that raises an error for inputs that PostgreSQL rejects but Spark accepts."""
    return f"IF({error_condition}, raise_error('{message}'), {value})"


def _cast_to_text(value: Operand) -> str:
    compatible_types = (
        "void",
        "string",
        "integer",
        "decimal",
        "boolean",
        "date",
        "timestamp_ntz",
    )
    sql_by_type = dict.fromkeys(compatible_types, f"string({value})") | {
        "timestamp": f"string({value}) || '+00'"
    }
    return _dispatch_by_type(value, "printing", **sql_by_type)


def cast(value: Operand, target_type: str) -> str | None:
    """Translate a cast, or return None if it needs no rewrite.

    When casting to an integer, PostgreSQL rounds numerics half away from zero and floats half to
    even, whereas Spark truncates.
    """
    if target_type == "string":
        return _cast_to_text(value)
    if target_type == UNBOUNDED_NUMERIC_TYPE:
        decimal_expr = f"CAST({value} AS decimal(20, 0))"
        return _dispatch_by_type(
            value, "casting", void=decimal_expr, integer=decimal_expr, decimal=value.sql
        )
    if target_type in _INTEGER_TYPES:
        round_function = {"decimal": "round", "double": "rint", "float": "rint"}.get(
            value.kind
        )
        return round_function and f"CAST({round_function}({value}) AS {target_type})"
    if target_type.startswith("array") and value.type != target_type:
        raise ViewError(
            f"casting {value.type} to {target_type} may give another value in Spark"
        )
    if target_type.startswith("decimal") and value.kind in ("double", "float"):
        digits = 15 if value.kind == "double" else 6
        return f"CAST(nullif(format_string('%.{digits}g', {value}), 'null') AS {target_type})"
    return None


def decimal_division_expr(dividend: str, divisor: str, target_type: str) -> str:
    """Build SQL for a division that returns the decimal type `target_type`.

    The quotient is truncated one digit past the target scale to avoid double rounding.
    """
    scale = int(target_type.rpartition(",")[2].rstrip(")")) + 1
    scaled_quotient = f"({dividend}) * 1{'0' * scale}BD div ({divisor})"
    return f"CAST(({scaled_quotient}) * 0.{'1'.zfill(scale)}BD AS {target_type})"


def _divide(left: Operand, right: Operand) -> str:
    """Translate division. Numerics are rejected because the result scale depends on the values."""
    if left.kind == right.kind == "integer":
        result_type = "bigint" if "bigint" in (left.type, right.type) else "int"
        return f"CAST({left} div {right} AS {result_type})"
    return _dispatch_by_type(
        right if right.kind == "double" else left, "dividing", double=None
    )


def _make_additive_rule(operator: str) -> Callable[[Operand, Operand], str | None]:
    def rule(left: Operand, right: Operand) -> str | None:
        if left.kind == "date" and right.kind == "interval":
            return f"CAST({left} AS timestamp_ntz) {operator} {right}"
        if operator == "-" and left.kind == "date" == right.kind:
            return f"datediff({left}, {right})"
        return None

    return rule


def _round(value: Operand, digits: Operand | None = None) -> str:
    if digits is None:
        half_even = f"rint({value})"
        sql_by_type = {
            "decimal": f"round({value})",
            "double": half_even,
            "integer": half_even,
        }
        return _dispatch_by_type(value, "rounding", **sql_by_type)
    scale = int(_require_literal(digits, "the scale of round"))
    rounded = f"CAST(round({value}, {scale}) AS decimal(38, {max(scale, 0)}))"
    return _dispatch_by_type(value, "rounding", decimal=rounded, integer=rounded)


def _floor(value: Operand, sign: str = "") -> str:
    """Translate `floor`, or `ceil` if `sign` is "-".

    Spark would convert a double to an integer, which changes the result of a later division.
    """
    double_expr = (
        f"{sign}(rint({sign}{value}) - int(rint({sign}{value}) > {sign}{value}))"
    )
    decimal_expr = f"{sign}floor({sign}{value})"
    return _dispatch_by_type(
        value, "rounding", decimal=decimal_expr, double=double_expr, integer=double_expr
    )


def _make_double_rule(function: str, error_condition: str) -> Callable[..., str]:
    """Create a rule for a double-precision math function.

    Numeric arguments are rejected because PostgreSQL computes more digits than a double holds.
    """

    def rule(*operands: Operand) -> str:
        for operand in operands:
            _dispatch_by_type(operand, f"{function} of", double=None, integer=None)
        call = f"{function}({', '.join(operand.sql for operand in operands)})"
        return _raise_error_if(
            error_condition.format(*operands, call=call),
            f"{function} is undefined",
            call,
        )

    return rule


def _subscript(array: Operand, place: Operand) -> str:
    return _dispatch_by_type(
        array, "a subscript of", array=f"get({array}, int({place}) - 1)"
    )


def _concat_ws(separator: Operand | str, *parts: Operand) -> str:
    """Translate `concat_ws`, skipping nulls and formatting booleans as `t` or `f`."""
    string_exprs = [
        (
            f"left({_cast_to_text(part)}, 1)"
            if part.kind == "boolean"
            else _cast_to_text(part)
        )
        for part in parts
    ]
    return f"concat_ws({separator}, {', '.join(string_exprs)})"


def _substring(text: Operand, start: Operand, count: Operand | None = None) -> str:
    """Translate `substring`. Positions below 1 count toward the length, never from the end."""
    prefix = text
    if count is not None:
        end = f"int(least(bigint({start}) + {count} - 1, length({text})) + 0 * {count})"
        prefix = _raise_error_if(
            f"{count} < 0", "negative substring length", f"left({text}, {end})"
        )
    substring_expr = f"substr({prefix}, IF({start} < 1, 1, {start}))"
    return _dispatch_by_type(start, "a substring from", integer=substring_expr)


def _make_left_right_rule(function: str) -> Callable[[Operand, Operand], str]:
    """Create a rule for `left` or `right`. A negative count is the number of characters to drop."""
    return lambda text, n: f"{function}({text}, IF({n} < 0, length({text}) + {n}, {n}))"


def _regexp_replace(
    text: Operand, pattern: Operand, replacement: Operand, flags: Operand | None = None
) -> str:
    """Translate `regexp_replace`.

    Without the `g` flag, the first match also captures the rest of the string and appends it
    unchanged, so only that match is replaced.
    """
    pg_pattern = _require_literal(pattern, "a pattern")
    pg_flags = _require_literal(flags, "flags") if flags else ""
    # In an alternation, PostgreSQL prefers the longest match and Java the first.
    if set(pg_flags) - set("gi") or any(
        re.match(r"\||\).", token) for token in PORTABLE_REGEX_TOKEN.findall(pg_pattern)
    ):
        raise ViewError(f"replacing {pg_pattern!r} may give another value in Spark")

    def translate_replacement_token(match: re.Match) -> str:
        group = match[1] and (1 if match[1] == "&" else int(match[1]) + 1)
        return f"${group}" if group else f"\\{match[0][-1]}"

    java_replacement = re.sub(
        r"\\([1-9&])|\\\\|[\\$\d]",
        translate_replacement_token,
        _require_literal(replacement, "a replacement"),
    )
    rest_group = "(?<rest>)" if "g" in pg_flags else "(?s)(?<rest>.*)"
    java_pattern = literal(
        f"({to_java_regex(pg_pattern, 'i' in pg_flags)}){rest_group}"
    )
    return f"regexp_replace({text}, {java_pattern}, {literal(java_replacement + '${rest}')})"


def _to_char(time: Operand, template: Operand) -> str:
    pg_format = _require_literal(template, "a format")
    tokens = re.findall(
        rf"{'|'.join(_DATETIME_FORMAT_TOKENS)}|[-/:., ]+|\"[\w ]+\"", pg_format
    )
    if "".join(tokens) != pg_format or "SSSS" in pg_format:
        raise ViewError(f"the format {pg_format!r} has no equal in Spark")
    parts = [
        (
            f"date_format({time}, '{_DATETIME_FORMAT_TOKENS[token]}')"
            if token in _DATETIME_FORMAT_TOKENS
            else literal(token.strip('"'))
        )
        for token in tokens
    ]
    formatted = f"IF({time} IS NULL, NULL, nullif(concat({', '.join(parts)}), ''))"
    return _dispatch_by_type(
        time, "formatting", **dict.fromkeys(_TEMPORAL_TYPES, formatted)
    )


def _extract(field: Operand, time: Operand) -> str:
    name = _require_literal(field, "a field").lower()
    compatible_fields = (
        "year",
        "quarter",
        "month",
        "week",
        "doy",
        "day",
        "hour",
        "minute",
    )
    integer_exprs = {unit: f"date_part('{unit}', {time})" for unit in compatible_fields}
    integer_exprs |= {"dow": f"dayofweek({time}) - 1", "isodow": f"weekday({time}) + 1"}
    sql_by_field = {
        unit: f"CAST({expr} AS decimal(10, 0))" for unit, expr in integer_exprs.items()
    }
    sql_by_field["second"] = f"date_part('second', {time})"
    if time.kind == "date":
        sql_by_field["epoch"] = f"unix_date({time}) * 86400BD"
    else:
        sql_by_field["epoch"] = f"unix_micros(CAST({time} AS timestamp_ltz)) * 0.000001"
    if name not in sql_by_field:
        raise ViewError(f"the field {name} has no equal in Spark")
    return _dispatch_by_type(
        time, "a field of", **dict.fromkeys(_TEMPORAL_TYPES, sql_by_field[name])
    )


def _date_trunc(field: Operand, time: Operand) -> str:
    name = _require_literal(field, "a field").lower()
    if name not in (
        "year",
        "quarter",
        "month",
        "week",
        "day",
        "hour",
        "minute",
        "second",
    ):
        raise ViewError(f"the field {name} has no equal in Spark")
    truncated = f"date_trunc('{name}', {time})"
    truncated_ntz = f"CAST({truncated} AS timestamp_ntz)"
    return _dispatch_by_type(
        time,
        "truncating",
        date=truncated,
        timestamp=truncated,
        timestamp_ntz=truncated_ntz,
    )


_power = _make_double_rule(
    "power", "abs({call}) >= double('inf') AND abs({0} * {1}) < double('inf')"
)

# Each rule takes a construct's operands and returns Spark SQL, or None if no rewrite is needed.
TRANSLATION_RULES: dict[str, Callable[..., str | None]] = {
    "Add": _make_additive_rule("+"),
    "Subtract": _make_additive_rule("-"),
    "Divide": _divide,
    "BitwiseXor": _power,
    "Concat": lambda left, right: f"{_cast_to_text(left)} || {_cast_to_text(right)}",
    "Substring": _substring,
    "UnresolvedExtractValue": _subscript,
    "array_length": lambda array, dimension: f"IF({dimension} = 1, nullif(array_size({array}), 0), NULL)",
    "array_to_string": lambda array, separator: (
        cast(array, "array<string>") or f"array_join({array}, {separator})"
    ),
    "avg": lambda value, *_: _dispatch_by_type(
        value, "averaging", double=None, float=None
    ),
    "cardinality": lambda array: f"array_size({array})",
    "ceil": lambda value: _floor(value, "-"),
    "ceiling": lambda value: _floor(value, "-"),
    "concat": lambda *parts: _concat_ws("''", *parts),
    "concat_ws": _concat_ws,
    "date": lambda time: f"CAST({time} AS date)",
    "date_part": lambda field, time: f"double({_extract(field, time)})",
    "date_trunc": _date_trunc,
    "extract": _extract,
    "floor": lambda value: _floor(value),
    "left": _make_left_right_rule("left"),
    "ln": _make_double_rule("ln", "{0} <= 0"),
    "log": _make_double_rule("log10", "{0} <= 0"),
    "log10": _make_double_rule("log10", "{0} <= 0"),
    "ltrim": lambda text, characters="' '": f"trim(LEADING {characters} FROM {text})",
    "power": _power,
    "regexp_replace": _regexp_replace,
    "right": _make_left_right_rule("right"),
    "round": _round,
    "rtrim": lambda text, characters="' '": f"trim(TRAILING {characters} FROM {text})",
    "sqrt": _make_double_rule("sqrt", "{0} < 0"),
    "strpos": lambda text, substring: f"instr({text}, {substring})",
    "substr": _substring,
    "substring": _substring,
    "sum": lambda value, *_: _dispatch_by_type(
        value, "summing", integer=None, decimal=None, double=None
    ),
    "to_char": _to_char,
}
