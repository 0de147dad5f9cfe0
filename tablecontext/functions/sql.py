"""SQL builders that quote and escape catalog names and values to prevent SQL injection."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

# A transformation step that maps an input SQL expression to an output SQL expression.
Step = Callable[[str], str]


def identifier(name: str) -> str:
    """Quote a column or field name, which may contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str | None) -> str:
    """Build a string literal. `$` is also escaped, because Spark would substitute `${...}`."""
    if text is None:
        return "CAST(NULL AS string)"
    escaped = re.sub(
        r"['\\$\x00-\x1f]", lambda match: f"\\u{ord(match.group()):04x}", text
    )
    return f"'{escaped}'"


def string_array(values: Iterable[str]) -> str:
    return f"CAST(array({', '.join(map(literal, values))}) AS array<string>)"


def number_array(numbers: Sequence, element_type: str) -> str:
    """Build a constant array that stays a single query plan node regardless of its length."""
    return f"from_json('{json.dumps(numbers)}', 'array<{element_type}>')"


def is_in(value: str, candidates: Iterable[str]) -> str:
    """Build an `IN` predicate over string literals, or `false` if there are no candidates."""
    in_list = ", ".join(map(literal, candidates))
    return f"({value} IN ({in_list}))" if in_list else "false"


def compose_steps(value: str, steps: Iterable[Step]) -> str:
    """Compose steps into one expression. Operands are repeated, so use only for simple values."""
    return reduce(lambda operand, step: step(operand), steps, value)


def as_string(value: str) -> str:
    return f"CAST({value} AS string)"
