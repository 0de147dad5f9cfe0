"""Format typed values as the text used in rendered lines.

Formatting is a list of steps, each of which may reference its operand several times. Applying them
in successive projections, as `operators.printing` does, evaluates each step only once.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    NumericType,
    TimestampType,
)

from tablecontext.functions.json_text import (
    INTERVAL_TYPES,
    NESTED_TYPES,
    json_text,
    lower_escapes,
)
from tablecontext.functions.numbers import SERIALIZED_NUMBER_SCHEMA, number_format_steps
from tablecontext.functions.sql import Step, as_string, literal
from tablecontext.functions.text import cap_length, normalise_spaces
from tablecontext.functions.times import TEMPORAL_TYPES, iso_format_steps, parse_time
from tablecontext.options import MAX_VALUE_CHARS

_BOUNDED_LENGTH_TYPES = (NumericType, BooleanType, *TEMPORAL_TYPES)
# Longest output of a bounded-length type: a 38-digit decimal with sign, leading zero and point.
_MAX_BOUNDED_TEXT_CHARS = 41


def untruncated_format_steps(data_type: DataType) -> list[Step]:
    """Return steps that format a value in full with normalised whitespace. Binary yields null."""
    if isinstance(data_type, BinaryType):
        return [lambda value: literal(None)]
    if isinstance(data_type, NumericType):
        return number_format_steps(data_type)
    if data_type.simpleString() == SERIALIZED_NUMBER_SCHEMA:
        return [lambda value: f"{value}._written"]
    if isinstance(data_type, BooleanType):
        return [as_string]
    if isinstance(data_type, TEMPORAL_TYPES):
        return iso_format_steps(data_type)
    if isinstance(data_type, NESTED_TYPES + INTERVAL_TYPES):
        return [
            partial(json_text, data_type=data_type),
            lower_escapes,
            normalise_spaces,
        ]
    return [lambda value: normalise_spaces(as_string(value))]


def value_format_steps(
    data_type: DataType, max_chars: int = MAX_VALUE_CHARS
) -> list[Step]:
    """Return steps that format a value and truncate it to `max_chars`. Empty text yields null."""
    if is_never_truncated(data_type, max_chars):
        return untruncated_format_steps(data_type)
    return [
        *untruncated_format_steps(data_type),
        partial(cap_length, max_chars=max_chars),
    ]


def time_format_steps(data_type: DataType) -> list[Step]:
    """Return steps that format a date, timestamp or time string as ISO text, or null if invalid."""
    if isinstance(data_type, TEMPORAL_TYPES):
        return untruncated_format_steps(data_type)
    return [
        *untruncated_format_steps(data_type),
        parse_time,
        *iso_format_steps(TimestampType()),
    ]


def is_never_truncated(data_type: DataType, max_chars: int) -> bool:
    """Return whether all formatted values of this type fit within `max_chars`."""
    always_fits = (
        isinstance(data_type, _BOUNDED_LENGTH_TYPES)
        and max_chars >= _MAX_BOUNDED_TEXT_CHARS
    )
    return always_fits or isinstance(data_type, BinaryType)
