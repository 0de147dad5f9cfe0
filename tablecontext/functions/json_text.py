"""Serialize values as compact JSON, with the standard formatting of numbers, times and escapes."""

from __future__ import annotations

import json

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DayTimeIntervalType,
    IntegralType,
    MapType,
    NullType,
    NumericType,
    StringType,
    StructType,
    VariantType,
    YearMonthIntervalType,
)

from tablecontext.functions.numbers import (
    FLOATING_TYPES,
    is_finite,
    number_format_steps,
)
from tablecontext.functions.sql import identifier, literal, compose_steps
from tablecontext.functions.times import TEMPORAL_TYPES, iso_format_steps

INTERVAL_TYPES = (DayTimeIntervalType, YearMonthIntervalType)
NESTED_TYPES = (ArrayType, MapType, StructType)
# Schemas for values that no Spark type can represent. `_json` holds the serialized value.
SERIALIZED_ARRAY_SCHEMA = "struct<_json:string>"
SERIALIZED_INTERVAL_SCHEMA = "struct<_seconds:decimal(30,6),_json:string>"

# Control characters whose six-character Unicode escape contains a hex letter.
_HEX_LETTER_CONTROL_CODES = (0x0B, 0x0E, 0x0F, 0x1A, 0x1B, 0x1C, 0x1D, 0x1E, 0x1F)


def to_json(value: str, keep_nulls: bool = True) -> str:
    """Call Spark's built-in `to_json`, overriding the session's setting for null fields."""
    return f"to_json({value}, map('ignoreNullFields', '{str(not keep_nulls).lower()}'))"


def lower_escapes(text: str) -> str:
    """Lowercase the hexadecimal escapes in Spark's JSON output."""
    # JSON never contains a raw NUL, so it is a safe placeholder for protecting escaped backslashes.
    replacements = [
        (f"\\u{code:04X}", f"\\u{code:04x}") for code in _HEX_LETTER_CONTROL_CODES
    ]
    lowercased = text
    for old, new in [("\\\\", "\0"), *replacements, ("\0", "\\\\")]:
        lowercased = f"replace({lowercased}, {literal(old)}, {literal(new)})"
    return rf"IF(contains({text}, r'\u00'), {lowercased}, {text})"


def json_text(value: str, data_type: DataType) -> str:
    """Serialize a value of any type as JSON. Nulls, binary values, NaN and infinities yield null."""
    if data_type.simpleString() in (
        SERIALIZED_ARRAY_SCHEMA,
        SERIALIZED_INTERVAL_SCHEMA,
    ):
        return f"{value}._json"
    if isinstance(data_type, NESTED_TYPES):
        return (
            to_json(value)
            if _supports_native_json(data_type)
            else _nested_to_json(value, data_type)
        )
    if isinstance(data_type, VariantType):
        return to_json(value)
    if isinstance(data_type, FLOATING_TYPES):
        return f"CASE WHEN {is_finite(value)} THEN {compose_steps(value, number_format_steps(data_type))} END"
    if isinstance(data_type, NumericType):
        return compose_steps(value, number_format_steps(data_type))
    if isinstance(data_type, BooleanType):
        return f"CAST({value} AS string)"
    if isinstance(data_type, TEMPORAL_TYPES):
        return (
            f"""concat('"', {compose_steps(value, iso_format_steps(data_type))}, '"')"""
        )
    if isinstance(data_type, INTERVAL_TYPES):
        return _interval_to_json(value, data_type)
    if isinstance(data_type, (BinaryType, NullType)):
        return literal(None)
    return _string_to_json(value)


def _supports_native_json(data_type: DataType) -> bool:
    """Return whether `to_json` already produces the required format for every leaf type."""
    if isinstance(data_type, ArrayType):
        return _supports_native_json(data_type.elementType)
    if isinstance(data_type, MapType):
        return isinstance(data_type.keyType, StringType) and _supports_native_json(
            data_type.valueType
        )
    if isinstance(data_type, StructType):
        return all(_supports_native_json(field.dataType) for field in data_type)
    return isinstance(data_type, (StringType, IntegralType, BooleanType))


def _nested_to_json(value: str, data_type: DataType) -> str:
    if isinstance(data_type, ArrayType):
        element = _member_to_json("_element", data_type.elementType)
        return f"concat('[', array_join(transform({value}, _element -> {element}), ','), ']')"
    if isinstance(data_type, MapType):
        key = _string_to_json("_entry.key")
        member = _member_to_json("_entry.value", data_type.valueType)
        entries = (
            f"transform(map_entries({value}), _entry -> concat({key}, ':', {member}))"
        )
        return f"concat('{{', array_join({entries}, ','), '}}')"
    members = {
        field.name: _member_to_json(f"{value}.{identifier(field.name)}", field.dataType)
        for field in data_type
    }
    return _build_json_object(value, members)


def _member_to_json(value: str, data_type: DataType) -> str:
    return f"coalesce({json_text(value, data_type)}, 'null')"


def _build_json_object(value: str, members: dict[str, str]) -> str:
    """Build a JSON object from serialized members, skipping nulls. A null `value` yields null."""
    pairs = "".join(
        f", {literal(json.dumps(name, ensure_ascii=False) + ':')} || {member_json}"
        for name, member_json in members.items()
    )
    return f"CASE WHEN {value} IS NOT NULL THEN concat('{{', concat_ws(','{pairs}), '}}') END"


def _string_to_json(value: str) -> str:
    json_array = to_json(f"array(CAST({value} AS string))")
    return f"CASE WHEN {value} IS NOT NULL THEN btrim({json_array}, '[]') END"


def _interval_to_json(value: str, data_type: DataType) -> str:
    """Serialize an interval's non-zero parts as an object, such as `{"days":2,"minutes":30}`."""
    if isinstance(data_type, YearMonthIntervalType):
        units = ["year", "month"]
    else:
        units = ["day", "hour", "minute", "second"]
    parts = {
        f"{unit}s": f"CAST(nullif(CAST(extract({unit} FROM {value}) AS int), 0) AS string)"
        for unit in units
    }
    if "second" in units:
        millis = f"CAST(nullif(extract(second FROM {value}) % 1 * 1000, 0) AS string)"
        parts["milliseconds"] = rf"regexp_replace({millis}, r'\.?0*\z', '')"
    return _build_json_object(value, parts)
