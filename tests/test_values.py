"""Tests for formatting values of each data type as text."""

import json
import math
import random
import re
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablecontext.functions.parsed_json import normalize_json_column, normalize_json
from tablecontext.functions.sql import literal
from tablecontext.functions.values import time_format_steps
from tablecontext.operators.printing import build_format_recipe, select_stepwise
from tablecontext.options import DEFAULT_OPTIONS, Options
from tests.support import utc

WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r \xa0\u1680\u2028\u2029\u202f\u205f\u3000\ufeff"
    + "".join(map(chr, range(0x2000, 0x200B)))
)


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def either_mode(request, configure):
    configure({"spark.sql.ansi.enabled": request.param})


def texts(spark, values, data_type, options=DEFAULT_OPTIONS):
    df = spark.createDataFrame([(value,) for value in values], f"v {data_type}")
    return [
        row.t
        for row in select_stepwise(
            df, {"t": build_format_recipe(df, "v", options)}
        ).collect()
    ]


def reference_clean_text(text):
    text = re.sub(f"[{WHITESPACE_CHARS}]+", " ", text).strip(" ")
    return text[:400] + "..." if len(text) > 400 else text or None


def test_collapses_exactly_the_listed_whitespace_chars(spark):
    characters = [chr(code) for code in range(0xFFFF) if not 0xD800 <= code <= 0xDFFF]
    results = texts(spark, [f"a{char}{char}b" for char in characters], "string")
    assert {char for char, text in zip(characters, results) if text == "a b"} == set(
        WHITESPACE_CHARS
    )


def test_truncates_text_by_code_points_without_retrimming(spark):
    values = [
        None,
        "",
        " \n",
        "😀" * 400,
        "😀" * 401,
        "x" * 399 + " y",
        " " * 900 + "z",
    ]
    expected = [
        None,
        None,
        None,
        "😀" * 400,
        "😀" * 400 + "...",
        "x" * 399 + " ...",
        "z",
    ]
    assert texts(spark, values, "string") == expected
    assert texts(spark, expected, "string") == expected


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.text(WHITESPACE_CHARS + "\x85\u200bab.é😀", max_size=600),
        min_size=1,
        max_size=40,
    )
)
def test_text_cleaning_matches_reference_implementation(spark, values):
    assert texts(spark, values, "string") == [
        reference_clean_text(value) for value in values
    ]


def test_cleans_long_text_in_full_before_truncating(spark):
    assert texts(spark, ["ab " * 300_000, " " * 900_000 + "end"], "string") == [
        ("ab " * 134)[:400] + "...",
        "end",
    ]


@pytest.mark.usefixtures("either_mode")
def test_formats_double_edge_cases(spark):
    cases = [
        (23.0, "23"),
        (-0.0, "0"),
        (1e7, "10000000"),
        (12345678.5, "12345678.5"),
        (1e-4, "0.0001"),
        (1e-6, "0.000001"),
        (-2.5e-7, "-2.5e-7"),
        (1e15 + 0.5, "1000000000000000.5"),
        (2.0**63, "9223372036854776000"),
        (1e20, "100000000000000000000"),
        (1e21, "1e+21"),
        (2e23, "2e+23"),
        (1e120, "1e+120"),
        (5e-324, "5e-324"),
        (1.7976931348623157e308, "1.7976931348623157e+308"),
        (math.nan, "NaN"),
        (-math.inf, "-Infinity"),
        (None, None),
    ]
    assert texts(spark, [value for value, _ in cases], "double") == [
        text for _, text in cases
    ]


def test_doubles_use_shortest_round_trip_representation(spark):
    rng = random.Random(1)
    values = [rng.uniform(-1, 1) * 10 ** rng.randint(-9, 23) for _ in range(5000)]
    values += [
        float(f"{rng.randint(1, 9999)}e{rng.randint(-40, 40)}") for _ in range(5000)
    ]
    values += [
        sign * 2.0**exponent for exponent in range(-1074, 1024) for sign in (1, -1)
    ]
    expected = [
        format(
            Decimal(repr(value)).normalize(), "f" if 1e-6 <= abs(value) < 1e21 else "e"
        )
        for value in values
    ]
    assert texts(spark, values, "double") == expected


@pytest.mark.usefixtures("either_mode")
@pytest.mark.parametrize(
    ("data_type", "value", "expected"),
    [
        ("bigint", -(2**63), "-9223372036854775808"),
        ("float", 0.1, "0.1"),
        ("decimal(5,2)", Decimal("7.5"), "7.50"),
        ("decimal(30,10)", Decimal("1e-9"), "0.0000000010"),
        (
            "decimal(30,10)",
            Decimal("12345678901234567890.5"),
            "12345678901234567890.5000000000",
        ),
        ("boolean", False, "false"),
        ("binary", b"\x01", None),
        ("date", date(1939, 11, 23), "1939-11-23T00:00:00.000Z"),
        ("timestamp", utc(2024, 1, 1, 0, 0, 7, 179999), "2024-01-01T00:00:07.179Z"),
        (
            "timestamp",
            utc(1969, 12, 31, 23, 59, 59, 999999),
            "1969-12-31T23:59:59.999Z",
        ),
        ("timestamp_ntz", datetime(2024, 3, 10, 2, 30), "2024-03-10T02:30:00.000Z"),
        (
            "timestamp_ntz",
            datetime(1950, 1, 1, 0, 0, 0, 1999),
            "1950-01-01T00:00:00.001Z",
        ),
        ("array<double>", [42.0, math.nan, None, 0.5], "[42,null,null,0.5]"),
        ("array<array<double>>", [[1.0], None, []], "[[1],null,[]]"),
        ("array<int>", [], "[]"),
        ("array<date>", [date(2020, 2, 29)], '["2020-02-29T00:00:00.000Z"]'),
        ("map<int,double>", {3: 1.0}, '{"3":1}'),
        ("struct<a:string,`b.c`:double>", ("[x  y]", None), '{"a":"[x y]","b.c":null}'),
        ("struct<a:string,b:int>", (None, None), '{"a":null,"b":null}'),
        ("struct<a:string,b:double>", None, None),
        (
            "interval day to second",
            timedelta(days=2, minutes=30, milliseconds=250),
            '{"days":2,"minutes":30,"milliseconds":250}',
        ),
    ],
)
def test_formats_value_by_data_type(spark, data_type, value, expected):
    assert texts(spark, [value, None], data_type) == [expected, None]


def test_json_string_escaping_matches_json_dumps(spark):
    values = [
        ["".join(map(chr, range(32)))],
        ['"/\\', None],
        ["\\u001F\x1f"],
        ["é\x7f😀"],
    ]
    expected = [
        json.dumps(value, ensure_ascii=False, separators=(",", ":")) for value in values
    ]
    assert texts(spark, values, "array<string>") == expected


def test_max_value_chars_applies_to_non_string_types(spark):
    options = Options(max_value_chars=4)
    assert texts(spark, [1234, 12345], "int", options) == ["1234", "1234..."]
    assert texts(spark, [[1, 2, 3]], "array<int>", options) == ["[1,2..."]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("[1.50, -0, 1e2, 1E21, 12e-8, 1e999]", "[1.5,0,100,1e+21,1.2e-7,null]"),
        ("9007199254740993", "9007199254740992"),
        (
            r'{"b": 0, "10": 1, "a": 2, "2": {}, "\u0062": 3}',
            '{"2":{},"10":1,"b":3,"a":2}',
        ),
        (
            '{"4294967295": 0, "01": 0, "4294967294": 0}',
            '{"4294967294":0,"4294967295":0,"01":0}',
        ),
        (r'["\u00e9\/\ud83d\ude00\u001F\ud800 ]"]', r'["é/😀\u001f\ud800 ]"]'),
        ('"null"', "null"),
        ("[ " * 20_000 + "]" * 20_000, "[" * 20_000 + "]" * 20_000),
        ('{"cut": [1', '{"cut": [1'),
        (
            "[-0.05, 10.0, 1.01, -1e-5, 1e16]",
            "[-0.05,10,1.01,-0.00001,10000000000000000]",
        ),
        ('[1e-7, "1.0 -0.0 1e-07"]', '[1e-7,"1.0 -0.0 1e-07"]'),
        (
            '{"b": [7], "1": ' * 20_000 + '"[0]"' + "}" * 20_000,
            '{"1":' * 20_000 + '"[0]"' + ',"b":[7]}' * 20_000,
        ),
        *((text, text) for text in ["[1 2}", "1_000", "nan", "[NaN]", "[1,]", ""]),
        ("[ " * 20_000 + "}", "[ " * 20_000 + "}"),
    ],
    ids=lambda text: text[:12],
)
def test_normalize_json_formats_parsed_value(text, expected):
    assert normalize_json(text) == expected


def test_normalize_json_column_compacts_json_strings(spark):
    cases = {
        '{"z": [1, 2], "a": "x \\" y"}': '{"z":[1,2],"a":"x \\" y"}',
        '"a\\"b"': 'a"b',
        "null": None,
    }
    df = spark.createDataFrame([(text,) for text in cases], "v string")
    assert dict(df.select("v", normalize_json_column(df.v)).collect()) == cases


@pytest.mark.usefixtures("either_mode")
def test_normalizes_timestamp_strings_and_nulls_invalid_inputs(spark):
    valid_cases = {
        "2024-02-29": "2024-02-29T00:00:00.000Z",
        " 2024-01-07 \xa002:45\n": "2024-01-07T02:45:00.000Z",
        "2024-01-07T02:45Z": "2024-01-07T02:45:00.000Z",
        "2024-01-01T00:30:00.999999999+05:30": "2023-12-31T19:00:00.999Z",
        "2024-01-01T23:00:00.5-18:00": "2024-01-02T17:00:00.500Z",
    }
    invalid_inputs = [
        "",
        "now",
        "2024",
        "2024-1-7",
        "2023-02-29",
        "0000-00-00",
        "2024-01-01Z",
        None,
    ]
    invalid_inputs += [
        f"2024-01-01T{time_part}"
        for time_part in ("24:00", "10:60", "10:00:60", "10:00+18:01")
    ]
    invalid_inputs += [
        "2024-01-01\x85",
        "2024-01-01T10:00.5",
        "2024-01-01T10:00:00.1234567890",
    ]
    df = spark.createDataFrame(
        [(text,) for text in [*valid_cases, *invalid_inputs]], "v string"
    )
    parsed_df = select_stepwise(
        df, {"t": ("v", time_format_steps(df.schema["v"].dataType))}, ["v"]
    )
    assert dict(parsed_df.collect()) == valid_cases | dict.fromkeys(invalid_inputs)


def test_sql_literal_round_trips_special_characters(spark):
    text = "it's \\' \\u0041 ${spark.master} \0\n%_ \\% 😀 --"
    assert spark.range(1).selectExpr(literal(text)).first()[0] == text
