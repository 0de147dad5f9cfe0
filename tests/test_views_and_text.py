"""Tests for evaluating views from their SQL, plus sample data for typed CSV and JSON migration."""

import json
from datetime import date
from decimal import Decimal

import pytest

from tablecontext import (
    Declared,
    DeclaredSource,
    Migration,
    ParquetSource,
)
from tablecontext.operators.documents import explode_document_lines
from tablecontext.operators.frames import create_local_df
from tablecontext.sinks.store import DOCUMENTS, SKIPPED_VIEWS
from tablecontext.sources.base import ViewError
from tablecontext.sources.views import materialize_view, run_view
from tests.support import collect_as_dict, collect_sorted_rows, utc

NOTES = [(1, "it's {a}"), (2, "public.\\n::text;"), (3, "OPEN")]


def get_view_rows(spark, view_sql):
    def load_table(name):
        if name != "My Notes":
            raise FileNotFoundError(name)
        return create_local_df(spark, NOTES, "id long, note string")

    return collect_sorted_rows(run_view(spark, view_sql, "public", load_table))


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            """SELECT id FROM public."My Notes" WHERE note = 'it''s {a}'::text;\n""",
            [(1,)],
        ),
        (
            """SELECT id FROM "My Notes" WHERE note IN ('public.\\n::text;', 'open') -- x""",
            [(2,)],
        ),
        (
            """WITH m AS (SELECT max(id) AS n FROM "My Notes") SELECT (TABLE m)::text""",
            [("3",)],
        ),
        ("SELECT 1::double precision", [(1.0,)]),
    ],
)
def test_supports_postgres_syntax(spark, text, expected):
    assert get_view_rows(spark, text) == expected


@pytest.mark.parametrize(
    "text",
    [
        None,
        "DROP TABLE x",
        "SELECT 1; SELECT 2",
        "SELECT 1) UNION (SELECT 2",
        "SELECT * FROM missing",
        'SELECT * FROM other."My Notes"',
        "SELECT * FROM text.`/etc/hostname`",
        "SELECT * FROM IDENTIFIER('te' || 'xt.`/etc/hostname`')",
        "SELECT reflect('java.lang.System', 'getenv', 'HOME')",
        'SELECT (id)::numeric / 3 FROM "My Notes"',
        'SELECT avg(id) FROM "My Notes"',
        'SELECT 2 * id ^ 2 FROM "My Notes"',
        'SELECT DISTINCT ON (id) id FROM "My Notes"',
        'SELECT (note)::character varying(2) FROM "My Notes"',
        'SELECT ((id)::double precision)::text FROM "My Notes"',
        'SELECT initcap(note) FROM "My Notes"',
        'SELECT 1 WHERE EXISTS (SELECT array_agg(id) FROM "My Notes")',
        "SELECT regexp_replace('ab', 'a|ab', 'x')",
        "SELECT 'a' ~ '[[:alpha:]]'",
        "SELECT to_char(now(), 'Month')",
        'SELECT unheard_of(id) FROM "My Notes"',
    ],
)
def test_rejects_invalid_unsafe_or_unsupported_sql(spark, text):
    with pytest.raises(ViewError):
        get_view_rows(spark, text)


SAMPLE_SCHEMA = (
    "k int, n decimal(5,2), x double, s string, a array<int>, d date, t timestamp"
)
SAMPLE_ROWS = [
    (
        -7,
        Decimal("2.50"),
        2.5,
        "aaa\n",
        [5, None],
        date(2024, 1, 7),
        utc(2024, 3, 10, 0, 30, 5),
    ),
    (None, Decimal("-2.70"), None, None, [], None, None),
]
# Expected results of each expression for the two SAMPLE_ROWS, based on the PostgreSQL manual.
EXPECTED_BY_EXPRESSION = {
    "((k / 2) / 2)": (-1, None),
    "(k / (2)::double precision)": (-3.5, None),
    "(n)::integer": (3, -3),
    "x::bigint": (2, None),
    "CAST(CAST((SELECT 0 AS text) + n AS integer) AS text)": ("3", "-3"),
    "round(x) + floor(x) / 4 + ceil(x)": (5.5, None),
    "(round(n, 3))::text": ("2.500", "-2.700"),
    "(n > (1)::numeric) AND n <> '-1.5'::numeric": (True, False),
    "concat(s, 'x'::text, k, k < 0)": ("aaa\nx-7t", "x"),
    "s || k || '!'": ("aaa\n-7!", None),
    "a[1]": (5, None),
    "coalesce(a[0], a[3], a[(-2)], 0)": (0, 0),
    "array_length(a, 1)": (2, None),
    "EXTRACT(dow FROM d) + EXTRACT(isodow FROM t)": (7, None),
    "to_char(t, 'YYYY-MM-DD\"T\"HH24:MI'::text)": ("2024-03-10T00:30", None),
    "(date_trunc('day'::text, t) + '1 day 02:00:00'::interval)::text": (
        "2024-03-11 02:00:00+00",
        None,
    ),
    "(round((n / (3)::numeric), 2))::text": ("0.83", "-0.90"),
    "(SELECT ((avg(n * 5))::numeric(4,0))::text FROM samples)": ("-1", "-1"),
    "((t)::date - d) / 7": (9, None),
    "(3 ^ 2) + log((100)::double precision)": (11, 11),
    r"regexp_replace(s, '(a)'::text, '$\11'::text)": ("$a1aa\n", None),
    "regexp_replace(s, 'A', 'b', 'gi')": ("bbb\n", None),
    "(s ~~ 'a%'::text) AND s !~~* 'B_' AND s ~* '^A+.$' AND s !~ 'a$'": (True, None),
    "((s)::text ~~ 'b%')::integer": (0, None),
    "k = ANY (ARRAY[1, '-7'::integer])": (True, None),
    "(s)::text <> ALL ((ARRAY['b'::character varying])::text[])": (True, None),
    "6 = ANY (a)": (None, False),
    'substr(s, -1, 4) || "left"(s, -3) || SUBSTRING(s FROM 4)': ("aaa\n", None),
    "ltrim('xyx', 'x')": ("yx", "yx"),
    "CASE k / 2 WHEN 1 THEN 'one' WHEN -3 THEN 'three' END": ("three", None),
    "'ab  ' = 'ab'::bpchar": (True, True),
    "row_number() OVER (ORDER BY k / 2)": (1, 2),
    "sum(1) OVER (ORDER BY k DESC ROWS UNBOUNDED PRECEDING) / 2": (1, 0),
    "(SELECT max(k) FROM (SELECT k FROM samples ORDER BY k LIMIT 1) least)": (-7, -7),
    "(SELECT sum(k) / 2 FROM samples HAVING sum(k) / 7 < 0)": (-3, -3),
}


def run_sample_view(spark, view_sql):
    return run_view(
        spark,
        view_sql,
        "public",
        lambda name: create_local_df(spark, SAMPLE_ROWS, SAMPLE_SCHEMA),
    )


def test_expressions_follow_postgres_semantics_with_ansi_disabled(spark, configure):
    configure({"spark.sql.ansi.enabled": "false"})
    select_list = ", ".join(
        f"{expression} AS c{i}" for i, expression in enumerate(EXPECTED_BY_EXPRESSION)
    )
    rows = materialize_view(
        run_sample_view(spark, f"SELECT n, {select_list} FROM samples")
    ).collect()
    assert (
        dict(
            zip(
                EXPECTED_BY_EXPRESSION,
                zip(*(row[1:] for row in sorted(rows, reverse=True))),
            )
        )
        == EXPECTED_BY_EXPRESSION
    )


@pytest.mark.parametrize(
    "value", ["k / 0", "sqrt(k)", "(SELECT n FROM samples)", "(s)::date"]
)
def test_runtime_data_error_raises_view_error(spark, value):
    view_df = run_sample_view(spark, f"SELECT {value} AS v FROM samples")
    with pytest.raises(ViewError, match="SQLSTATE"):
        materialize_view(view_df)


def test_file_read_error_is_not_wrapped_in_view_error(spark, tmp_path):
    (tmp_path / "t.parquet").write_text(
        "Made up for the test: this is no Parquet file."
    )
    corrupt_df = spark.read.schema("k int").parquet(str(tmp_path / "t.parquet"))
    with pytest.raises(Exception, match="FAILED_READ_FILE") as exc_info:
        materialize_view(
            run_view(spark, "SELECT k FROM t", "public", lambda name: corrupt_df)
        )
    assert not isinstance(exc_info.value, ViewError)


def test_resolves_nested_views_and_records_skipped_views(spark, store, tmp_path):
    spark.range(4).write.parquet(str(tmp_path / "t.parquet"))
    sql_by_view = {
        "a": "SELECT id FROM b WHERE id > 0",
        "b": "SELECT id % 2 AS id FROM t",
        "circle": "SELECT id FROM circle",
        "failing": "SELECT 1 % id AS id FROM t",
    }
    declared_views = {
        name: Declared(spark.range(0), view_sql=view_sql)
        for name, view_sql in sql_by_view.items()
    }
    source = ParquetSource(
        spark, str(tmp_path), catalog=DeclaredSource(spark, declared_views).catalog()
    )
    Migration(source, "public").run(store)
    documents_df = store.read(DOCUMENTS)
    lines_df = explode_document_lines(documents_df.filter("pg_table = 'a'"))
    assert collect_sorted_rows(lines_df, "line") == [("a/1 - id: 1.",)] * 2
    definitions_df = documents_df.filter("definition IS NOT NULL")
    assert collect_as_dict(definitions_df, "pg_table", "definition.row_count") == {
        "a": 2,
        "b": 4,
    }
    skip_reasons = collect_as_dict(store.read(SKIPPED_VIEWS), "source_name", "reason")
    assert skip_reasons.pop("public.circle") == "public.circle reads itself"
    assert "ZERO" in skip_reasons.pop("public.failing") and not skip_reasons


COLUMN_TYPES = {
    "n": "numeric",
    "ok": "boolean",
    "tags": "ARRAY",
    "sizes": "ARRAY",
    "facts": "jsonb",
}
# The last three records in both exports are intentionally malformed.
EXPORTS = {
    "csv": r'''n,ok,tags,sizes,facts
10,t,"{a,""b \""c"",NULL,""NULL"",""""}","{1,NULL}","{""x"": 1.50}"
7.50,f,{},,
2,,,,
100000000000000000001,,,,
99999999999999999999,,,,
"3",maybe,"{}",,
4,,,{x},
5,t
''',
    "json": r"""
{"n":10,"ok":true,"tags":["a","b \"c",null,"NULL",""],"sizes":[1,null],"facts":{"x":1.50}}
{"n": 7.50, "ok": false, "tags": []}
{"n": 2, "ok": null}
{"n": 100000000000000000001}
{"n": 99999999999999999999}
{"n": 3, "ok": "maybe"}
{"n": 4, "sizes": ["x"]}
{"n": 5, "ok": t
""",
}


# Synthetic exports. The last three records are intentionally invalid: a ragged array,
# a type mismatch and an out-of-range interval.
NESTED_EXPORTS = {
    "csv": [
        "id,grid,words,age",
        r'1,"{{1,NULL},{3,4}}","{{{""a,}\\"",NULL}},{{""NULL"",e}}}",'
        "1 year -2 mons 3 days -104:00:06.5",
        '2,"[0:1]={7,8}",{x},00:00:00',
        "3,{},,",
        '4,"{{1,2},{3}}","{""two\r\nlines""}",',
        '5,"{{x}}",,',
        '"6",,,1 day 00:61:00',
    ],
    "json": [
        r'{"id": 1, "grid": [[1, null], [3, 4]], "words": [[["a,}\\", null]], [["NULL", "e"]]], '
        '"age": "1 year -2 mons 3 days -104:00:06.5"}',
        '{"id": 2, "grid": [7, 8], "words": ["x"], "age": "00:00:00"}',
        '{"id": 3, "grid": []}',
        '{"id": 4, "grid": [[1, 2], 3]}',
        '{"id": 5, "grid": [["x"]]}',
        '{"id": 6, "age": "1 day 00:61:00"}',
    ],
}
