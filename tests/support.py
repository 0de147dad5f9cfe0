"""Shared test helpers and a small synthetic lending library dataset for migration tests."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, timedelta
from pathlib import Path
from urllib.parse import urlparse

import duckdb

from tablecontext import Declared, DeclaredSource, ForeignKey


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame's rows as tuples, sorted with nulls last."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()), key=lambda row: [(v is None, v) for v in row]
    )


def collect_as_dict(df, key_col, value_col):
    return dict(df.select(key_col, value_col).collect())


def table_size_bytes(df):
    return sum(Path(urlparse(file).path).stat().st_size for file in df.inputFiles())


def get_physical_plan(df):
    """Return the physical plan as a string. The plan is final once the DataFrame has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def utc(*parts):
    return datetime(*parts, tzinfo=UTC)


def connect_duckdb(data_dir):
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def assert_same_result(df, relation):
    """Assert that columns and rows match, counting duplicates and rounding floats to seven decimals."""

    def normalize_value(value):
        if isinstance(value, datetime):
            return value.timestamp()
        return round(value, 7) if isinstance(value, float) else value

    def to_multiset(rows):
        return Counter(tuple(map(normalize_value, row)) for row in rows)

    assert df.columns == relation.columns
    actual = to_multiset(df.collect())
    expected = to_multiset(relation.fetchall())
    assert expected
    assert (list(actual - expected)[:3], list(expected - actual)[:3]) == ([], [])


def run_checks_concurrently(request, check):
    """Run `check` concurrently on the `name` parameter of each selected test that uses this fixture.

    Jobs on tiny tables are dominated by query planning, so running them serially leaves cores idle.
    """
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(check, name) for name in names}


def _make_reply(
    reply_id,
    run_id,
    offset_seconds,
    call_kind,
    sent_id,
    item_id,
    error_text=None,
    relations_created=None,
    relations_error=None,
    status=None,
):
    logged_at = utc(2026, 1, 5, 9, 20) + timedelta(seconds=offset_seconds)
    return (
        reply_id,
        run_id,
        logged_at,
        call_kind,
        sent_id,
        item_id,
        error_text,
        relations_created,
        relations_error,
        status,
    )


REPLY_SCHEMA = (
    "reply_id long, run_id long, logged_at timestamp, call_kind string, sent_id string, "
    "item_id string, error_text string, relations_created int, relations_error string, "
    "indexing_status string"
)
# A synthetic reply log in which each document is named after its outcome.
REPLIES = [
    _make_reply(0, 1, 0, "document", "fast", "fast", "", 2, "no such target"),
    _make_reply(1, 1, 0, "document", "slow", "slow"),
    _make_reply(2, 1, 0, "document", "broken", "broken"),
    _make_reply(3, 1, 0, "document", "stuck", "stuck"),
    _make_reply(4, 1, 0, "document", "refused", "refused", " ", 3),
    _make_reply(5, 1, 1200, "document", "lost", ""),
    _make_reply(6, 1, 0, "memory", "person", None, None, 7, "ignored"),
    _make_reply(7, 2, 7200, "document", "refused", "refused"),
    _make_reply(8, 1, 300, "status", None, "fast", status="graph_creation"),
    _make_reply(9, 1, 300.000001, "status", None, "slow", status="completed"),
    _make_reply(10, 1, 300, "status", None, "fast", "graph lost", status="failed"),
    _make_reply(11, 1, 9, "status", None, "broken", status="completed"),
    _make_reply(12, 1, 5, "status", None, "broken", "", status="errored"),
    _make_reply(13, 1, 5, "status", None, "stuck", status="COMPLETED"),
    _make_reply(14, 1, 5, "status", None, "refused", status="completed"),
]


def make_lending_tables(spark):
    create_df = spark.createDataFrame
    members = [(1, "ada@example.org", "Ada  Quill"), (2, "bo@example.org", " ")]
    shelves = [(1, "Hall", None), (2, "Alcove", 1)]
    books = [(10, "Tides.", 2, 12.0), (9, "Moss", None, None)]
    loans = [
        (1, 2, 10, utc(2025, 3, 4, 9, 15, 7, 179999)),
        (2, 1, 9, None),
        (3, 1, 9, utc(2024, 1, 1)),
    ]
    member_fk = ForeignKey(["member_id"], "members")
    book_fk = ForeignKey(["book_id"], "books")
    return {
        "members": Declared(
            create_df(
                members, "id long not null, email string not null, full_name string"
            ),
            ["id"],
            unique_keys=[["email"]],
        ),
        "shelves": Declared(
            create_df(shelves, "id long not null, name string, within long"),
            ["id"],
            [ForeignKey(["within"], "shelves")],
            comment="Where books stand.",
        ),
        "books": Declared(
            create_df(books, "id long, title string, shelf_id long, price double"),
            ["id"],
            [ForeignKey(["shelf_id"], "shelves")],
        ),
        "loans": Declared(
            create_df(
                loans, "id long, member_id long, book_id long, created_at timestamp"
            ),
            ["id"],
            [member_fk, book_fk],
        ),
        "wishes": Declared(
            create_df([(1, 10)], "member_id long, book_id long"),
            ["member_id", "book_id"],
            [member_fk, book_fk],
        ),
        "overdue": Declared(
            create_df([], "loan_id long"), view_sql=" SELECT id FROM loans\n"
        ),
    }


def make_lending_source(spark, **overrides):
    return DeclaredSource(spark, {**make_lending_tables(spark), **overrides})
