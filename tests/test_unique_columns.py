"""Compare unique key discovery with a brute-force search over all column combinations."""

import random
from itertools import combinations

from tablecontext.jobs import catalog
from tablecontext.operators.frames import create_local_df
from tablecontext.plans import unique_columns
from tablecontext.plans.unique_columns import minimal_keys
from tests.support import collect_sorted_rows, table_size_bytes, utc


def reference_unique_keys(columns):
    keys = []
    for size in range(1, len(columns) + 1):
        for names in combinations(columns, size):
            values = list(zip(*map(columns.get, names)))
            if len(set(values)) == len(values) and not any(
                set(key) < set(names) for key in keys
            ):
                keys.append(list(names))
    return keys


def test_keys_are_exact_when_sample_misses_duplicates(spark):
    rng = random.Random(0)
    cardinalities = dict(zip("abcdefg", [2, 3, 12, 20, 50, 400, 5000]))
    columns = {
        name: [rng.randrange(cardinality) for _ in range(200)]
        for name, cardinality in cardinalities.items()
    }
    df = create_local_df(
        spark, zip(*columns.values()), ", ".join(f"{name} int" for name in columns)
    )
    expected = reference_unique_keys(columns)
    assert (
        minimal_keys(df, sample_rows=10) == expected and len({*map(len, expected)}) > 1
    )


def test_compares_raw_values_and_skips_ineligible_columns(spark):
    long_prefix = "x" * 99
    schema = "`a.b` string, at timestamp, gap int, x double, list array<int>"
    texts = ["a", "A", "a ", "", "é", "é", f"{long_prefix}1", f"{long_prefix}2"]
    rows = [
        (t, utc(2024, 1, 1, 0, 0, 0, n), n or None, n, [n]) for n, t in enumerate(texts)
    ]
    df = create_local_df(spark, rows, schema)
    case_insensitive_df = df.withColumn(
        "a.b", df["`a.b`"].cast("string collate utf8_lcase")
    )
    assert minimal_keys(case_insensitive_df) == [["a.b"], ["at"]]
    assert minimal_keys(create_local_df(spark, rows + rows[:1], schema)) == []
    assert minimal_keys(df.limit(0)) == [["a.b"], ["at"], ["gap"]]


def test_discover_primary_keys_finds_composite_keys_in_shop_data(
    spark, tiny_dir, tiny_db
):
    actual = collect_sorted_rows(catalog.discover_primary_keys(spark, tiny_dir))
    assert ("order_items", "order_id,product_id", 2, 1) in actual
    expected = []
    for table in {row[0] for row in actual}:
        relation = tiny_db.sql(f"FROM {table}")
        columns = {
            name: values
            for name, dtype, *values in zip(
                relation.columns, relation.types, *relation.fetchall()
            )
            if None not in values
            and dtype.id not in ("double", "blob", "list", "struct")
        }
        keys = [
            (table, ",".join(k), len(k), rank)
            for rank, k in enumerate(reference_unique_keys(columns), 1)
        ]
        expected += keys or [(table, "", 0, None)]
    assert actual == sorted(expected) and len({row[0] for row in actual}) == 7


def test_large_table_compares_values_only_for_duplicate_hashes(spark, monkeypatch):
    df = spark.range(2000).selectExpr(
        "id", "least(id, 1998) AS nearly", "id % 2 AS parity"
    )
    expected = [["id"], ["nearly", "parity"]]
    row_counts = []
    original_agreements = unique_columns._agreements

    def spy_agreements(table, candidates):
        row_counts.append(table.count())
        return original_agreements(table, candidates)

    monkeypatch.setattr(unique_columns, "_agreements", spy_agreements)
    assert minimal_keys(df, sample_rows=20) == expected and max(row_counts) < 100
    monkeypatch.setattr(
        unique_columns, "_hash_of", lambda columns: f"(c{min(columns)} div 2)"
    )
    assert minimal_keys(df, sample_rows=20) == expected


def test_row_numbers_and_serial_keys_are_materialized_compactly(spark, monkeypatch):
    sizes = []
    materialize = unique_columns.materialize

    def spy_materialize(df, **kwargs):
        table = materialize(df, **kwargs)
        sizes.append(table_size_bytes(table))
        return table

    monkeypatch.setattr(unique_columns, "materialize", spy_materialize)
    assert minimal_keys(spark.range(0, 200_000, 1, 2)) == [["id"]]
    assert sizes[0] < 20_000
