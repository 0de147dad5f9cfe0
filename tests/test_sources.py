"""Tests for Parquet directory, declared table, text export and JDBC sources."""

import uuid
from datetime import date

import pytest
from pyspark.sql.types import DataType

from tablecontext import (
    Declared,
    DeclaredSource,
    ForeignKey,
    Migration,
    Options,
    ParquetSource,
)
from tablecontext.plans.discovery import suggest_keys
from tablecontext.sources.declared import profile_columns
from tablecontext.sources.exports import get_declared_schema, read_export, write_export
from tests.support import (
    make_lending_source,
    make_lending_tables,
    collect_sorted_rows,
    utc,
)


@pytest.fixture(scope="module")
def partial_export(spark, tmp_path_factory):
    """Export the lending catalog, `shelves` with reordered columns, and `books` without `price`."""
    export_dir = tmp_path_factory.mktemp("export")
    catalog = make_lending_source(spark).catalog()
    tables = make_lending_tables(spark)
    dfs_by_name = {
        "db_relations": catalog.relations,
        "db_columns": catalog.columns,
        "db_constraints": catalog.constraints,
        "shelves": tables["shelves"].rows.selectExpr(
            "within", "0 AS undeclared", "name", "id"
        ),
        "books": tables["books"].rows.drop("price"),
    }
    for name, df in dfs_by_name.items():
        df.write.parquet(str(export_dir / f"{name}.parquet"))
    return ParquetSource(spark, str(export_dir))


def test_columns_follow_catalog_and_unselected_tables_need_no_file(partial_export):
    lines = Migration(partial_export, "public", Options(tables=["shelves"])).lines()
    assert collect_sorted_rows(lines, "line")[1] == (
        "shelves/2 - name: Alcove; within: 1. Belongs to shelves/1.",
    )


def test_planning_fails_on_missing_file_or_column(partial_export):
    with pytest.raises(FileNotFoundError, match="'loans' has no file"):
        Migration(partial_export, "public", Options(tables=["loans"]))
    with pytest.raises(ValueError, match="public.books has no column 'price'"):
        Migration(partial_export, "public", Options(tables=["books"]))


@pytest.mark.parametrize(
    ("keys", "message"),
    [
        ({"primary_key": ["code"]}, "no column 'code'"),
        ({"foreign_keys": [ForeignKey(["id"], "nowhere")]}, "unknown table 'nowhere'"),
        ({"foreign_keys": [ForeignKey(["id"], "t", ["code"])]}, "no column 'code'"),
        ({"foreign_keys": [ForeignKey(["id"], "t")]}, "does not pair up"),
    ],
)
def test_declared_source_rejects_invalid_keys(spark, keys, message):
    with pytest.raises(ValueError, match=message):
        DeclaredSource(spark, {"t": Declared(spark.range(1), **keys)})


def test_profile_columns_counts_only_sql_nulls_and_includes_empty_tables(spark):
    df = spark.createDataFrame(
        [("", []), (None, [None])], "`a.b` string, c array<smallint>"
    )
    assert collect_sorted_rows(profile_columns({"t": df, "u": spark.range(0)})) == [
        ("t", 1, "a.b", "string", 2, 1),
        ("t", 2, "c", "array<smallint>", 2, 0),
        ("u", 1, "id", "bigint", 0, 0),
    ]


def test_foreign_keys_are_suggested_from_values(spark):
    tables = {
        "owners": spark.range(10).selectExpr("id", "CAST(id AS string) AS code"),
        "pets": spark.range(100).selectExpr(
            "id", "nullif(id % 11, 10) AS owner", "-id AS other"
        ),
        "patchy": spark.range(11).selectExpr("nullif(id, 10) AS id"),
        "readings": spark.range(3).selectExpr("id / 2 AS level"),
    }
    suggestions = suggest_keys(tables).filter("table_name = 'pets'")
    assert collect_sorted_rows(suggestions) == [
        ("pets", "owner", False, 1, "owners", "id", 1.0, 1.0),
        ("pets", "owner", False, 2, "pets", "id", 1.0, 0.1),
    ]


def test_export_schema_comes_from_catalog(partial_export):
    schema = get_declared_schema(partial_export.catalog(), "public", "shelves")
    assert schema.simpleString() == "struct<id:bigint,name:string,within:bigint>"
    with pytest.raises(ValueError, match="no columns"):
        get_declared_schema(partial_export.catalog(), "public", "Shelves")


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_exports_round_trip_and_isolate_corrupt_records(spark, tmp_path, file_format):
    texts = [
        None,
        "",
        " ",
        '"',
        '""',
        "a,b",
        " pad\t",
        "x\r\ny\r",
        "\n",
        "\\",
        '\\"',
        "\\N",
        "null",
    ]
    texts += ["#note", "\ufeff😀\u2028\x85", "y" * 100_000]
    timestamp = utc(1999, 12, 31, 23, 59, 59, 123456)
    schema = DataType.fromDDL(
        "id bigint, note string, at timestamp, day date, last string"
    )
    valid_df = spark.createDataFrame(
        [(i, text, timestamp, date(1950, 1, 2), text) for i, text in enumerate(texts)],
        schema,
    )
    write_export(valid_df, str(tmp_path / "sound"), file_format)
    # Deliberately corrupt one record by giving it a non-numeric id.
    corrupt_df = valid_df.filter("id = 5").selectExpr("'oops' AS id", "* EXCEPT (id)")
    write_export(corrupt_df, str(tmp_path / "damaged"), file_format)

    export = read_export(spark, str(tmp_path), file_format, schema)
    assert collect_sorted_rows(export.rows) == collect_sorted_rows(valid_df)
    (corrupt_row,) = export.damaged.collect()
    assert (
        "oops" in corrupt_row.raw_text
        and "a,b" in corrupt_row.raw_text
        and "/damaged/" in corrupt_row.file
    )
