"""Discover a table's candidate keys (minimal unique column combinations).

The search traverses the lattice of column sets level by level without testing every set. Two rows
that match on a candidate rule out all subsets of their agree set (the columns on which they match),
so the next candidates are the minimal sets not contained in any known agree set (Papenbrock and
Naumann, 2017). A sample provides most agree sets cheaply, but it can only reject candidates: a key
is accepted only after validation against all rows. That step shuffles only hashes. Rows with
different hashes are distinct, and rows with equal hashes are compared by value.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    DoubleType,
    FloatType,
    StringType,
    StructField,
    VariantType,
)

from tablecontext.concurrency import for_each
from tablecontext.functions.sql import identifier
from tablecontext.operators.frames import create_local_df, top_per_group
from tablecontext.scratch import SORTED_ROW_WRITE_OPTIONS, materialize, scratch_scope

SAMPLE_ROWS = 20_000

# Each candidate in a pass shuffles at most one hash per row.
_CANDIDATES_PER_PASS = 8
_CANDIDATES_PER_SAMPLE_PASS = 64
_PAIRS_PER_CANDIDATE = 32
_HASHES_PER_TASK = 1_000_000
# Duplicates land in the same hash bucket, so a small share of buckets rejects most non-keys.
_HASH_BUCKET_RANGES = (range(0, 1), range(1, 32))
_UNSUPPORTED_KEY_TYPES = (FloatType, DoubleType, BinaryType, VariantType)

# A set of column indices.
ColumnSet = frozenset[int]


def minimal_keys(rows: DataFrame, sample_rows: int = SAMPLE_ROWS) -> list[list[str]]:
    """Return all minimal unique column combinations, sorted by size and then column position.

    Columns that contain nulls or are floating-point, binary or nested are excluded. Values are
    compared exactly, and long strings by their SHA-256. A table with duplicate rows has no key; with
    fewer than two rows, every column is a key. `sample_rows` affects performance, not the result.
    """
    names = [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, AtomicType)
        and not isinstance(field.dataType, _UNSUPPORTED_KEY_TYPES)
    ]
    count_exprs = (f"count({identifier(name)})" for name in names)
    row_count, *non_null_counts = rows.selectExpr("count(*)", *count_exprs).first()
    names = [
        name
        for name, non_null_count in zip(names, non_null_counts, strict=True)
        if non_null_count == row_count
    ]
    if not names:
        return []
    with scratch_scope():
        value_exprs = (
            f"{_comparison_expr(rows.schema[name])} AS c{i}"
            for i, name in enumerate(names)
        )
        numbered_df = rows.selectExpr(
            "monotonically_increasing_id() AS row", *value_exprs
        )
        table = materialize(numbered_df, layout=SORTED_ROW_WRITE_OPTIONS)
        candidates = {frozenset([i]) for i in range(len(names))}
        if row_count > 2 * sample_rows:
            sample_df = materialize(table.sample(sample_rows / row_count, seed=0))
            candidates = _validate_candidates(
                sample_df, candidates, _CANDIDATES_PER_SAMPLE_PASS, _agreements
            )
            find_agree_sets = partial(_agree_sets_by_hash, count=row_count)
            keys = _validate_candidates(
                table, candidates, _CANDIDATES_PER_PASS, find_agree_sets
            )
        else:
            keys = _validate_candidates(
                table, candidates, _CANDIDATES_PER_SAMPLE_PASS, _agreements
            )
    return [[names[i] for i in sorted(key)] for key in _sort_column_sets(keys)]


def build_key_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's `minimal_keys`, ranked from 1, or a placeholder row if it has none."""
    spark = next(iter(tables.values())).sparkSession
    report = []
    for name, keys in zip(
        tables, for_each(spark, minimal_keys, tables.values()), strict=True
    ):
        ranked_keys = [
            (name, ",".join(key), len(key), rank) for rank, key in enumerate(keys, 1)
        ]
        report += ranked_keys or [(name, "", 0, None)]
    schema = "table_name string, key_columns string, column_count int, key_rank int"
    return create_local_df(spark, report, schema)


def _comparison_expr(field: StructField) -> str:
    """Return SQL for the value used to compare a column across rows.

    Strings are cast to binary to bypass collation, and long strings are hashed. Unhashed strings
    are shorter than a digest, so the two cannot collide.
    """
    column = identifier(field.name)
    if not isinstance(field.dataType, StringType):
        return column
    return f"IF(octet_length({column}) < 32, binary({column}), unhex(sha2(binary({column}), 256)))"


def _sort_column_sets(column_sets: Iterable[ColumnSet]) -> list[ColumnSet]:
    return sorted(column_sets, key=lambda columns: (len(columns), sorted(columns)))


def _validate_candidates(
    table: DataFrame,
    candidates: set[ColumnSet],
    at_once: int,
    find_agree_sets: Callable[[DataFrame, list[ColumnSet]], set[ColumnSet]],
) -> set[ColumnSet]:
    """Validate candidates in batches, smallest first, extending rejected ones until all are unique."""
    all_columns = frozenset(range(len(table.columns) - 1))
    validated = set()
    while batch := _sort_column_sets(candidates - validated)[:at_once]:
        for agree_set in reversed(_sort_column_sets(find_agree_sets(table, batch))):
            rejected = {candidate for candidate in candidates if candidate <= agree_set}
            remaining = candidates - rejected
            extended = {
                candidate | {i}
                for candidate in rejected
                for i in all_columns - agree_set
            }
            minimal = {
                new for new in extended if not any(old <= new for old in remaining)
            }
            candidates = remaining | minimal
        validated |= candidates.intersection(batch)
    return candidates


def _hash_of(columns: ColumnSet) -> str:
    return f"xxhash64({', '.join(f'c{i}' for i in sorted(columns))})"


def _agree_sets_by_hash(
    table: DataFrame, candidates: list[ColumnSet], count: int
) -> set[ColumnSet]:
    """Hash-based variant of `_agreements` for large tables where sampling has ruled out skew."""
    agree_sets, num_buckets = set(), _HASH_BUCKET_RANGES[-1].stop
    parallelism = table.sparkSession.sparkContext.defaultParallelism

    def drop_rejected(column_sets: Iterable[ColumnSet]) -> list[ColumnSet]:
        return [
            columns
            for columns in column_sets
            if not any(columns <= agree_set for agree_set in agree_sets)
        ]

    for buckets in _HASH_BUCKET_RANGES:
        if not (candidates := drop_rejected(candidates)):
            break
        hash_exprs = [_hash_of(candidate) for candidate in candidates]
        num_tasks = math.ceil(
            count * len(hash_exprs) * len(buckets) / num_buckets / _HASHES_PER_TASK
        )
        duplicates_df = (
            table.selectExpr(
                f"posexplode(array({', '.join(hash_exprs)})) AS (tested, hash)"
            )
            .filter(f"pmod(hash, {num_buckets}) BETWEEN {buckets[0]} AND {buckets[-1]}")
            .repartition(max(parallelism, num_tasks), "hash")
            .groupBy("tested", "hash")
            .count()
            .filter("count > 1")
        )
        limited_df = top_per_group(
            duplicates_df, ["tested"], [F.col("hash")], _PAIRS_PER_CANDIDATE, "place"
        )
        if not (duplicate_hashes := limited_df.select("tested", "hash").collect()):
            continue
        hash_literals = ", ".join(f"{value}L" for _, value in duplicate_hashes)
        flagged = [
            candidates[i]
            for i in sorted({candidate_idx for candidate_idx, _ in duplicate_hashes})
        ]
        has_duplicate_hash = " OR ".join(
            f"{_hash_of(candidate)} IN ({hash_literals})" for candidate in flagged
        )
        agree_sets |= _agreements(
            materialize(table.filter(has_duplicate_hash)), flagged
        )
        if collisions := drop_rejected(flagged):
            agree_sets |= _agreements(table, collisions)
    return agree_sets


def _agreements(table: DataFrame, candidates: list[ColumnSet]) -> set[ColumnSet]:
    """Return the agree sets of a few duplicate row pairs for each non-unique candidate.

    Each group is reduced to its first and last row before the shuffle, so skewed values are cheap.
    """
    used_columns = sorted(frozenset().union(*candidates))
    candidates_by_column = {
        i: [n for n, candidate in enumerate(candidates) if i in candidate]
        for i in used_columns
    }
    group_columns = [
        F.when(F.col("tested").isin(candidates_by_column[i]), F.col(f"c{i}"))
        for i in used_columns
    ]
    pairs_df = (
        table.selectExpr("*", f"explode(sequence(0, {len(candidates) - 1})) AS tested")
        .groupBy("tested", *group_columns)
        .agg(F.min("row").alias("one"), F.max("row").alias("other"))
        .filter("one < other")
    )
    limited_df = top_per_group(
        pairs_df, ["tested"], [F.col("one")], _PAIRS_PER_CANDIDATE, "place"
    )
    duplicate_pairs = limited_df.select("one", "other").distinct().collect()
    if not duplicate_pairs:
        return set()
    row_ids = ", ".join(str(row_id) for pair in duplicate_pairs for row_id in pair)
    arrow_table = table.filter(f"row IN ({row_ids})").toArrow()
    positions = {row_id: i for i, row_id in enumerate(arrow_table["row"].to_pylist())}
    encoded_columns = [
        column.combine_chunks().dictionary_encode().indices
        for column in arrow_table.columns[1:]
    ]
    return {
        frozenset(
            i
            for i, codes in enumerate(encoded_columns)
            if codes[positions[left]] == codes[positions[right]]
        )
        for left, right in duplicate_pairs
    }
