"""Primary, unique and foreign keys for tables without catalog constraints, declared or inferred.

Neither column names nor values are enough on their own. A timestamp column can be unique by
chance, a serial id is contained in every longer sequence, and `tag_id` may refer to a different
tags table. Candidates are therefore generated from names and then validated against all rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField

from tablecontext.concurrency import for_each
from tablecontext.functions.sql import identifier
from tablecontext.plans.unique_columns import minimal_keys

PRIMARY, UNIQUE, FOREIGN = "p", "u", "f"
# Minimum fraction of a foreign key's distinct values that must exist in the target table.
# Below 1 because some parent rows may have been deleted.
MIN_CONTAINMENT = 0.9

# Name suffixes of identifier columns: generic identifiers and domain-specific natural keys.
_GENERIC_KEY_WORDS = ("id", "key", "code", "no", "number", "uuid")
_NATURAL_KEY_WORDS = ("sku", "isbn", "email")
# Name match strength: matching the target's column name is weaker than matching its table name.
_BY_COLUMN, _BY_TABLE = 1, 2


@dataclass(frozen=True)
class Key:
    """A named table constraint, which Spark catalogs do not store.

    Attributes:
        name: Sort key for a table's unique keys and foreign keys, and therefore for its links.
        kind: `PRIMARY`, `UNIQUE` or `FOREIGN`.
        target_columns: The referenced columns of `target`; defaults to its primary key.
        target_schema: Only required for a target outside the database. Such a target is never read.
    """

    table: str
    name: str
    kind: str
    columns: Sequence[str]
    target: str | None = None
    target_columns: Sequence[str] = ()
    target_schema: str | None = None

    def __post_init__(self) -> None:
        if self.kind not in (PRIMARY, UNIQUE, FOREIGN):
            raise ValueError(f"key {self.name} is of the unknown kind {self.kind!r}")
        if (self.kind == FOREIGN) != (self.target is not None):
            raise ValueError(
                f"key {self.name} must have a target exactly if it is foreign"
            )


def complete_keys(
    tables: Mapping[str, DataFrame],
    declared_keys: Iterable[Key] = (),
    min_containment: float = MIN_CONTAINMENT,
) -> list[Key]:
    """Return `declared_keys`, which are not validated, plus the keys inferred from the data.

    An inferred primary key is a minimal set of non-null columns with identifier-like names whose
    values are unique. The table's own `id` is preferred, then the smallest and leftmost set. A
    table without such a set gets no primary key. Other sets become unique keys if referenced.

    An inferred foreign key, single-column or composite, must be named after its target, as in
    `order_id`, `gift_sku`, `o_custkey` or `parent_id`, and the target must contain at least
    `min_containment` of its distinct values. Rows with a null in the key are ignored. Foreign
    keys with other names must be declared.
    """
    keys = list(declared_keys)
    if not tables:
        return keys
    spark = next(iter(tables.values())).sparkSession
    keys_per_table = for_each(
        spark, lambda name: _infer_unique_keys(name, tables[name], keys), tables
    )
    unique_keys = [key for table_keys in keys_per_table for key in table_keys]
    seen_fks = {
        (key.table, frozenset(key.columns)) for key in keys if key.kind == FOREIGN
    }
    candidates = [
        candidate
        for name in tables
        for candidate in _foreign_key_candidates(name, tables, unique_keys)
    ]
    ratios = for_each(
        spark, partial(_containment_ratio, tables), [key for _, key in candidates]
    )
    inferred_fks = []
    for (_, key), ratio in sorted(zip(candidates, ratios), key=_candidate_sort_key):
        if (
            ratio >= min_containment
            and (key.table, frozenset(key.columns)) not in seen_fks
        ):
            seen_fks.add((key.table, frozenset(key.columns)))
            inferred_fks.append(key)
    referenced = [(fk.target, fk.target_columns) for fk in inferred_fks]
    required_keys = [
        k
        for k in unique_keys
        if k.kind == PRIMARY or (k.table, tuple(k.columns)) in referenced
    ]
    return keys + sorted(
        (k for k in required_keys + inferred_fks if k not in keys),
        key=lambda key: key.name,
    )


def _infer_unique_keys(
    table: str, df: DataFrame, declared_keys: Sequence[Key]
) -> list[Key]:
    """Return a table's primary key and any unique keys that a foreign key could reference."""
    keys = [key for key in declared_keys if key.table == table and key.kind != FOREIGN]
    id_columns = [
        name
        for name in df.columns
        if _split_identifier(name)[-1] in _GENERIC_KEY_WORDS + _NATURAL_KEY_WORDS
    ]
    preferred_keys = [[["id"]], [[_singularize_table_name(table), "id"]]]
    candidates = minimal_keys(df.select(*map(identifier, id_columns)))
    for columns in sorted(
        candidates,
        key=lambda columns: list(map(_split_identifier, columns)) not in preferred_keys,
    ):
        if not any(key.kind == PRIMARY for key in keys):
            keys.append(Key(table, f"{table}_pkey", PRIMARY, tuple(columns)))
        elif not any(set(key.columns) == set(columns) for key in keys):
            keys.append(
                Key(table, "_".join([table, *columns, "key"]), UNIQUE, tuple(columns))
            )
    return keys


def _foreign_key_candidates(
    table: str, tables: Mapping[str, DataFrame], unique_keys: Sequence[Key]
) -> Iterator[tuple[int, Key]]:
    """Yield `(match strength, key)` for each foreign key suggested by column names and types."""
    primary_keys = [
        set(key.columns)
        for key in unique_keys
        if (key.table, key.kind) == (table, PRIMARY)
    ]
    for target in unique_keys:
        *prefix_matches, last_matches = (
            _match_referencing_columns(
                table, tables[table], target.table, tables[target.table].schema[name]
            )
            for name in target.columns
        )
        if not all(prefix_matches):
            continue
        # Foreign keys to the same table share their leading columns, such as a tenant id.
        prefix_columns = [max(matches, key=matches.get) for matches in prefix_matches]
        for column, strength in last_matches.items():
            columns = (*prefix_columns, column)
            is_same_key = (table, set(columns)) == (target.table, set(target.columns))
            # When two tables have the same key, matching column names do not identify the parent.
            is_ambiguous = set(columns) in primary_keys and strength == _BY_COLUMN
            if not (is_same_key or is_ambiguous or column in prefix_columns):
                name, target_columns = "_".join([table, *columns, "fkey"]), tuple(
                    target.columns
                )
                yield strength, Key(
                    table, name, FOREIGN, columns, target.table, target_columns
                )


def _match_referencing_columns(
    table: str, df: DataFrame, target: str, target_field: StructField
) -> dict[str, int]:
    """Map each column that could reference `target_field` to the strength of its name match."""
    target_words = _split_identifier(target_field.name)
    matches = {}
    prefixes = (
        [_singularize_table_name(target), "parent"]
        if table == target
        else [_singularize_table_name(target)]
    )
    is_specific_name = (
        len(target_words) > 1 or target_words[0] not in _GENERIC_KEY_WORDS
    )
    for field in df.schema:
        words, types = _split_identifier(field.name), {
            field.dataType,
            target_field.dataType,
        }
        if len(types) > 1 and not all(
            isinstance(data_type, IntegralType) for data_type in types
        ):
            continue
        if words[-2:] in ([prefix, target_words[-1]] for prefix in prefixes):
            matches[field.name] = _BY_TABLE
        elif is_specific_name and words[-len(target_words) :] == target_words:
            matches[field.name] = _BY_COLUMN
    return matches


def _containment_ratio(tables: Mapping[str, DataFrame], key: Key) -> float:
    """Return the fraction of a foreign key's distinct values found in its target, or 0 if empty.

    Both tables feed a single aggregation, so skewed values are combined before the shuffle.
    """
    key_aliases = [f"part_{i}" for i in range(len(key.columns))]

    def select_key_values(
        table: str, columns: Sequence[str], is_target: bool
    ) -> DataFrame:
        selected_df = tables[table].select(*map(identifier, columns), F.lit(is_target))
        return selected_df.toDF(*key_aliases, "is_target").dropna()

    combined_df = select_key_values(key.table, key.columns, False).union(
        select_key_values(key.target, key.target_columns, True)
    )
    presence_exprs = [
        "bool_or(NOT is_target) AS is_used",
        "bool_or(is_target) AS is_there",
    ]
    fk_values_df = (
        combined_df.groupBy(*key_aliases)
        .agg(*map(F.expr, presence_exprs))
        .filter("is_used")
    )
    return fk_values_df.selectExpr("coalesce(avg(int(is_there)), 0)").first()[0]


def _candidate_sort_key(measured: tuple[tuple[int, Key], float]) -> tuple:
    (strength, key), ratio = measured
    return -strength, -ratio, key.target, key.target_columns


def _split_identifier(name: str) -> list[str]:
    """Split `order_id`, `OrderID` or `l_orderkey` into lowercase words, minus a one-letter prefix."""
    snake_case = re.sub(r"(?<=[a-z0-9])(?=[A-Z]|(?:key|number)$)", "_", name).lower()
    return re.findall(r"[^\W_]+", re.sub(r"^[a-z]_", "", snake_case)) or [name]


def _singularize_table_name(table: str) -> str:
    """Singularize the last word of a table name. Only regular English plurals are handled."""
    word = _split_identifier(table)[-1]
    return (
        word[:-3] + "y"
        if word.endswith("ies")
        else re.sub("(ss|x|ch|sh)es$|s$", r"\1", word)
    )
