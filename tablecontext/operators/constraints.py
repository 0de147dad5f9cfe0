"""Validate rows against the key and NOT NULL constraints declared in their catalog.

Files do not enforce constraints, and a duplicate key would give two rows the same label.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tablecontext.concurrency import for_each
from tablecontext.functions.sql import identifier, literal
from tablecontext.operators.frames import broadcast_if_small, create_local_df, union_all
from tablecontext.operators.printing import record_key_sql
from tablecontext.plans.table import Table

_RULE_COLUMNS = ["table_name", "rule_kind", "rule_name"]
_RULE_SCHEMA = "table_name string, rule_kind string, rule_name string"


@dataclass(frozen=True)
class Rule:
    """A declared constraint. `kind` is primary, unique, foreign or required.

    A foreign key's `target` is None if the referenced table is in another schema.
    """

    table: str
    kind: str
    name: str
    columns: Sequence[str]
    target: str | None = None
    target_columns: Sequence[str] = ()

    def can_be_checked(self, tables: Mapping[str, Table]) -> bool:
        return self.kind != "foreign" or self.target in tables


def get_declared_rules(metadata_df: DataFrame) -> list[Rule]:
    """Return the rules for one schema's tables from `describe_tables` rows. Views are skipped."""
    tables_df = metadata_df.filter("kind = 'table'").select(
        "table_name", "keys", "outgoing", "columns"
    )
    rules = []
    for name, keys, foreign_keys, columns in tables_df.collect():
        for key in keys:
            kind = "primary" if key.contype == "p" else "unique"
            rules.append(Rule(name, kind, key.constraint_name, key.key_columns))
        for key in foreign_keys:
            target = (key.other_name if key.same_schema else None, key.target_columns)
            rules.append(
                Rule(name, "foreign", key.constraint_name, key.key_columns, *target)
            )
        required_columns = [column.name for column in columns if not column.nullable]
        rules.extend(
            Rule(name, "required", column, [column]) for column in required_columns
        )
    return rules


def find_violations(rules: Sequence[Rule], tables: Mapping[str, Table]) -> DataFrame:
    """Return one row per source row and violated rule, with the source row's `record_key`."""
    spark = next(iter(tables.values())).rows.sparkSession
    violation_dfs = [create_local_df(spark, [], f"{_RULE_SCHEMA}, record_key string")]
    for name, table in tables.items():
        required_columns = [
            rule.name for rule in rules if (rule.table, rule.kind) == (name, "required")
        ]
        if required_columns:
            violation_dfs.append(
                _format_violations(
                    _find_null_violations(table, required_columns), table, "required"
                )
            )

    def check_key_rule(rule: Rule) -> DataFrame:
        df = _find_key_violations(rule, tables).selectExpr(
            "*", f"{literal(rule.name)} AS _rule"
        )
        return _format_violations(df, tables[rule.table], rule.kind)

    key_rules = [
        rule
        for rule in rules
        if rule.kind != "required" and rule.can_be_checked(tables)
    ]
    return union_all([*violation_dfs, *for_each(spark, check_key_rule, key_rules)])


def count_violations(
    rules: Sequence[Rule], tables: Mapping[str, Table], violations_df: DataFrame
) -> DataFrame:
    """Return one row per rule with its `violations` count, or null if it could not be checked."""
    rule_rows = [
        (rule.table, rule.kind, rule.name, rule.can_be_checked(tables))
        for rule in rules
    ]
    return (
        create_local_df(
            violations_df.sparkSession, rule_rows, f"{_RULE_SCHEMA}, checked boolean"
        )
        .join(violations_df.groupBy(*_RULE_COLUMNS).count(), _RULE_COLUMNS, "left")
        .selectExpr(
            *_RULE_COLUMNS, "IF(checked, coalesce(count, 0), NULL) AS violations"
        )
    )


def _format_violations(df: DataFrame, table: Table, kind: str) -> DataFrame:
    rule_exprs = [
        f"{literal(table.plan.name)} AS table_name",
        f"{literal(kind)} AS rule_kind",
    ]
    key_expr = record_key_sql(table.rows, table.key_columns)
    return df.selectExpr(*rule_exprs, "_rule AS rule_name", f"{key_expr} AS record_key")


def _find_null_violations(table: Table, required_columns: Sequence[str]) -> DataFrame:
    null_checks = {name: f"{identifier(name)} IS NULL" for name in required_columns}
    null_names = ", ".join(
        f"IF({check}, {literal(name)}, NULL)" for name, check in null_checks.items()
    )
    invalid_df = table.rows.filter(" OR ".join(null_checks.values()))
    return invalid_df.selectExpr(
        "*", f"explode(array_compact(array({null_names}))) AS _rule"
    )


def _find_key_violations(rule: Rule, tables: Mapping[str, Table]) -> DataFrame:
    """Return the source rows that violate a key, comparing raw values rather than cleaned text.

    Violations are first identified among the distinct key values. There are usually few enough
    to broadcast, which avoids shuffling the full rows.
    """
    key_aliases = [f"_part_{i}" for i in range(len(rule.columns))]
    key_exprs = [
        f"{identifier(name)} AS _part_{i}" for i, name in enumerate(rule.columns)
    ]
    df = tables[rule.table].rows.selectExpr("*", *key_exprs)
    key_counts = df.dropna(subset=key_aliases).groupBy(*key_aliases).count()
    if rule.kind == "foreign":
        target_keys = tables[rule.target].rows.select(
            *map(identifier, rule.target_columns)
        )
        invalid_keys = key_counts.join(
            target_keys.toDF(*key_aliases).distinct(), key_aliases, "left_anti"
        )
    else:
        invalid_keys = key_counts.filter("count > 1")
    invalid_df = df.join(broadcast_if_small(invalid_keys), key_aliases, "left_semi")
    if rule.kind == "primary":
        return invalid_df.unionByName(
            df.filter(" OR ".join(f"{alias} IS NULL" for alias in key_aliases))
        )
    return invalid_df
