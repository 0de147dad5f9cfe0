"""Format column values as text."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tablecontext.functions.naming import record_key
from tablecontext.functions.sql import Step, identifier, compose_steps
from tablecontext.functions.values import value_format_steps
from tablecontext.options import DEFAULT_OPTIONS, Options

# An input SQL expression and the transformation steps that produce an output column from it.
Recipe = tuple[str, Sequence[Step]]

_MAX_SHORT_EXPR_LENGTH = 100


def build_format_recipe(
    df: DataFrame, column_name: str, options: Options = DEFAULT_OPTIONS
) -> Recipe:
    """Return the input expression and the steps that format a column as text."""
    return identifier(column_name), value_format_steps(
        df.schema[column_name].dataType, options.max_value_chars
    )


def select_stepwise(
    df: DataFrame, recipes: Mapping[str, Recipe], keep: Sequence[str] = ()
) -> DataFrame:
    """Select the `keep` columns and one column per recipe, using one projection per step."""
    input_exprs = {name: input_expr for name, (input_expr, _) in recipes.items()}
    for step_index in range(max(len(steps) for _, steps in recipes.values()) or 1):
        select_exprs = []
        for name, (_, steps) in recipes.items():
            expr = input_exprs[name]
            if step_index < len(steps):
                expr = _force_codegen_split(steps[step_index](expr))
            select_exprs.append(f"{expr} AS {identifier(name)}")
        df = df.selectExpr(*map(identifier, keep), *select_exprs)
        input_exprs = {name: identifier(name) for name in recipes}
    return df


def record_key_sql(
    df: DataFrame, key_columns: Sequence[str], options: Options = DEFAULT_OPTIONS
) -> str:
    """Return the SQL expression that builds each row's record key from `key_columns`."""
    return record_key(
        compose_steps(*build_format_recipe(df, name, options)) for name in key_columns
    )


def _force_codegen_split(expression: str) -> str:
    """Wrap a long expression so Spark generates a separate Java method for the same value.

    Spark extracts repeated subexpressions into their own methods. Otherwise it inlines all columns
    into one method, which quickly exceeds the JVM's 8,000-byte JIT limit and runs interpreted.
    """
    if len(expression) < _MAX_SHORT_EXPR_LENGTH:
        return expression
    return f"least({expression}, {expression})"
