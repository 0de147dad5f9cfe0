"""Build table descriptions from a catalog and convert them to table plans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecontext.options import DEFAULT_OPTIONS, Options
from tablecontext.plans.catalog import (
    MIGRATION_ORDER,
    Catalog,
    table_filter_expr,
    get_table_structures,
)
from tablecontext.plans.relations import (
    foreign_keys,
    get_foreign_key_endpoints,
    with_relations,
)
from tablecontext.plans.routing import with_routing
from tablecontext.plans.table import ForeignKey, TablePlan
from tablecontext.scratch import checkpoint


def describe_tables(
    structures: DataFrame, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Filter `get_table_structures` output to the selected tables and add relations and routing."""
    selected = structures.filter(table_filter_expr("table_name", options))
    return with_routing(
        with_relations(
            selected, get_foreign_key_endpoints(foreign_keys(structures)), options
        ),
        options,
    )


def describe_schema(
    catalog: Catalog, schema: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Run `describe_tables` for one schema, using only the catalog entries it needs."""
    structures = checkpoint(get_table_structures(catalog.around(schema)))
    return describe_tables(structures, options).filter(F.col("schema_name") == schema)


def collect_table_plans(descriptions: DataFrame) -> list[TablePlan]:
    """Collect the plans for one schema's tables in migration order.

    Each table needs its own Spark query, so only the metadata to build it is sent to the driver.
    """
    rows = descriptions.selectExpr(
        *MIGRATION_ORDER,
        "schema_name",
        "kind",
        "transform(columns, c -> struct(c.name, c.data_type)) AS column_types",
        "primary_key",
        "transform(outgoing, e -> struct(e.key_columns, e.other_name, e.target_columns)) AS links",
        "layer",
        "time_column",
        "related_tables",
    ).collect()
    return [
        TablePlan(
            name=row.table_name,
            primary_key=row.primary_key,
            foreign_keys=[ForeignKey(*fk) for fk in row.links],
            layer=row.layer,
            time_column=row.time_column,
            schema=row.schema_name,
            kind=row.kind,
            related_tables=row.related_tables,
            columns=dict(row.column_types),
        )
        for row in sorted(rows, key=lambda row: row[: len(MIGRATION_ORDER)])
    ]
