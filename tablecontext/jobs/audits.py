"""Audit jobs that validate the source before a migration and the corpus after it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecontext.concurrency import for_each, run_concurrently
from tablecontext.jobs.outputs import save_output
from tablecontext.jobs.shop import build_shop_migration, shop_source, load_shop_tables
from tablecontext.operators import audits, constraints, profiling
from tablecontext.operators.frames import union_all
from tablecontext.operators.render import extract_all_links
from tablecontext.plans.catalog import list_tables, get_table_structures
from tablecontext.plans.relations import (
    foreign_keys,
    get_foreign_key_endpoints,
    get_related_tables,
)
from tablecontext.scratch import materialize

CANDIDATE_KEYS = {
    "sku": ("products", ["sku"]),
    "email": ("customers", ["email"]),
    "name_birth": ("customers", ["full_name", "born_on"]),
}


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact row count of every table and view, in migration order."""
    return build_shop_migration(spark, data_dir).row_counts()


def validate_declared_keys(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count and quarantine the rows that violate each declared key or NOT NULL constraint."""
    migration = build_shop_migration(spark, data_dir)
    tables = {table.plan.name: table for table in migration.tables}
    rules = constraints.get_declared_rules(migration.described)

    def quarantine_violations() -> DataFrame:
        return save_output(
            constraints.find_violations(rules, tables), output, "offending_rows"
        )

    violations_df, row_counts_df = run_concurrently(
        spark, [quarantine_violations, migration.row_counts]
    )
    return (
        constraints.count_violations(rules, tables, violations_df)
        .join(row_counts_df, "table_name")
        .select("table_name", "rule_kind", "rule_name", "row_count", "violations")
    )


def key_collision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows whose labels would collide under each candidate key, before one is declared."""
    read_table = shop_source(spark, data_dir).table
    return union_all(
        audits.find_key_collisions(read_table(table), key_columns, "id").select(
            F.lit(name).alias("candidate"), "*"
        )
        for name, (table, key_columns) in CANDIDATE_KEYS.items()
    )


def value_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much source data is omitted or truncated during rendering, per column."""
    return union_all(map(audits.value_losses, load_shop_tables(spark, data_dir)))


def link_resolution_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count and save the links in rendered lines that do not resolve to a record."""
    tables = load_shop_tables(spark, data_dir)
    targets_df = materialize(audits.summarize_link_targets(tables))
    save_output(audits.dangling_links(tables, targets_df), output, "dangling_links")
    return audits.count_dangling(targets_df)


def edge_resolution_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find graph edges that reference table definitions the store never accepted."""
    source = shop_source(spark, data_dir)
    catalog = source.catalog()
    related_tables = get_related_tables(
        get_foreign_key_endpoints(foreign_keys(get_table_structures(catalog)))
    )
    return audits.check_edge_resolution(
        list_tables(catalog), related_tables, source.table("store_replies")
    )


def dirty_text_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count corpus items that contain leaked envelopes or escaped JSON, and save their IDs."""
    flags_df = materialize(
        audits.flag_dirty_items(build_shop_migration(spark, data_dir).corpus().items())
    )
    save_output(flags_df.filter("dirty"), output, "dirty_items")
    return audits.count_dirty(flags_df)


def corpus_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact corpus size per table and layer."""
    return profiling.compute_corpus_sizes(
        build_shop_migration(spark, data_dir).corpus()
    )


def estimate_migration_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each table's text volume and item count from a sample, before the full run."""
    tables = [
        table
        for table in build_shop_migration(spark, data_dir).tables
        if table.plan.kind == "table"
    ]
    return union_all(for_each(spark, profiling.size_forecast, tables))


def line_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile line sizes per table to help choose a byte budget."""
    return profiling.profile_line_sizes(build_shop_migration(spark, data_dir).lines())


def approx_link_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many records each foreign key references, and find the most referenced one."""
    return profiling.estimate_link_fanout(
        extract_all_links(load_shop_tables(spark, data_dir))
    )
