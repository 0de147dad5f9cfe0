"""Pre-migration size estimates and post-migration statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecontext.functions.sql import identifier
from tablecontext.operators.corpus import DEFINITION_LAYER, Corpus
from tablecontext.operators.packing import line_bytes
from tablecontext.operators.render import render
from tablecontext.options import DEFAULT_OPTIONS, Options
from tablecontext.plans.table import MEMORY, Table

_MIN_SAMPLE_SIZE = 5_000


def compute_corpus_sizes(
    corpus: Corpus, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Compute exact item, row, byte and collection counts per table and layer."""
    is_memory = F.col("pg_part") == MEMORY
    text_bytes = F.octet_length("text").cast("bigint")
    # Each memory has its own collection, so only document collections need a distinct count.
    document_collection_count = F.size(
        F.collect_set(F.when(~is_memory, F.col("collection")))
    )
    return (
        corpus.items()
        .groupBy("table_name", "source_layer")
        .agg(
            F.count("*").alias("items"),
            F.sum(F.coalesce("row_count", is_memory.cast("bigint"))).alias(
                "source_rows"
            ),
            F.sum(text_bytes).alias("total_bytes"),
            F.max(text_bytes).alias("max_bytes"),
            F.count_if(text_bytes > options.target_bytes).alias("over_budget"),
            (F.count_if(is_memory) + document_collection_count).alias("collections"),
        )
    )


def summarize_run(tables_df: DataFrame, corpus: Corpus) -> DataFrame:
    """Return migration counts per table, plus a grand total row whose `scope` is "total"."""
    is_definition = F.col("source_layer") == DEFINITION_LAYER
    is_memory = F.col("pg_part") == MEMORY
    metrics = {
        "row_count": F.max("definition.row_count"),
        "definitions": F.count_if(is_definition),
        "documents": F.count_if(~is_definition & ~is_memory),
        "memories": F.count_if(is_memory),
        "edges": F.sum(F.array_size("relations")),
    }
    table_metrics_df = (
        corpus.items()
        .groupBy(F.col("pg_schema").alias("schema_name"), "table_name")
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
    )
    group_columns = ["qualified_name", "layer", "time_column"]
    return (
        tables_df.join(table_metrics_df, ["schema_name", "table_name"], "left")
        .groupingSets([group_columns, []], *group_columns)
        .agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in metrics])
        .select(
            F.coalesce("qualified_name", F.lit("total")).alias("scope"),
            *group_columns[1:],
            *metrics,
        )
    )


def profile_line_sizes(
    lines_df: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute the line count and the min, max and percentile line sizes per `table_name`.

    Value lengths are capped, so a table has few distinct sizes and an exact histogram stays small.
    """
    histogram_df = lines_df.groupBy(
        "table_name", F.expr(f"{line_bytes('line')} AS size")
    ).count()
    window = Window.partitionBy("table_name")
    cumulative_percent = (
        100 * F.sum("count").over(window.orderBy("size")) / F.sum("count").over(window)
    )
    return (
        histogram_df.withColumn("percent", cumulative_percent)
        .groupBy("table_name")
        .agg(
            F.sum("count").alias("line_count"),
            F.min("size").alias("min_bytes"),
            F.max("size").alias("max_bytes"),
            *[
                F.min(F.when(F.col("percent") >= percentile, F.col("size"))).alias(
                    f"p{percentile}_bytes"
                )
                for percentile in percentiles
            ],
        )
    )


def size_forecast(table: Table, options: Options = DEFAULT_OPTIONS) -> DataFrame:
    """Return one row with a table's `est_bytes` and `est_items`, estimated from a rendered sample.

    At most 10% of a large table is sampled. Rows are selected by primary key hash, so the sample
    is deterministic across runs. Tables without a primary key use a fixed-seed random sample.
    """
    row_count = table.row_count
    max_sample_size = max(row_count // 10, _MIN_SAMPLE_SIZE)
    sample_df = table.rows
    if row_count > max_sample_size:
        # Targeting 90% of the limit leaves a margin of more than seven standard deviations.
        fraction = 0.9 * max_sample_size / row_count
        if table.plan.primary_key:
            normalized_hash = (
                F.xxhash64(*map(identifier, table.plan.primary_key)) / 2.0**64 + 0.5
            )
            sample_df = sample_df.filter(normalized_hash < fraction)
        else:
            sample_df = sample_df.sample(fraction=fraction, seed=0)
    sizes_df = render(table.with_rows(sample_df), options).selectExpr(
        f"{line_bytes('line')} AS size"
    )
    moments_df = sizes_df.agg(
        F.count("*").alias("sampled_rows"),
        F.avg("size").alias("mean"),
        F.avg(F.col("size") ** 2).alias("mean_square"),
    )
    if table.plan.layer == MEMORY and options.emit_memories:
        item_count = F.lit(row_count)
    else:
        full_batches, remaining_rows = divmod(row_count, options.batch_size)
        documents_per_batch = _estimate_document_count(options.batch_size, options)
        item_count = full_batches * documents_per_batch + _estimate_document_count(
            remaining_rows, options
        )
    return moments_df.select(
        F.lit(table.plan.name).alias("table_name"),
        F.lit(table.plan.layer).alias("layer"),
        F.lit(row_count).cast("bigint").alias("row_count"),
        "sampled_rows",
        F.round(F.col("mean") * row_count).cast("bigint").alias("est_bytes"),
        item_count.cast("bigint").alias("est_items"),
    ).fillna(0)


def estimate_link_fanout(links_df: DataFrame) -> DataFrame:
    """Estimate `distinct_targets` and the most referenced target, `top_target`, per foreign key.

    Both sketches have a fixed size, which avoids shuffling the labels. The distinct count has a
    standard error of 0.8%, and `top_links` is off by at most 0.1% of the key's link count.
    """
    estimates_df = links_df.groupBy("table_name", "column_name").agg(
        F.count("*").alias("links"),
        F.hll_sketch_estimate(F.hll_sketch_agg("target_label", 14)).alias(
            "distinct_targets"
        ),
        F.expr("get(approx_top_k(target_label, 1, 3000), 0)").alias("top"),
        F.min("target_label").alias("any_target"),
    )
    # The top-k result is empty if no label's count exceeds the error bound; fall back to any label.
    return estimates_df.withColumns(
        {
            "top_target": F.coalesce("top.item", "any_target"),
            "top_links": F.coalesce("top.count", F.lit(1)),
        }
    ).drop("top", "any_target")


def _estimate_document_count(row_count: int, options: Options) -> Column:
    """Estimate the document count for a batch of `row_count` rows from the sample moments."""
    mean = F.col("mean")
    # On average, the unused space is half the overflowing line, which is biased toward long lines.
    bytes_per_document = F.greatest(
        options.target_bytes - F.col("mean_square") / mean / 2, mean
    )
    return F.ceil(row_count * mean / bytes_per_document)
