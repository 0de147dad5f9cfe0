"""Dry run that writes a sample of each table for review before anything is stored."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecontext.files import HadoopDirectory
from tablecontext.operators.documents import build_first_document
from tablecontext.operators.frames import union_all
from tablecontext.operators.memories import table_memories
from tablecontext.operators.ordering import ascending
from tablecontext.options import Options
from tablecontext.pipelines.migration import Migration
from tablecontext.pipelines.storing import yields_memories
from tablecontext.plans.table import Table
from tablecontext.scratch import checkpoint


def preview(migration: Migration, output_path: str) -> DataFrame:
    """Write each table's definition and first item as Markdown files under `output_path`.

    Returns the samples as rows of `filename`, `table_name` and `text`. The text is identical to
    what the migration would store. Fails rather than overwriting an existing file.
    """
    first_items = [
        _build_first_item(table, migration.options) for table in migration.tables
    ]
    samples = checkpoint(
        union_all(
            items.select("filename", F.col("pg_table").alias("table_name"), "text")
            for items in [migration.definitions(), *first_items]
        )
    )
    output_dir = HadoopDirectory(migration.spark, output_path)
    # Write from the driver: Spark cannot set file names, and each table has at most two files.
    for sample in samples.toLocalIterator(prefetchPartitions=True):
        output_dir.publish_text(_safe_file_name(sample.filename), sample.text)
    return samples


def _build_first_item(table: Table, options: Options) -> DataFrame:
    if not yields_memories(table.plan, options):
        return build_first_document(table, options)
    sample_table = table.with_rows(
        table.rows.orderBy(*ascending(table.order_columns)).limit(1)
    )
    filename = f"{table.plan.qualified_name} (memory sample).md"
    return table_memories(sample_table, options).withColumn("filename", F.lit(filename))


def _safe_file_name(name: str) -> str:
    """Percent-encode unsafe characters to prevent path traversal through catalog table names."""
    return re.sub(r"[%/\\:\x00-\x1f]", lambda match: f"%{ord(match.group()):02X}", name)
