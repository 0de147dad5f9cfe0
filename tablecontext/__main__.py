"""Migrate or preview a schema from the command line: `python -m tablecontext --help`."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame

from tablecontext.operators.profiling import summarize_run
from tablecontext.options import DEFAULT_OPTIONS, Options
from tablecontext.pipelines.migration import Migration
from tablecontext.pipelines.preview import preview
from tablecontext.pipelines.verification import run_probes, build_schema_probes
from tablecontext.plans.keys import Key
from tablecontext.retrieval.stored import hybrid_search, index_store
from tablecontext.session import build_session
from tablecontext.sinks.store import ContextStore
from tablecontext.sources.jdbc import JdbcSource
from tablecontext.sources.parquet import ParquetSource
from tablecontext.sources.spark_catalog import SparkCatalogSource
from tablecontext.sources.text import TextExportSource

_LIST_OPTIONS = ("tables", "skip_tables", "memory_tables", "episode_tables")
_SCALAR_OPTIONS = (
    "batch_size",
    "target_bytes",
    "database",
    "collection",
    "source_system",
)
_MAX_DISPLAY_ROWS = 1000


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    option_names = (
        *_LIST_OPTIONS,
        *_SCALAR_OPTIONS,
        "emit_memories",
        "stable_documents",
    )
    options = Options(**{name: getattr(args, name) for name in option_names})
    spark = build_session()
    if args.parquet:
        source = ParquetSource(spark, args.parquet)
    elif args.csv or args.json:
        file_format = "csv" if args.csv else "json"
        element_types = dict(args.element_type)
        input_dir = args.csv or args.json
        source = TextExportSource(
            spark, input_dir, file_format, args.schema, element_types
        )
    elif args.spark_database:
        keys = (
            [Key(**key) for key in json.loads(args.keys.read_text())]
            if args.keys
            else []
        )
        source = SparkCatalogSource(
            spark, args.spark_database, keys, args.schema, infer_keys=args.infer_keys
        )
    else:
        properties = json.loads(args.properties.read_text()) if args.properties else {}
        source = JdbcSource(spark, args.jdbc, properties)

    migration = Migration(source, args.schema, options)
    if args.preview:
        _show_sorted(preview(migration, args.target).select("filename"))
        return
    store = ContextStore(spark, args.target)
    migration.run(store, prune=args.prune, resume=args.resume)
    _show_sorted(summarize_run(migration.described, store.corpus()))
    if args.index:
        index_store(store)
    if args.verify:
        search = partial(hybrid_search, store) if args.index else None
        results_df = run_probes(
            store.corpus(), build_schema_probes(migration.described, options), search
        )
        _show_sorted(
            results_df.select("question", "hit_rank", "dirty_hits", "title", "snippet")
        )


def _show_sorted(df: DataFrame) -> None:
    df.orderBy(*df.columns).show(_MAX_DISPLAY_ROWS, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tablecontext", description="Turn tables into agent context."
    )
    parser.add_argument("target", help="the folder of the store, or of the preview")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--parquet", metavar="FOLDER", help="exported tables with their catalog"
    )
    source.add_argument(
        "--csv", metavar="FOLDER", help="the same, with the tables as CSV"
    )
    source.add_argument(
        "--json", metavar="FOLDER", help="the same, with the tables as JSON lines"
    )
    source.add_argument("--jdbc", metavar="URL", help="a PostgreSQL database")
    source.add_argument(
        "--spark-database", metavar="NAME", help="a database of a Spark catalog"
    )
    parser.add_argument(
        "--keys", type=Path, help="a JSON list of its keys, see tablecontext.Key"
    )
    parser.add_argument(
        "--infer-keys", action="store_true", help="find its other keys as well"
    )
    parser.add_argument(
        "--properties", type=Path, help="a JSON file with the JDBC login"
    )
    parser.add_argument(
        "--element-type",
        nargs=2,
        action="append",
        default=[],
        metavar=("TABLE.COLUMN", "TYPE"),
        help="the type of an array's elements in a text export",
    )
    parser.add_argument("--schema", default="public")
    parser.add_argument(
        "--preview", action="store_true", help="write samples and store nothing"
    )
    parser.add_argument(
        "--prune", action="store_true", help="drop the items of removed rows"
    )
    parser.add_argument(
        "--resume", action="store_true", help="continue a run that stopped"
    )
    parser.add_argument(
        "--index", action="store_true", help="index the store for hybrid search"
    )
    parser.add_argument(
        "--verify", action="store_true", help="ask probe questions afterwards"
    )
    options = parser.add_argument_group(
        "options of the migration, see tablecontext.Options"
    )
    options.add_argument("--no-memories", dest="emit_memories", action="store_false")
    options.add_argument("--stable-documents", action="store_true")
    for name in _LIST_OPTIONS:
        options.add_argument(
            f"--{name.replace('_', '-')}", nargs="+", default=[], metavar="TABLE"
        )
    for name in _SCALAR_OPTIONS:
        default = getattr(DEFAULT_OPTIONS, name)
        arg_type = int if isinstance(default, int) else str
        options.add_argument(
            f"--{name.replace('_', '-')}", type=arg_type, default=default
        )
    return parser


if __name__ == "__main__":
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tablecontext").setLevel(logging.INFO)
    main()
