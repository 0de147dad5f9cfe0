"""Convert relational tables into context for AI agents using Spark."""

from tablecontext.operators.corpus import Corpus
from tablecontext.options import Options
from tablecontext.pipelines.migration import Migration, migrate
from tablecontext.plans.keys import Key
from tablecontext.plans.table import ForeignKey, Table, TablePlan
from tablecontext.sinks.store import ContextStore
from tablecontext.sources.declared import Declared, DeclaredSource
from tablecontext.sources.parquet import ParquetSource
from tablecontext.sources.spark_catalog import SparkCatalogSource

__all__ = [
    "ContextStore",
    "Corpus",
    "Declared",
    "DeclaredSource",
    "ForeignKey",
    "Key",
    "Migration",
    "Options",
    "ParquetSource",
    "SparkCatalogSource",
    "Table",
    "TablePlan",
    "migrate",
]
