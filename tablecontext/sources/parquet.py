"""A source for a database exported as one Parquet table per relation, alongside its catalog."""

from __future__ import annotations

import threading
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecontext.files import HadoopDirectory
from tablecontext.plans.catalog import (
    COLUMNS_SCHEMA,
    CONSTRAINTS_SCHEMA,
    RELATIONS_SCHEMA,
    Catalog,
)
from tablecontext.plans.table import TablePlan
from tablecontext.sources.base import Source, ViewError
from tablecontext.sources.views import materialize_view, run_view


class ParquetSource(Source):
    """Reads a folder of `<table>.parquet` datasets, each a single file or a folder of files.

    Unless provided, the catalog is read from `db_relations`, `db_columns` and `db_constraints`. A
    view without a file is computed once from its SQL in the catalog, or by the function
    registered under its name in `views`.
    """

    is_live = False
    _suffix = "parquet"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        views: Mapping[str, Callable[[ParquetSource], DataFrame]] | None = None,
        catalog: Catalog | None = None,
    ) -> None:
        self.spark = spark
        self._folder = HadoopDirectory(spark, folder)
        self._views = views or {}
        self._catalog = catalog
        self._opened: dict[str, DataFrame] = {}
        self._opening: dict[str, threading.RLock] = {}

    def table(self, name: str) -> DataFrame:
        """Return the DataFrame for a table's file, or for a view defined by a function."""
        with self._opening.setdefault(name, threading.RLock()):
            if name not in self._opened:
                build_view = self._views.get(name)
                self._opened[name] = (
                    build_view(self) if build_view else self._read(name)
                )
        return self._opened[name]

    def catalog(self) -> Catalog:
        def read_catalog_table(name: str, schema: str) -> DataFrame:
            return self.spark.read.schema(schema).parquet(self._path(name, "parquet"))

        return self._catalog or Catalog(
            read_catalog_table("db_relations", RELATIONS_SCHEMA),
            read_catalog_table("db_columns", COLUMNS_SCHEMA),
            read_catalog_table("db_constraints", CONSTRAINTS_SCHEMA),
        )

    def rows(self, plan: TablePlan) -> DataFrame:
        if plan.kind == "view":
            return self._relation(plan.schema, plan.name, ())
        return self.table(plan.name)

    def _relation(self, schema: str, name: str, readers: tuple[str, ...]) -> DataFrame:
        """Resolve a table or view. `readers` is the chain of dependent views, to detect cycles."""
        if name in self._views or self._holds(name, self._suffix):
            return self.table(name)
        if name in readers:
            raise ViewError(f"{schema}.{name} reads itself")
        is_target_relation = (F.col("schema_name") == schema) & (
            F.col("table_name") == name
        )
        view = (
            self.catalog()
            .relations.filter(is_target_relation & (F.col("relkind") == "v"))
            .first()
        )
        if view is None:
            return self.table(name)
        resolve_relation = partial(self._relation, schema, readers=(*readers, name))
        view_df = run_view(self.spark, view.view_sql, schema, resolve_relation)
        return view_df if readers else materialize_view(view_df)

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self._path(name, self._suffix))

    def _holds(self, name: str, suffix: str) -> bool:
        return "/" not in name and self._folder.holds(f"{name}.{suffix}")

    def _path(self, name: str, suffix: str) -> str:
        if not self._holds(name, suffix):
            raise FileNotFoundError(
                f"table {name!r} has no file in {self._folder.path}"
            )
        return f"{self._folder.path}/{name}.{suffix}"
