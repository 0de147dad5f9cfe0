"""Approximate vector search with an inverted file (IVF) index (Jégou, Douze and Schmid, 2011).

Each record is assigned to its nearest centroid, and a question is compared only with the records
assigned to its few nearest centroids. The number of cells to probe is calibrated on the data.
The centroids are stored as a regular table, so their number can scale with the records.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecontext.operators.frames import lookup_join
from tablecontext.retrieval.ranking import DEFAULT_TOP_K
from tablecontext.retrieval.vectors import (
    search_cells,
    search_tiles,
    filter_valid_vectors,
    vector_search,
)
from tablecontext.scratch import materialize, save_table, scratch_scope

_TRAINING_STEPS = 4
_MIN_PROBES = 8


@dataclass(frozen=True)
class VectorIndex:
    """IVF index of records with their `cell`, and each cell's centroid `vector` and `probes` count.

    Vectors are clustered separately by dimension: n vectors get about sqrt(n) non-empty cells.
    """

    records: DataFrame
    centres: DataFrame

    @classmethod
    def build(
        cls, records: DataFrame, path: str, recall: float = 0.99, sample_size: int = 300
    ) -> VectorIndex:
        """Run spherical k-means on all records, assign them to cells, and save both tables.

        Args:
            recall: Target fraction of true nearest neighbours that a search should find.
            sample_size: Number of records used as queries to calibrate the probe count.
        """
        with scratch_scope():
            records = materialize(filter_valid_vectors(records).select("id", "vector"))
            centroids = materialize(_init_centroids(records))
            for _ in range(_TRAINING_STEPS):
                centroids = materialize(
                    _compute_centroids(_assign_to_cells(records, centroids))
                )
            # Including the id in the range key splits a cell skewed by many duplicate vectors.
            assigned = materialize(
                _assign_to_cells(records, centroids)
            ).repartitionByRange("cell", "id")
            assigned = save_table(
                assigned.sortWithinPartitions("cell"), f"{path}/records"
            )
            centroids = materialize(
                centroids.join(assigned.select("cell").distinct(), "cell")
            )
            num_probes = F.lit(
                _estimate_probe_count(assigned, centroids, recall, sample_size)
            )
            return cls(
                assigned,
                save_table(
                    centroids.withColumn("probes", num_probes), f"{path}/centres"
                ),
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> VectorIndex:
        return cls(
            spark.read.parquet(f"{path}/records"), spark.read.parquet(f"{path}/centres")
        )

    def probes(self, questions: DataFrame, hits: int = DEFAULT_TOP_K) -> DataFrame:
        """Return one row per question and probed `cell`, with enough cells for `hits` results."""
        num_probes = max(self.centres.agg(F.max("probes")).first()[0] or 0, hits)
        queries = filter_valid_vectors(questions).selectExpr(
            "question_id AS id", "vector"
        )
        return _assign_to_cells(queries, self.centres, num_probes).withColumnRenamed(
            "id", "question_id"
        )

    def search(self, questions: DataFrame, hits: int = DEFAULT_TOP_K) -> DataFrame:
        """Run an approximate `vector_search`: scores are exact, but a few true hits may be missed."""
        return search_cells(
            self.records, materialize(self.probes(questions, hits)), hits
        )


def _init_centroids(records: DataFrame) -> DataFrame:
    """Hash each dimension's records into cells and pick one per cell as its initial centroid."""
    with_dimension = records.withColumn("length", F.size("vector"))
    cell_counts = with_dimension.groupBy("length").agg(
        F.expr("floor(sqrt(count(*))) AS cells")
    )
    cell = F.expr("shiftleft(bigint(length), 32) + pmod(xxhash64(id), cells) AS cell")
    initial_centroid = F.min_by("vector", F.xxhash64("id")).alias("vector")
    return (
        lookup_join(with_dimension, cell_counts, "length")
        .groupBy(cell)
        .agg(initial_centroid)
    )


def _find_nearest_cells(df: DataFrame, centroids: DataFrame, count: int) -> DataFrame:
    ranked = search_tiles(
        centroids.selectExpr("cell AS id", "vector", "size(vector) AS cell"),
        df.selectExpr("id AS question_id", "vector", "size(vector) AS cell"),
        count,
    )
    return ranked.selectExpr("question_id AS id", "id AS cell", "hit_rank AS nearness")


def _assign_to_cells(df: DataFrame, centroids: DataFrame, count: int = 1) -> DataFrame:
    """Join each `id` and `vector` row to the `cell` of each of its `count` nearest centroids."""
    return df.join(_find_nearest_cells(df, centroids, count), "id").drop("nearness")


def _compute_centroids(assigned: DataFrame) -> DataFrame:
    """Sum each cell's unit vectors, quantized to integers so that row order has no effect."""
    norm_expr = (
        "sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x)) AS norm"
    )
    quantized = F.expr(
        "transform(vector, x -> coalesce(rint(try_divide(x, norm) * 65536), 0))"
    )
    by_cell = assigned.selectExpr("*", norm_expr).groupBy("cell")
    sums = by_cell.agg(
        vector_to_array(Summarizer.sum(array_to_vector(quantized))).alias("total"),
        F.min_by(F.col("vector").cast("array<double>"), "id").alias("member"),
    )
    return sums.selectExpr(
        "cell", "IF(exists(total, x -> x != 0), total, member) AS vector"
    )


def _estimate_probe_count(
    assigned: DataFrame, centroids: DataFrame, recall: float, sample_size: int
) -> int:
    """Estimate how many of a query's nearest cells must be probed to reach the target `recall`."""
    queries = materialize(
        assigned.orderBy(F.xxhash64("id").desc()).limit(sample_size)["id", "vector"]
    )
    exact_hits = vector_search(
        assigned, queries.withColumnRenamed("id", "question_id"), DEFAULT_TOP_K + 1
    )
    neighbour_cells = exact_hits.filter("id != question_id").join(
        assigned["id", "cell"], "id"
    )
    num_cells = max(centroids.count(), 1)
    cell_ranks = neighbour_cells.selectExpr("question_id AS id", "cell").join(
        _find_nearest_cells(queries, centroids, num_cells), ["id", "cell"]
    )
    required_probes = cell_ranks.agg(F.percentile("nearness", recall)).first()[0] or 0
    return max(math.ceil(required_probes), math.isqrt(num_cells), _MIN_PROBES)
