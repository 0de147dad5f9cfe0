"""Exact vector search by cosine similarity.

Records have the columns `id` and `vector`; questions have `question_id` and `vector`. Pairs are
scored by matrix multiplication within each task, and only each task's top pairs are emitted.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecontext.functions.numbers import is_finite
from tablecontext.retrieval.kernels import nearest_records
from tablecontext.retrieval.ranking import DEFAULT_TOP_K, SCORE_DECIMALS, get_top_hits
from tablecontext.retrieval.tiles import build_hit_schema, score_in_tiles

MAX_BROADCAST_VALUES = 4_000_000

_VALUES_PER_COST_UNIT = 16


def filter_valid_vectors(rows: DataFrame) -> DataFrame:
    """Keep rows whose `vector` is nonzero and contains only finite, non-null values."""
    max_abs = "greatest(CAST(array_max(vector) AS double), -CAST(array_min(vector) AS double))"
    has_no_nulls = "forall(vector, value -> value IS NOT NULL)"
    return rows.filter(f"{max_abs} > 0 AND {is_finite(max_abs)} AND {has_no_nulls}")


def vector_search(
    records: DataFrame, questions: DataFrame, hits: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each question's most similar records among those with the same vector dimension.

    The result has the columns `question_id`, `id`, `score` and `hit_rank`.
    """
    dimension = F.size("vector").alias("cell")
    return search_cells(
        filter_valid_vectors(records).select("id", "vector", dimension),
        filter_valid_vectors(questions).select("question_id", "vector", dimension),
        hits,
    )


def search_cells(records: DataFrame, probes: DataFrame, hits: int) -> DataFrame:
    """For each question, rank the records that share a `cell` with one of its probes.

    If the measured probe size is within the broadcast limit, the probes are broadcast and the
    records are scanned without a shuffle. Otherwise both sides are split into bounded-size tiles.
    """
    if (
        probes.agg(F.sum(F.size("vector") + hits)).first()[0] or 0
    ) > MAX_BROADCAST_VALUES:
        return search_tiles(records, probes, hits)
    find_nearest = partial(nearest_records, hits=hits, decimals=SCORE_DECIMALS)
    probe_table = probes.toArrow()
    probes_bc = records.sparkSession.sparkContext.broadcast(probe_table)
    candidates_df = records.filter(
        F.col("cell").isin(probe_table["cell"].unique().to_pylist())
    )
    schema = build_hit_schema(records, probes)
    return get_top_hits(
        candidates_df.mapInArrow(
            lambda rows: find_nearest(rows, probes_bc.value), schema
        ),
        hits,
    )


def search_tiles(records: DataFrame, probes: DataFrame, hits: int) -> DataFrame:
    """Run the same search as `search_cells` in tiles, which scales to any number of probes."""
    find_nearest = partial(nearest_records, hits=hits, decimals=SCORE_DECIMALS)
    scored_df = score_in_tiles(
        records,
        probes,
        group="cell",
        cost=f"size(vector) / {_VALUES_PER_COST_UNIT}",
        score=lambda record_tile, probe_tile: find_nearest(
            record_tile.to_batches(), probe_tile
        ),
    )
    return get_top_hits(scored_df, hits)
