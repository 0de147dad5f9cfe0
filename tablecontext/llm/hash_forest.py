"""Approximate maximum inner product search using a locality-sensitive hashing (LSH) forest.

Each tree is an array of all vectors sorted by a long hash, so that similar vectors share long
prefixes (Bawa, Condie and Ganesan, 2005). The arrays are partitioned by leading prefix into one
or more pages each, and a query is routed only to the pages that match its prefixes.

A search has two phases. The first descends each tree to the longest prefix with a few matches.
The second ascends all trees together to the depth at which any vector closer than the current
worst result is found with the target probability (Aumueller et al., 2019). Queries with close
neighbours keep long prefixes and are cheap; the others need shorter prefixes and scan more.

Vectors are scaled by a maximum norm before hashing, so one very large norm would make small-norm
vectors hash almost identically. They are therefore partitioned into bands whose norms differ by
at most a factor of two (Yan et al., 2018). Each band has its own trees and search depth, and the
second phase prunes bands whose norms are too small to improve the result.
"""

from __future__ import annotations

import math
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecontext.functions.sql import number_array
from tablecontext.llm.forest_pages import HASH_BITS, hash_vectors, search_pages
from tablecontext.llm.steps import collect_in_slices, working_tables
from tablecontext.operators.frames import create_local_df, top_per_group
from tablecontext.scratch import materialize

NUM_TREES = 32
ENTRIES_PER_PAGE = 2048
TARGET_RECALL = 0.9

_PAGE_KEY_COLUMNS = ["size", "band", "tree", "prefix"]
_HASHED_SCHEMA = "id long, band int, size int, vector binary, hashes array<long>"
_BANDS_SCHEMA = "band int, page_bits int, max_norm double"
_MATCHES_PER_RESULT = 3
_PAGE_BATCH_BYTES = 4 << 20


class LSHForest(NamedTuple):
    """An LSH index. `pages` holds sorted `entries` by vector `size`, `band`, `tree` and `prefix`.

    `bands` holds each band's `max_norm` and prefix length, `page_bits`. The exponent range of a
    double limits it to about a thousand bands, so that table is always small.
    """

    pages: DataFrame
    bands: DataFrame
    page_entries: int
    trees: int
    seed: int


def build_forest(
    vectors_df: DataFrame,
    trees: int = NUM_TREES,
    page_entries: int = ENTRIES_PER_PAGE,
    seed: int = 0,
) -> LSHForest:
    """Build an LSH forest that indexes each (`vec_id`, `embedding`) row once per tree.

    Rows are dropped if the id is null, or the vector is null, zero, or has a null or non-finite
    component. Duplicate rows are indexed once. A prefix with many entries spans multiple pages.
    """
    with working_tables(vectors_df.sparkSession) as keep:
        valid_df = materialize(_filter_valid_vectors(vectors_df))
        (max_norm,) = valid_df.selectExpr("coalesce(max(norm), 1)").first()
        banded_df = valid_df.selectExpr(
            "*", f"int(log2({max_norm!r}D) - log2(norm)) AS band"
        )
        band_stats = (
            banded_df.groupBy("band").agg(F.count("*"), F.max("norm")).collect()
        )
        bands = [
            (band, (2 * n // page_entries).bit_length(), norm)
            for band, n, norm in band_stats
        ]
        bands = F.broadcast(
            create_local_df(vectors_df.sparkSession, bands, _BANDS_SCHEMA)
        )
        scaled_df = banded_df.join(bands, "band").withColumnRenamed("max_norm", "scale")
        hashed_df = _hash_vectors(scaled_df, trees, seed)
        entries_df = hashed_df.join(bands, "band").selectExpr(
            "size",
            "band",
            "tree",
            f"shiftright(hash, {HASH_BITS} - page_bits) AS prefix",
            "struct(hash, id, vector) AS entries",
        )
        pages_df = keep(
            collect_in_slices(
                entries_df, _PAGE_KEY_COLUMNS, "entries.id", "entries", page_entries
            )
        )
    return LSHForest(pages_df, bands, page_entries, trees, seed)


def nearest_neighbours(
    forest: LSHForest, queries_df: DataFrame, count: int, recall: float = TARGET_RECALL
) -> DataFrame:
    """Return each query's approximate top `count` neighbours by inner product, excluding itself.

    Queries have `vec_id` and `embedding` columns. Each true neighbour is found with probability
    at least `recall`. The result has `query_id`, a 1-based `rank`, `vec_id` and the exact `score`,
    with ties broken by the smaller id. Only vectors of the same dimension are compared, and a
    query with fewer than `count` candidates returns all of them. Queries are validated like
    indexed rows, and results for queries with the same id are merged. Extra columns are ignored,
    and empty input returns no rows.
    """
    if count < 1 or not 0 < recall < 1:
        raise ValueError("count must be positive and recall between 0 and 1")
    top_k = count + 1
    with working_tables(queries_df.sparkSession, _PAGE_BATCH_BYTES) as keep:
        valid_df = materialize(_filter_valid_vectors(queries_df))
        distinct_df = valid_df.selectExpr("vector", "norm AS scale").distinct()
        distinct_df = materialize(
            distinct_df.withColumn("id", F.monotonically_increasing_id())
        )
        band_ids_sql = number_array([row.band for row in forest.bands.collect()], "int")
        banded_df = distinct_df.selectExpr("*", f"explode({band_ids_sql}) AS band")
        hashed_df = _hash_vectors(banded_df, forest.trees, forest.seed)
        initial_probes_df = hashed_df.selectExpr(
            "*", f"{HASH_BITS} AS depth", "double('-inf') AS floor"
        )
        initial_hits_df = _visit(
            forest, initial_probes_df, top_k, _MATCHES_PER_RESULT * top_k
        )
        initial_hits_df = materialize(_rank_hits(initial_hits_df, "query", top_k))
        thresholds_df = initial_hits_df.filter(F.col("rank") == top_k).selectExpr(
            "query AS id", "score AS floor"
        )
        depths_df = (
            banded_df.join(thresholds_df, "id", "left")
            .join(forest.bands, "band")
            .filter("floor IS NULL OR floor / scale / max_norm < 1 + 1e-9")
            .withColumn("depth", F.expr(_prefix_length_sql(forest, recall)))
            .selectExpr(
                "id", "band", "depth", "coalesce(floor, double('-inf')) AS floor"
            )
        )
        # At depth 0 every tree contains the same vectors, so only one needs to be searched.
        expanded_probes_df = hashed_df.join(
            materialize(depths_df), ["id", "band"]
        ).filter("depth > 0 OR tree = 0")
        candidates_df = _visit(forest, expanded_probes_df, top_k, 0).union(
            initial_hits_df.drop("rank")
        )
        query_ids_df = valid_df.withColumnRenamed("id", "query_id").join(
            distinct_df, "vector"
        )
        hits_df = materialize(_rank_hits(candidates_df, "query", top_k)).join(
            query_ids_df.selectExpr("query_id", "id AS query"), "query"
        )
        hits_df = _rank_hits(hits_df.filter("id != query_id"), "query_id", count)
        return keep(hits_df.selectExpr("query_id", "rank", "id AS vec_id", "score"))


def _filter_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    is_float = vectors_df.schema["embedding"].dataType.simpleString() == "array<float>"
    vector_sql = (
        f"CAST(embedding AS array<{'float' if is_float else 'double'}>) AS vector"
    )
    norm_sql = (
        "sqrt(aggregate(embedding, 0D, (total, x) -> total + double(x) * x)) AS norm"
    )
    with_norm_df = vectors_df.selectExpr("bigint(vec_id) AS id", vector_sql, norm_sql)
    return with_norm_df.filter(
        "id IS NOT NULL AND norm > 0 AND norm < double('inf')"
    ).distinct()


def _hash_vectors(vectors_df: DataFrame, trees: int, seed: int) -> DataFrame:
    hash_fn = partial(hash_vectors, trees=trees, seed=seed)
    input_df = vectors_df.select("id", "band", "vector", "scale")
    hashed_df = materialize(input_df.mapInArrow(hash_fn, _HASHED_SCHEMA))
    return hashed_df.selectExpr(
        "* EXCEPT (hashes)", "posexplode(hashes) AS (tree, hash)"
    )


def _prefix_length_sql(forest: LSHForest, recall: float) -> str:
    """Build SQL for the longest prefix that finds a vector scoring `floor` at the given recall."""
    cosine_sql = "greatest(least(floor / scale / max_norm, 1), -1)"
    collision_prob_sql = (
        f"least(greatest(1 - acos({cosine_sql}) / pi(), 1e-9), 1 - 1e-9)"
    )
    per_tree_recall = 1 - (1 - recall) ** (1 / forest.trees)
    bits_sql = f"floor({math.log(per_tree_recall)!r}D / ln({collision_prob_sql}))"
    return f"int(IF(floor IS NULL, 0, least({bits_sql}, {HASH_BITS})))"


def _visit(
    forest: LSHForest, probes: DataFrame, count: int, min_matches: int
) -> DataFrame:
    """Route each probe to the pages that match its `depth`-bit prefix, and search them."""
    wildcard_bits_sql = "greatest(page_bits - depth, 0)"
    start_sql = f"shiftleft(shiftright(hash, {HASH_BITS} - page_bits + {wildcard_bits_sql}), {wildcard_bits_sql})"
    routed_df = probes.join(forest.bands, "band").selectExpr(
        "size",
        "band",
        "tree",
        f"explode(sequence({start_sql}, {start_sql} + shiftleft(1L, {wildcard_bits_sql}) - 1)) AS prefix",
        "struct(hash, id, depth, floor, vector) AS probes",
    )
    probe_blocks_df = collect_in_slices(
        routed_df, _PAGE_KEY_COLUMNS, "probes.id", "probes", forest.page_entries
    )
    joined_df = forest.pages.join(
        materialize(probe_blocks_df), _PAGE_KEY_COLUMNS
    ).select("size", "entries", "probes")
    search_fn = partial(search_pages, count=count, min_matches=min_matches)
    return joined_df.mapInArrow(search_fn, "query long, id long, score double")


def _rank_hits(hits: DataFrame, query_col: str, count: int) -> DataFrame:
    deduplicated_df = hits.groupBy(query_col, "id").agg(F.max("score").alias("score"))
    return top_per_group(
        deduplicated_df, [query_col], [F.desc("score"), F.asc("id")], count, "rank"
    )
