"""Graph algorithms over records or tables: root paths, connected components and shortest paths.

Edges are rows of `src` and `dst`. Every iteration is materialized to scratch storage, which
truncates the lineage and limits recomputation after an executor loss to one iteration.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecontext.operators.frames import lookup_join, repartition_by_key, union_all
from tablecontext.operators.local_graph import lowest_connected, shortest_ways
from tablecontext.scratch import materialize

_JUMPS_PER_PASS = 3
# After this many iterations a path holds at most 64 labels.
_SHALLOW_PASSES = 3


def find_paths_to_root(nodes: DataFrame) -> DataFrame:
    """Follow `parent` from every `id` to its root, concatenating the distinct `label`s.

    `outcome` is rooted, orphaned (an ancestor is missing) or looping. Only rooted nodes have a
    `root_id`, a `depth` and a `path`. Pointer jumping makes the number of iterations logarithmic
    in the depth. Deep paths are first traversed using ids only, and labels are then collected
    just for those that reach a root.
    """
    paths = nodes.selectExpr(
        "id",
        "coalesce(parent, id) AS reached",
        "CASE WHEN parent IS NULL THEN 'rooted' END AS outcome",
        "array(label) AS path",
    )
    resolved, paths, may_resolve = _run_pointer_jumping(
        paths, [], range(_SHALLOW_PASSES)
    )
    if may_resolve:
        empty_path = F.slice("path", 1, 0)
        unlabelled = [df.withColumn("path", empty_path) for df in resolved]
        outcomes, cyclic, _ = _run_pointer_jumping(
            paths.withColumn("path", empty_path), unlabelled, count()
        )
        outcomes = union_all(outcomes[len(unlabelled) :])
        rooted = paths.join(outcomes.filter("outcome = 'rooted'"), "id", "left_semi")
        resolved, _, _ = _run_pointer_jumping(materialize(rooted), resolved, count())
        resolved, paths = [*resolved, outcomes.filter("outcome != 'rooted'")], cyclic
    resolved.append(paths.withColumn("outcome", F.lit("looping")))
    root_sql = "struct(reached AS root_id, size(path) - 1 AS depth, array_join(path, ' > ') AS path)"
    result = union_all(resolved).selectExpr(
        "*", f"IF(outcome = 'rooted', {root_sql}, NULL) AS found"
    )
    return result.select("id", "outcome", "found.*")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node, identified by `id`, with its connected `component`.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): merging each node into its
    neighbour with the lowest hash shrinks any graph by a constant factor per iteration. Each task
    contracts its whole local subgraph rather than a single hop, which saves most iterations.
    """
    merge_maps = []
    edges = materialize(_simplify_edges(edges))
    while not edges.isEmpty():
        merge_map = materialize(_find_merge_targets(edges, seed=len(merge_maps)))
        merge_maps.append(merge_map)
        for endpoint in ("src", "dst"):
            edges = _relabel(edges, endpoint, merge_map)
        edges = materialize(_simplify_edges(edges))
    labelled = nodes.withColumn("component", F.col("id"))
    if not merge_maps:
        return labelled
    # Compose the mappings in reverse, smallest first, to keep the total work linear.
    component_map = merge_maps.pop()
    while merge_maps:
        component_map = _relabel(merge_maps.pop(), "lowest", component_map)
    return _relabel(labelled, "component", component_map)


def find_nearest_seeds(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Return every `id` reachable from a seed, with its nearest `seed` and the `distance` to it.

    Ties go to the smallest seed. In each iteration a task traverses its whole local subgraph, so
    the iteration count depends on how often a path crosses partitions, not on its length.
    """
    edges = materialize(edges.select("src", "dst").distinct())
    labels = seeds.selectExpr("id", "0 AS distance", "id AS seed")
    schema = labels.schema.toNullable()
    while True:
        labelled_edges = edges.join(
            labels.withColumnRenamed("id", "src"), "src", "left"
        )
        candidates = labelled_edges.repartitionByRange("src", "dst").mapInArrow(
            shortest_ways, schema
        )
        combined = labels.selectExpr("*", "false AS is_new").union(
            candidates.selectExpr("*", "true")
        )
        best = materialize(
            _min_per_key(combined, ["id"], ["distance", "seed", "is_new"])
        )
        labels = best.drop("is_new")
        if best.filter("is_new").isEmpty():
            return labels


def find_pairs_within_hops(edges: DataFrame, max_hops: int) -> DataFrame:
    """Return `src`, `dst` pairs within `max_hops`, with the distance `hops` and first hop `via`.

    Edges must be distinct. Ties between shortest paths go to the smallest first hop. Paths are
    deduplicated to one row per pair after each hop, before they are extended again.
    """
    edges = materialize(edges.filter(F.col("src") != F.col("dst")))
    out_edges = edges.select(F.col("src").alias("dst"), F.col("dst").alias("next"))
    levels = [
        edges.select("src", "dst", F.lit(1).alias("hops"), F.col("dst").alias("via"))
    ]
    for hops in range(2, max_hops + 1):
        frontier = (
            _extend_paths_salted(levels[-1], out_edges)
            .filter(F.col("next") != F.col("src"))
            .groupBy("src", F.col("next").alias("dst"))
            .agg(F.lit(hops).alias("hops"), F.min("via").alias("via"))
            .join(union_all(levels), ["src", "dst"], "left_anti")
        )
        levels.append(materialize(frontier) if hops < max_hops else frontier)
    return union_all(levels)


def _extend_paths_salted(
    paths: DataFrame, out_edges: DataFrame, edges_per_salt: int = 256
) -> DataFrame:
    """Join paths to their outgoing edges, salting the key to spread high-degree nodes over tasks.

    The skew is in the join output rather than its input, so AQE cannot detect it.
    """
    salt_counts = out_edges.groupBy("dst").agg(
        F.ceil(F.count("*") / edges_per_salt).alias("salts")
    )
    salted_edges = lookup_join(out_edges, salt_counts, "dst").select(
        "dst", "next", F.pmod(F.xxhash64("next"), "salts").alias("salt")
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
    salted_paths = lookup_join(paths, salt_counts, "dst").withColumn("salt", all_salts)
    return repartition_by_key(salted_paths, "dst", "salt").join(
        salted_edges.hint("merge"), ["dst", "salt"]
    )


def _run_pointer_jumping(
    paths: DataFrame, resolved: list[DataFrame], iterations: Iterable[int]
) -> tuple[list[DataFrame], DataFrame, bool]:
    """Return the resolved paths, the unresolved paths, and whether any of those may still resolve.

    The unresolved path closest to terminating resolves in every iteration. If none does, all
    remaining paths are in or lead into a cycle.
    """
    resolved = [*resolved, paths.filter("outcome IS NOT NULL")]
    paths = paths.filter("outcome IS NULL")
    for _ in iterations:
        ancestors = union_all([*resolved, paths]).selectExpr(
            "id AS reached", "struct(*) AS above"
        )
        for _ in range(_JUMPS_PER_PASS):
            paths = _jump_pointers(paths, ancestors)
        paths = materialize(paths)
        resolved_count, total_count = paths.selectExpr(
            "count(outcome)", "count(*)"
        ).first()
        resolved.append(paths.filter("outcome IS NOT NULL"))
        paths = paths.filter("outcome IS NULL")
        if resolved_count in (0, total_count):
            return resolved, paths, False
    return resolved, paths, True


def _jump_pointers(paths: DataFrame, ancestors: DataFrame) -> DataFrame:
    """Extend each unresolved path with the path of the ancestor it has reached."""
    outcome = """coalesce(outcome, CASE WHEN above IS NULL THEN 'orphaned'
                                        WHEN arrays_overlap(above.path, path) THEN 'looping'
                                        ELSE above.outcome END)"""
    return paths.join(ancestors, "reached", "left").selectExpr(
        "id",
        "IF(outcome IS NULL, coalesce(above.reached, id), reached) AS reached",
        f"{outcome} AS outcome",
        "IF(outcome IS NULL, above.path || path, path) AS path",
    )


def _simplify_edges(edges: DataFrame) -> DataFrame:
    endpoints = [
        F.least("src", "dst").alias("src"),
        F.greatest("src", "dst").alias("dst"),
    ]
    return edges.filter(F.col("src") != F.col("dst")).select(*endpoints).distinct()


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each `node` with an edge to the lowest-hash node connected to it within any task."""
    hash_exprs = [
        f"xxhash64({seed}, {endpoint}) AS {endpoint}_draw"
        for endpoint in ("src", "dst")
    ]
    hashed_edges = edges.selectExpr("src", "dst", *hash_exprs)
    schema = hashed_edges.selectExpr(
        "src AS node", "src_draw AS draw", "dst AS lowest"
    ).schema
    targets = _min_per_key(
        hashed_edges.mapInArrow(lowest_connected, schema), ["node"], ["draw", "lowest"]
    )
    return targets.select("node", "lowest")


def _relabel(rows: DataFrame, column: str, merge_map: DataFrame) -> DataFrame:
    joined = lookup_join(rows, merge_map.toDF(column, "_into"), column, "left")
    return joined.withColumn(column, F.coalesce("_into", column)).select(*rows.columns)


def _min_per_key(rows: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    return (
        rows.groupBy(*key)
        .agg(F.min(F.struct(*order)).alias("least"))
        .select(*key, "least.*")
    )
