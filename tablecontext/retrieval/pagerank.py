"""Find the records most closely linked to a question's hits using personalised PageRank.

Power iteration would store a score for every question and record. Instead, each question reads
only the edges of nodes whose probability mass exceeds a per-neighbour tolerance (Andersen, Chung
and Lang, 2006). That is at most 2 / (jump * error) edges, regardless of the size of the graph.

All questions are processed together. In each iteration, one join fetches the newly required edges
and each question solves PageRank on its local subgraph. This takes one iteration per hop from the
seeds rather than per step of the random walk, and questions drop out once they converge.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablecontext.operators.frames import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    repartition_by_key,
    union_all,
)
from tablecontext.operators.ordering import ORDINAL, number_sorted
from tablecontext.retrieval.walks import QUESTION_KEY, START_NODE, solve_walks
from tablecontext.scratch import materialize, scratch_scope

TELEPORT_PROBABILITY = 0.15
TOLERANCE_PER_NEIGHBOUR = 0.00002
NUM_CONTEXT_RECORDS = 10
# To limit skew, a hub's adjacency list is split across tasks in slices of about this many edges.
EDGES_PER_SLICE = 1000

_SLICE_KEY = ["node", "slice"]
_SAMPLES_PER_SLICE = 20
_BITMAP_WORDS = 400_000


@dataclass(frozen=True)
class RecordGraph:
    """Undirected graph of linked records, with duplicate edges removed.

    Attributes:
        nodes: Each record's `label` and a numeric `node` id with the same sort order.
        edges: Adjacency lists: an `edges` array of neighbour ids per `node` and `slice`.
        hubs: The `degree` of each `node` that may have more than one slice.
    """

    nodes: DataFrame
    edges: DataFrame
    hubs: DataFrame

    @classmethod
    def build(cls, labels: DataFrame, links: DataFrame) -> RecordGraph:
        """Build from labels and `extract_record_links` output, ignoring dangling links and self-loops."""
        partitioned_labels = (
            labels.select("label").repartitionByRange("label").distinct()
        )
        numbered_labels = number_sorted(
            partitioned_labels.sortWithinPartitions("label")
        )
        nodes = numbered_labels.rows.withColumnRenamed(ORDINAL, "node")
        with scratch_scope() as persist:
            hub_slices = nodes.join(
                broadcast_if_small(_estimate_hub_slices(links)), "label"
            ).drop("label")
            hub_slices = broadcast_if_small(hub_slices)
            endpoints = links.select("source_label", "target_label")
            for side in ("source", "target"):
                endpoints = endpoints.join(
                    nodes.toDF(f"{side}_label", side), f"{side}_label"
                )
            symmetrize_expr = (
                "stack(2, source, target, target, source) AS (node, neighbour)"
            )
            pairs = endpoints.filter("source != target").selectExpr(symmetrize_expr)
            salted_pairs = pairs.join(hub_slices, "node", "left").selectExpr(
                "node",
                "neighbour",
                "pmod(xxhash64(neighbour), coalesce(slices, 1)) AS slice",
            )
            adjacency_list = F.expr("sort_array(collect_set(neighbour)) AS edges")
            edges = persist(
                repartition_by_key(salted_pairs, *_SLICE_KEY)
                .groupBy(*_SLICE_KEY)
                .agg(adjacency_list)
            )
            hubs = edges.join(hub_slices, "node", "left_semi").groupBy("node")
            return cls(
                nodes, edges, persist(hubs.agg(F.expr("sum(size(edges)) AS degree")))
            )

    def closest_records(
        self,
        seeds: DataFrame,
        count: int = NUM_CONTEXT_RECORDS,
        jump: float = TELEPORT_PROBABILITY,
        error: float = TOLERANCE_PER_NEIGHBOUR,
    ) -> DataFrame:
        """Return the top `count` records per `question_id`, excluding its seed `label`s.

        The random walk teleports to a seed with probability `jump`, and otherwise moves to a random
        neighbour. A record's `score` is its visit probability, underestimated by at most `error`
        times its degree and never overestimated. `context_rank` orders by score, then by label.
        """
        if not (0 < jump < 1 and error > 0):
            raise ValueError(
                "jump must lie between 0 and 1, and error must be positive"
            )
        seed_weight = 1 / F.count("*").over(Window.partitionBy("question_id"))
        seeds = (
            seeds.select("question_id", "label")
            .distinct()
            .withColumn("share", seed_weight)
        )
        with scratch_scope() as persist:
            adjacency = self.edges.join(
                broadcast_if_small(self.hubs), "node", "left"
            ).selectExpr(
                "node AS neighbour", "coalesce(degree, size(edges)) AS degree", "edges"
            )
            seeds = self.nodes.join(broadcast_if_small(seeds), "label")
            seeds = broadcast_if_small(
                seeds.selectExpr(*QUESTION_KEY, "node AS neighbour")
            )
            seed_degrees = adjacency.drop("edges").join(seeds, "neighbour").distinct()
            seed_edges = _to_edge_arrays(
                seed_degrees.selectExpr("*", f"{START_NODE}L AS node")
            )
            # Read each edge from its target's adjacency list, which also gives the target's degree.
            edges = adjacency.selectExpr(
                "explode(edges) AS node", "neighbour", "degree"
            )
            iterations = [materialize(solve_walks(seed_edges, count, jump, error))]
            while (subgraphs := _expand_subgraphs(iterations[-1], edges)) is not None:
                iterations.append(
                    materialize(solve_walks(subgraphs, count, jump, error))
                )
            top_nodes = union_all(iterations).selectExpr("question_id", "inline(best)")
            top_records = self.nodes.join(broadcast_if_small(top_nodes), "node")
            return persist(
                top_records.select("question_id", "context_rank", "label", "score")
            )


def _estimate_hub_slices(links: DataFrame) -> DataFrame:
    """Estimate `slices` per hub `label`. Slices only balance load, so a sample is sufficient."""
    sample_interval = max(1, EDGES_PER_SLICE // _SAMPLES_PER_SLICE)
    return (
        links.filter(
            f"pmod(xxhash64(source_label, target_label), {sample_interval}) = 0"
        )
        .selectExpr("explode(array(source_label, target_label)) AS label")
        .groupBy("label")
        .agg(
            F.expr(f"ceil(count(*) * {sample_interval} / {EDGES_PER_SLICE}) AS slices")
        )
        .filter("slices > 1")
    )


def _expand_subgraphs(walks: DataFrame, edges: DataFrame) -> DataFrame | None:
    """Return the known and requested edges of unconverged questions, or None if all converged."""
    frontier = walks.selectExpr(*QUESTION_KEY, "explode(wanted.node) AS node")
    if not (frontier_size := frontier.count()):
        return None
    if frontier_size <= MAX_BROADCAST_ROWS:
        frontier = F.broadcast(frontier)
    else:
        edges = _prefilter_edges(edges, frontier)
    known_edges = walks.filter("size(wanted) > 0").select(*QUESTION_KEY, "edges")
    return known_edges.union(_to_edge_arrays(edges.join(frontier, "node")))


def _prefilter_edges(edges: DataFrame, wanted: DataFrame) -> DataFrame:
    """Filter edges to the `wanted` nodes using a fixed-size bitmap, without shuffling the edges.

    The result may include a few false positives, but there are no false negatives.
    """
    word_expr = f"pmod(node div 64, {_BITMAP_WORDS})"
    mask_expr = "shiftleft(1L, int(node % 64))"
    bitmap = wanted.groupBy(F.expr(f"{word_expr} AS word")).agg(
        F.expr(f"bit_or({mask_expr}) AS bits")
    )
    is_bit_set = F.expr(f"{word_expr} = word AND (bits & {mask_expr}) != 0")
    return edges.join(F.broadcast(bitmap), is_bit_set, "left_semi")


def _to_edge_arrays(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        *QUESTION_KEY, "array(struct(node, neighbour, degree)) AS edges"
    )
