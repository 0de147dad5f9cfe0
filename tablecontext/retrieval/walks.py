"""Random walk with restart for each question, over the subgraph fetched so far.

The module is pickled by value, so executors do not need this package installed.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from tablecontext.operators.frames import repartition_by_key

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The question ID and the start probability assigned to each of its seed nodes.
QUESTION_KEY = ["question_id", "share"]
# Virtual node that represents the question and has an edge to each of its seeds.
START_NODE = -1

# Prefetch nodes whose residual is close to the tolerance, or each could cost an extra iteration.
_PUSH_THRESHOLD_FACTOR = 0.5
# Convergence threshold for propagation, as a fraction of the error tolerance.
_PRECISION = 0.05
_RESULT_SCHEMA = (
    "edges array<struct<node: bigint, neighbour: bigint, degree: bigint>>, "
    "wanted array<struct<node: bigint, degree: bigint>>, "
    "best array<struct<context_rank: int, node: bigint, score: double>>"
)


def solve_walks(
    subgraph_df: DataFrame, count: int, restart_prob: float, tolerance: float
) -> DataFrame:
    """Compute each question's random walk scores and return one row per question.

    A question's `edges` may span any number of input rows, which together must include either all
    of a node's edges or none. Probability mass does not propagate past nodes with unfetched edges.
    If that could underestimate a score by more than `tolerance` per neighbour, the output row
    holds the current `edges` and, in `wanted`, the nodes to fetch next. Otherwise `best` holds the
    top-ranked nodes. The result is independent of input row order.
    """

    def solve_walk(table: pa.Table) -> pa.Table:
        edges = table["edges"].combine_chunks().flatten().sort()
        sources, targets, target_degrees = (
            field.to_numpy() for field in edges.flatten()
        )
        edges = _to_struct_array(node=sources, neighbour=targets, degree=target_degrees)
        nodes, first_indices, targets = np.unique(
            targets, return_index=True, return_inverse=True
        )
        degrees = target_degrees[first_indices]
        is_graph_edge = sources != START_NODE
        start_probs = (
            np.bincount(targets[~is_graph_edge], minlength=len(nodes))
            * table["share"][0].as_py()
        )
        sources = nodes.searchsorted(sources[is_graph_edge])
        transition_probs = (1 - restart_prob) / degrees
        visits = _compute_expected_visits(
            start_probs,
            sources,
            targets[is_graph_edge],
            transition_probs,
            tolerance * _PRECISION,
        )
        residuals = visits * transition_probs
        residuals[sources] = 0
        is_converged = residuals.max() <= tolerance
        to_fetch = np.flatnonzero(
            (residuals > tolerance * _PUSH_THRESHOLD_FACTOR) & ~is_converged
        )
        # Round so that floating-point summation order cannot break ties.
        scores = np.rint(restart_prob * visits * 1e15) / 1e15
        candidates = np.flatnonzero((start_probs == 0) & (scores > 0) & is_converged)
        top_k = candidates[np.argsort(-scores[candidates], kind="stable")[:count]]
        ranks = np.arange(1, len(top_k) + 1, dtype=np.int32)
        arrays = {
            "edges": edges[:0] if is_converged else edges,
            "wanted": _to_struct_array(node=nodes[to_fetch], degree=degrees[to_fetch]),
            "best": _to_struct_array(
                context_rank=ranks, node=nodes[top_k], score=scores[top_k]
            ),
        }
        columns = {
            name: pa.ListArray.from_arrays([0, len(array)], array)
            for name, array in arrays.items()
        }
        return pa.table({name: table[name][:1] for name in QUESTION_KEY} | columns)

    schema = (
        f"{subgraph_df[QUESTION_KEY].schema.toNullable().toDDL()}, {_RESULT_SCHEMA}"
    )
    return (
        repartition_by_key(subgraph_df, "question_id")
        .groupBy("question_id")
        .applyInArrow(solve_walk, schema)
    )


def _compute_expected_visits(
    start_probs: np.ndarray,
    sources: np.ndarray,
    targets: np.ndarray,
    transition_probs: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Return the expected number of visits to each node before the first restart.

    Iterates until no edge carries more probability mass than `threshold`.
    """
    visits = start_probs.copy()
    node_mass = start_probs
    while (edge_mass := (node_mass * transition_probs)[sources]).max(
        initial=0
    ) > threshold:
        node_mass = np.bincount(targets, edge_mass, len(start_probs))
        visits += node_mass
    return visits


def _to_struct_array(**fields: np.ndarray) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()
