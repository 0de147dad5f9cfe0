"""A prefix trie of conversation turns, for estimating savings from prefix caching or packing.

The trie is built by van Emde Boas recursion. Conversations are split at half the trie's height,
and the prefix above each split is assigned an ID. The upper halves form the upper trie, and the
lower halves form a forest rooted at those IDs. Both subproblems have half the height, so they stay
in one table and are split again together, down to single turns. As the recursion unwinds, each
lower tree's totals are propagated to its ancestors in the upper trie. Height h takes log h steps.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecontext.llm.steps import working_tables
from tablecontext.operators.frames import broadcast_if_small, union_all
from tablecontext.operators.ordering import number_within_groups
from tablecontext.scratch import materialize

# Maximum turns of one conversation stored in a single row (a strip). Must be a power of two.
STRIP_TURNS = 256
# Target number of children per salted key in the join to their parent, to limit skew.
CHILDREN_PER_SLICE = 50_000

_ROOT = "''"


class Trie(NamedTuple):
    """A trie's `nodes`, and `ends` with the final `depth` and `node` of each `conv_id`.

    Each row of `nodes` has the node's ID (`node`), its parent's ID (`parent`), its `depth`, and:

    - `conv_id`, `parent_conv_id`: the minimum ID of the conversations through the node and through
      its parent. The node's text is turn number `depth` of `conv_id`, and has `n_words` words.
    - `n_convs`, `n_children`: the number of conversations through the node and of its children.
    - `n_leaves`: the number of leaves in its subtree, including the node itself if it is a leaf.
    - `saved_tokens`: the number of words in its subtree that duplicate an earlier conversation's.
    """

    nodes: DataFrame
    ends: DataFrame


def build_conversation_trie(turns: DataFrame) -> Trie:
    """Build the trie of a table with columns `conv_id`, `turn`, `role` and `text`.

    See `build_turn_sequences` and `build_trie` for details.
    """
    return build_trie(build_turn_sequences(turns))


def build_turn_sequences(turns: DataFrame) -> DataFrame:
    """Return each turn's `conv_id`, 1-based `depth`, content hash (`symbol`) and `n_words`.

    Turns are ordered by `turn`, nulls first, with ties broken by role and text. A null role or
    text is treated as empty, duplicate rows count as separate turns, and rows with a null
    `conv_id` are dropped. Extra columns are ignored. Texts of any length are hashed in full, and
    only those needed to break a tie are shuffled.
    """
    turns = turns.filter("conv_id IS NOT NULL").selectExpr(
        "bigint(conv_id) AS conv_id",
        "struct(turn) AS place",
        "coalesce(string(role), '') AS role",
        "coalesce(string(text), '') AS text",
    )
    with working_tables(turns.sparkSession) as persist_result:
        duplicate_keys = broadcast_if_small(
            turns.groupBy("conv_id", "place").count().filter("count > 1")
        )
        hashed = turns.join(duplicate_keys, ["conv_id", "place"], "left").selectExpr(
            "conv_id",
            "place",
            "IF(count > 1, struct(role, text), NULL) AS tiebreak",
            "monotonically_increasing_id() AS copy",
            _digest("octet_length(role) || ':' || role || text") + " AS symbol",
            r"bigint(regexp_count(text, r'\S+')) AS n_words",
        )
        order_cols = ["place", "tiebreak", "copy"]
        numbered = number_within_groups(
            materialize(hashed), ["conv_id"], order_cols, "depth"
        )
        return persist_result(numbered.drop(*order_cols))


def build_trie(sequences: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """Build a trie from `build_turn_sequences` output. Depths must be consecutive from 1.

    `conversations` may list additional `conv_id`s. Those without turns end at the root. If there
    are no conversations, the trie has no nodes, not even a root. No task has to hold an entire
    conversation, or all conversations or children of a node. Prefixes are identified by a SHA-256
    hash truncated to 128 bits.
    """
    lengths = sequences.select("conv_id", "depth")
    if conversations is not None:
        lengths = lengths.union(conversations.selectExpr("conv_id", "0L").dropna())
    with working_tables(sequences.sparkSession) as persist_result:
        lengths = materialize(
            lengths.groupBy("conv_id").agg(F.max("depth").alias("length"))
        )
        (max_length,) = lengths.selectExpr("greatest(max(length), 1)").first()
        height = 1 << (max_length - 1).bit_length()
        prefixes = _assign_prefix_ids(sequences, height).join(lengths, "conv_id")
        roots = lengths.selectExpr(
            "*", "0L AS depth", f"{_ROOT} AS node", "0L AS n_words"
        )
        binary_id_cols = {name: F.unhex(name) for name in ("node", "parent")}
        paths = materialize(union_all([prefixes, roots]).withColumns(binary_id_cols))
        nodes = materialize(_aggregate_node_totals(_subtree_totals(paths, height)))
        ends = paths.filter("depth = length").select("conv_id", "depth", "node")
        return Trie(persist_result(_add_parent_conv_id(nodes)), persist_result(ends))


def _digest(text: str) -> str:
    return f"left(sha2({text}, 256), 32)"


def _prefix_id_sql(parent_id: str, turns: str) -> str:
    """Return SQL for the ID of the prefix formed by appending `turns` to prefix `parent_id`."""
    return _digest(f"{parent_id} || '/' || array_join({turns}.symbol, '')")


def _assign_prefix_ids(sequences: DataFrame, height: int) -> DataFrame:
    """Assign each turn the IDs of the prefixes ending just before it (`parent`) and at it (`node`).

    Conversations are stored as strips of turns, so splitting within a strip is only a projection.
    IDs at strip boundaries come from a shorter trie in which each strip is a single symbol.
    """
    strip_size = min(height, STRIP_TURNS)
    strips = sequences.groupBy(
        "conv_id", F.expr(f"(depth - 1) div {strip_size} + 1 AS strip")
    ).agg(F.expr("sort_array(collect_list(struct(depth, symbol, n_words))) AS turns"))
    strip_hash = _prefix_id_sql(_ROOT, "turns")
    if height == strip_size:
        return _bisect_segments(
            strips.selectExpr("*", f"{_ROOT} AS top", f"{strip_hash} AS bottom"),
            strip_size,
        )
    strips = materialize(strips)
    strip_sequences = strips.selectExpr(
        "conv_id", "strip AS depth", f"{strip_hash} AS symbol", "0L AS n_words"
    )
    boundary_ids = _assign_prefix_ids(strip_sequences, height // strip_size).selectExpr(
        "conv_id", "depth AS strip", "parent AS top", "node AS bottom"
    )
    return _bisect_segments(strips.join(boundary_ids, ["conv_id", "strip"]), strip_size)


def _bisect_segments(segments: DataFrame, height: int) -> DataFrame:
    """Recursively split segments into single turns.

    Each segment has at most `height` turns and runs from prefix ID `top` to prefix ID `bottom`.
    """
    if height == 1:
        turn_cols = ["turns[0].depth AS depth", "turns[0].n_words AS n_words"]
        return segments.selectExpr(
            "conv_id", "top AS parent", "bottom AS node", *turn_cols
        )
    half = height // 2
    upper_turns = f"slice(turns, 1, {half})"
    lower_turns = f"slice(turns, {half + 1}, {half})"
    upper = f"struct(top, cut AS bottom, {upper_turns} AS turns)"
    lower = f"struct(cut AS top, bottom, {lower_turns} AS turns)"
    halves = f"inline_outer(IF(size(turns) > {half}, array({upper}, {lower}), array({upper})))"
    with_split_id = segments.selectExpr(
        "*", f"{_prefix_id_sql('top', upper_turns)} AS cut"
    )
    return _bisect_segments(with_split_id.selectExpr("conv_id", halves), half)


def _subtree_totals(paths: DataFrame, height: int) -> DataFrame:
    """Return partial aggregates that sum to each node's totals within its band of `height` levels.

    Propagation only appends rows, so it costs nothing for conversations that end above the split.
    """
    if height > 1:
        totals = _subtree_totals(paths, height // 2)
        return union_all(
            [totals, materialize(_propagate_subtree_totals(totals, paths, height // 2))]
        )
    return materialize(
        paths.groupBy("depth", "node", "parent").agg(
            F.expr("min(conv_id) AS conv_id"),
            F.expr("count(*) AS n_convs"),
            F.expr("min(n_words) AS n_words"),
            F.expr("bigint(max(length) = depth) AS n_leaves"),
            F.expr("(count(*) - 1) * min(n_words) AS saved_tokens"),
        )
    )


def _propagate_subtree_totals(
    totals: DataFrame, paths: DataFrame, half_height: int
) -> DataFrame:
    """Compute the totals that the subtrees below each split contribute to the nodes above it.

    The conversation with a subtree's minimum `conv_id` passes through all of the subtree's
    ancestors, so that ID serves as the join key to reach them.
    """
    strip_size = min(half_height, STRIP_TURNS)
    sum_cols = _sum_columns("n_leaves", "saved_tokens")
    ancestor_strips = f"sequence((depth - 1 - {half_height}) div {strip_size}, (depth - 2) div {strip_size})"
    lower_trees = (
        totals.filter(f"(depth - 1) % {2 * half_height} = {half_height}")
        .groupBy("depth", "node")
        .agg(F.min("conv_id").alias("conv_id"), *sum_cols)
        .selectExpr(
            "conv_id",
            f"explode({ancestor_strips}) AS strip",
            "n_leaves",
            "saved_tokens",
        )
    )
    split_depth = f"((depth - 1) div {half_height} + 1) * {half_height}"
    upper_paths = paths.filter(
        f"depth > 0 AND (depth - 1) % {2 * half_height} < {half_height}"
    )
    ancestors = upper_paths.filter(
        f"length > {half_height} AND length > {split_depth}"
    ).selectExpr("conv_id", f"(depth - 1) div {strip_size} AS strip", "depth", "node")
    return (
        ancestors.join(lower_trees, ["conv_id", "strip"])
        .groupBy("depth", "node")
        .agg(*sum_cols)
    )


def _aggregate_node_totals(totals: DataFrame) -> DataFrame:
    """Aggregate to one row per node, also propagating the depth-1 subtree totals to the root."""
    root_totals = totals.filter("depth = 1").selectExpr(
        "0L AS depth", f"unhex({_ROOT}) AS node", "n_leaves", "saved_tokens"
    )
    child_counts = totals.filter("parent IS NOT NULL").selectExpr(
        "depth - 1 AS depth", "parent AS node", "1L AS n_children"
    )
    node_cols = [
        F.min(name).alias(name) for name in ("parent", "conv_id", "n_convs", "n_words")
    ]
    sum_cols = _sum_columns("n_children", "n_leaves", "saved_tokens")
    return (
        union_all([totals, root_totals, child_counts])
        .groupBy("depth", "node")
        .agg(*node_cols, *sum_cols)
    )


def _sum_columns(*names: str) -> list:
    return [F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in names]


def _add_parent_conv_id(nodes: DataFrame) -> DataFrame:
    """Add `parent_conv_id` with a salted join, replicating parents that have many children."""
    parents = nodes.filter("n_children > 0").selectExpr(
        "node AS parent",
        "conv_id AS parent_conv_id",
        f"ceil(n_children / {CHILDREN_PER_SLICE}) AS slices",
    )
    skewed_parents = broadcast_if_small(
        parents.filter("slices > 1").select("parent", "slices")
    )
    replicated_parents = parents.selectExpr(
        "* EXCEPT (slices)", "explode(sequence(0, slices - 1)) AS slice"
    )
    salted_nodes = nodes.join(skewed_parents, "parent", "left").selectExpr(
        "* EXCEPT (slices)", "pmod(xxhash64(node), coalesce(slices, 1)) AS slice"
    )
    return salted_nodes.join(replicated_parents, ["parent", "slice"], "left").drop(
        "slice"
    )
