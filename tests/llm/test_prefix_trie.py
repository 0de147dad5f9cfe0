"""Test the recursively built trie against a reference dictionary of all prefixes."""

import random
from collections import defaultdict

import pytest

from tablecontext.llm import prefix_trie
from tablecontext.llm.prefix_trie import (
    build_trie,
    build_conversation_trie,
    build_turn_sequences,
)
from tablecontext.operators.frames import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_prose,
    with_clashing_columns,
    words_of,
)
from tests.support import collect_sorted_rows

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
NODE_COLUMNS = (
    "conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens".split()
)


def build_sequences(turns):
    sorted_turns = sorted(
        (conv_id, turn is not None, turn or 0, role or "", text or "")
        for conv_id, turn, role, text in turns
        if conv_id is not None
    )
    sequences = defaultdict(tuple)
    for conv_id, _, _, role, text in sorted_turns:
        sequences[conv_id] += ((role, text),)
    return dict(sequences)


def build_reference_trie(sequences):
    """Map each node's `NODE_COLUMNS` values to the IDs of the conversations that end there."""
    ids_by_prefix = defaultdict(list)
    subtrees = defaultdict(set)
    for conv_id, sequence in sorted(sequences.items()):
        for depth in range(len(sequence) + 1):
            ids_by_prefix[sequence[:depth]].append(conv_id)
            for ancestor_depth in range(depth + 1):
                subtrees[sequence[:ancestor_depth]].add(sequence[:depth])
    return {
        (
            ids[0],
            len(prefix),
            ids_by_prefix[prefix[:-1]][0] if prefix else None,
            len(ids),
            sum(len(node) == len(prefix) + 1 for node in subtrees[prefix]),
            sum(len(subtrees[node]) == 1 for node in subtrees[prefix]),
            sum(
                (len(ids_by_prefix[n]) - 1) * len(words_of(n[-1][1]))
                for n in subtrees[prefix]
                if n
            ),
        ): [conv_id for conv_id in ids if sequences[conv_id] == prefix]
        for prefix, ids in ids_by_prefix.items()
    }


def assert_same_trie(trie, sequences):
    ids_by_end_node = defaultdict(list)
    for conv_id, _, node in collect_sorted_rows(trie.ends):
        ids_by_end_node[bytes(node)].append(conv_id)
    nodes = trie.nodes.select("node", *NODE_COLUMNS).collect()
    expected = build_reference_trie(sequences)
    assert len(nodes) == len(expected)
    assert {row[1:]: ids_by_end_node[bytes(row.node)] for row in nodes} == expected


@pytest.mark.usefixtures("as_on_a_cluster")
def test_branching_conversations_across_strips_and_slices(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "STRIP_TURNS", 4)
    monkeypatch.setattr(prefix_trie, "CHILDREN_PER_SLICE", 2)
    # Synthetic chats, each extending a prefix of an earlier one.
    rng, chats = random.Random(0), [["go on"] * 33]
    for _ in range(120):
        prefix = rng.choice(chats)[
            : rng.choice([0, 1, 2, 3, 4, 7, 8, 15, 16, 17, 32, 40])
        ]
        chats.append(
            prefix + rng.choices(["yes", "no no", "go on", ""], k=rng.randrange(7))
        )
    turns = [
        (conv_id - 60, 3 * turn, "user", text)
        for conv_id, chat in zip(rng.sample(range(999), len(chats)), chats)
        for turn, text in enumerate(chat)
    ]
    rng.shuffle(turns)
    assert_same_trie(
        build_conversation_trie(create_local_df(spark, turns, TURN_SCHEMA)),
        build_sequences(turns),
    )


def test_handles_nulls_ties_duplicates_long_texts_and_empty_conversations(spark):
    long_text = generate_prose(0, 50_000)
    # Synthetic turns. Conversations 1 and 2 are equal; 3 and 4 match only if role and text are concatenated.
    turns = [
        (1, None, None, None),
        (1, 0, "a", long_text),
        (2, 5, "", ""),
        (2, 6, "a", long_text),
    ]
    turns += [(3, 0, "ab", "c"), (4, 0, "a", "bc"), (None, 0, "user", "lost")]
    turns += [
        (5, 0, "", ""),
        (5, 1, "a", f"{long_text}!"),
        (6, 0, "a", "bc"),
        (6, 0, "a", "bc"),
    ]
    turns += [(7, 1, "user", text) for text in EDGE_CASE_TEXTS]
    turns += [(8, None, "user", text) for text in reversed(EDGE_CASE_TEXTS)]
    turns_df = with_clashing_columns(
        create_local_df(spark, turns, TURN_SCHEMA)
    ).selectExpr("*", "1 depth")
    conv_ids_df = create_local_df(spark, [(0,), (0,), (1,), (None,)], "conv_id long")
    assert_same_trie(
        build_trie(build_turn_sequences(turns_df), conv_ids_df),
        build_sequences(turns) | {0: ()},
    )


def test_empty_input_produces_empty_trie(spark):
    trie = build_conversation_trie(create_local_df(spark, [], TURN_SCHEMA))
    assert trie.nodes.isEmpty() and trie.ends.isEmpty()
