"""All chat turns in this file are synthetic."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import make_turns_df, normalize_rows
from tests.support import make_df
from vouchlens.llm import prefix_trie
from vouchlens.llm.parentheses import BalancedParentheses
from vouchlens.llm.prefix_trie import build_prefix_trie

COLUMNS = [
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_ends",
    "n_children",
    "n_leaves",
    "saved_tokens",
]


def brute_force(conversations):
    """Return the expected :data:`COLUMNS` rows for a mapping of conversation ID to turn tuple."""
    members = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
            children[turns[:depth]].update(turns[depth : depth + 1])
    leaf_counts = defaultdict(int)
    saved_tokens = defaultdict(int)
    for node, conv_ids in members.items():
        for depth in range(len(node) + 1):
            leaf_counts[node[:depth]] += not children[node]
            saved_tokens[node[:depth]] += (len(conv_ids) - 1) * len(
                node[-1][1] if node else ""
            )

    def min_conv_id(node):
        return min(
            (conv_id for conv_id in members[node] if conv_id is not None), default=None
        )

    return normalize_rows(
        (
            min_conv_id(node),
            len(node),
            min_conv_id(node[:-1]) if node else None,
            len(conv_ids),
            sum(conversations[conv_id] == node for conv_id in conv_ids),
            len(children[node]),
            leaf_counts[node],
            saved_tokens[node],
        )
        for node, conv_ids in members.items()
    )


def make_branching_conversations():
    """Generate conversations with shared prefixes. A third are identical, and some are long."""
    rng = random.Random(4)
    turns = [
        (role, text)
        for role in ("user", "")
        for text in ("", "é\U0001f600", "long answer")
    ]
    conversations = [(), tuple(rng.choices(turns, k=6))]
    for _ in range(200):
        base = rng.choice(conversations)
        suffix = rng.choices(turns, k=rng.choice([0, 1, 1, 2, 3, 12]))
        conversations.append((*base[: rng.randint(0, len(base))], *suffix))
    conversations += [conversations[1]] * 100
    return dict(
        zip(
            [None, *rng.sample(range(-50, 1000), len(conversations) - 1)],
            reversed(conversations),
        )
    )


def make_trie(spark, conversations):
    rows = [
        (conv_id, 3 * turn if turn else None, role or None, text or None)
        for conv_id, turns in conversations.items()
        for turn, (role, text) in enumerate(turns)
    ]
    conv_ids_df = make_df(
        spark, [(conv_id,) for conv_id in conversations], conv_id="bigint"
    )
    return build_prefix_trie(make_turns_df(spark, rows), conv_ids_df)


@pytest.mark.parametrize("deepening", [0.2, 0.5, 0.9])
@pytest.mark.parametrize("nodes", [1, 32, 33, 5000])
def test_balanced_parentheses_match_stack_reference(deepening, nodes):
    rng = random.Random(nodes)
    bits = []
    stack = []
    closes = {}
    parents = {}
    while len(parents) < nodes or stack:
        if len(parents) < nodes and (not stack or rng.random() < deepening):
            parents[len(bits)] = stack[-1] if stack else None
            stack.append(len(bits))
            bits.append(True)
        else:
            closes[stack.pop()] = len(bits)
            bits.append(False)
    tree = BalancedParentheses(np.array(bits))
    opens = np.array(list(parents))
    non_roots = np.array([pos for pos in parents if parents[pos] is not None], np.int64)
    text = "".join("(" if bit else ")" for bit in bits)
    assert list(tree.find_close(opens)) == [closes[pos] for pos in opens]
    assert list(tree.find_close(non_roots, levels_up=1)) == [
        closes[parents[pos]] for pos in non_roots
    ]
    assert list(tree.rank(opens)) == list(range(nodes))
    assert list(tree.leaf_rank(opens)) == [
        text.count("()", 0, pos + 1) for pos in opens
    ]


@pytest.mark.parametrize(
    ("shard_turns", "section_turns"), [(1 << 16, 256), (25, 256), (40, 3)]
)
def test_trie_matches_brute_force_across_shard_and_section_sizes(
    strained, monkeypatch, shard_turns, section_turns
):
    monkeypatch.setattr(prefix_trie, "_SHARD_TURNS", shard_turns)
    monkeypatch.setattr(prefix_trie, "_SECTION_TURNS", section_turns)
    conversations = make_branching_conversations()
    trie = make_trie(strained, conversations)
    nodes = {row.node: row for row in trie.nodes.collect()}
    actual = ([row[name] for name in COLUMNS] for row in nodes.values())
    assert normalize_rows(actual) == brute_force(conversations)
    assert all(
        nodes[row.parent].depth == row.depth - 1 for row in nodes.values() if row.depth
    )
    end_nodes = dict(trie.ends.collect())
    assert {conv_id: nodes[node].depth for conv_id, node in end_nodes.items()} == {
        conv_id: len(turns) for conv_id, turns in conversations.items()
    }
    assert len(set(end_nodes.values())) == len(set(conversations.values()))


def test_handles_skewed_conversation_spanning_multiple_sections(strained):
    long_conv = tuple(("user", str(turn % 7)) for turn in range(530))
    conversations = {
        5: long_conv,
        2: long_conv[:300],
        9: (*long_conv[:256], ("", "aside")),
        None: long_conv[1:3],
    }
    assert normalize_rows(
        make_trie(strained, conversations).nodes[COLUMNS].collect()
    ) == brute_force(conversations)


def test_handles_ties_duplicates_long_texts_custom_token_counts_and_column_collisions(
    spark,
):
    long_text = "x" * 10**6
    rows = [(1, 0, "user", long_text), (1, 0, "assistant", "a b"), (1, 1, "user", "c")]
    rows += [
        (2, 5, "assistant", "a b"),
        (2, 6, "user", long_text),
        (2, 6, "user", long_text),
    ]
    rows += [
        (3, 0, "assistant", "a b"),
        (3, 1, "user", f"{long_text}!"),
        (4, 0, "assistanta", " b"),
    ]
    colliding_columns = [
        "depth",
        "tokens",
        "path",
        "top",
        "high",
        "node",
        "position",
        "a.b `c`",
    ]
    turns_df = make_turns_df(spark, rows).withColumns(
        dict.fromkeys(colliding_columns, F.lit("mine"))
    )
    trie = build_prefix_trie(turns_df, tokens=F.size(F.split("text", " ")))
    assert normalize_rows(trie.nodes[COLUMNS].collect()) == normalize_rows(
        [
            (1, 0, None, 4, 0, 2, 4, 5),
            (1, 1, 1, 3, 0, 2, 3, 5),
            (1, 2, 1, 2, 0, 2, 2, 1),
            (1, 3, 1, 1, 1, 0, 1, 0),
            (2, 3, 1, 1, 1, 0, 1, 0),
            (3, 2, 1, 1, 1, 0, 1, 0),
            (4, 1, 1, 1, 1, 0, 1, 0),
        ]
    )


def test_empty_turns_yield_root_only_if_conversations_are_listed(spark):
    assert make_trie(spark, {}).nodes.isEmpty()
    assert make_trie(spark, {3: (), 2: ()}).nodes[COLUMNS].collect() == [
        (2, 0, None, 2, 2, 0, 1, 0)
    ]
