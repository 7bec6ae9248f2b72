"""Compute the trie nodes of a shard, a contiguous range of sorted paths.

Sorted paths visit a trie's nodes in depth-first order. Each path opens the nodes it does not share
with the previous path and closes those it does not share with the next, which encodes the shard's
part of the trie as balanced parentheses. A subtree is the range between matching parentheses, so
any subtree total is the difference of two prefix sums.

Nodes shared with adjacent shards form the shard's spines. Their counts are partial aggregates that
can be summed across shards: a node counts as a child and as the first occurrence of its text only
in the shard where it opens, and as a leaf only in the shard where it closes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vouchlens.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
)
from vouchlens.llm.parentheses import BalancedParentheses

NODE_TYPE = "struct<high: long, low: long>"
COUNT_COLUMNS = ("n_convs", "n_ends", "n_children", "n_leaves", "saved_tokens")
SHARD_SCHEMA = (
    f"node {NODE_TYPE}, parent {NODE_TYPE}, depth long, tokens long, conv_id long, parent_conv_id long, "
    f"{', '.join(f'{name} long' for name in COUNT_COLUMNS)}, on_spine boolean, parent_on_spine boolean"
)

_NO_ID = np.iinfo(np.int64).max


def split_into_shards(
    batches: Iterator[pa.RecordBatch], turns_per_shard: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of paths with consecutive ``position`` and about ``turns_per_shard`` turns."""
    for paths in filter(len, batches):
        turn_offsets = lengths_to_offsets(
            pc.list_value_length(paths["path"]).to_numpy()
        )[:-1]
        run_ids = paths["position"].to_numpy() - np.arange(len(paths))
        for start, length in zip(*find_runs(run_ids, turn_offsets // turns_per_shard)):
            yield paths.slice(start, length)


def nodes_of(paths: pa.RecordBatch) -> pa.RecordBatch:
    """Return a shard's trie nodes as rows of :data:`SHARD_SCHEMA`."""

    def get_column(name: str) -> np.ndarray:
        return paths[name].to_numpy(zero_copy_only=False)

    lengths = pc.list_value_length(paths["path"]).to_numpy().astype(np.int64)
    prefix_lengths = get_column("shared_before")[1:]
    n_opened = lengths - np.append(0, prefix_lengths)
    n_closed = lengths - np.append(prefix_lengths, 0)
    bits = np.repeat(
        np.tile([True, False], len(paths)),
        np.column_stack([n_opened, n_closed]).ravel(),
    )
    tree = BalancedParentheses(bits)
    opens = np.flatnonzero(bits)
    closes = tree.find_close(opens)
    level = tree.excess(opens) - 1
    node = np.arange(len(opens))
    subtree_end = tree.rank(closes)

    def sum_over_subtrees(values: np.ndarray) -> np.ndarray:
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[subtree_end] - prefix_sums[node]

    parent = node.copy()
    non_roots = np.flatnonzero(level)
    node_by_close = np.empty(len(bits), np.int64)
    node_by_close[closes] = node
    parent[non_roots] = node_by_close[tree.find_close(opens[non_roots], levels_up=1)]

    # The paths through a node range from the one that opens it to the last ending in its subtree.
    last_nodes = np.cumsum(n_opened) - 1
    n_convs = sum_over_subtrees(np.bincount(last_nodes, minlength=len(node)))
    path_start = parent_indices(n_opened)
    path_stop = path_start + n_convs
    ids = np.append(paths["conv_id"].fill_null(_NO_ID), _NO_ID)
    min_ids = np.minimum.reduceat(
        ids, np.column_stack([path_start, path_stop]).ravel()
    )[::2]

    def sum_over_paths(values: np.ndarray) -> np.ndarray:
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[path_stop] - prefix_sums[path_start]

    opens_in_shard = (path_start > 0) | (level >= get_column("shared_before")[0])
    closes_in_shard = (path_stop < len(paths)) | (
        level >= get_column("shared_after")[-1]
    )
    continues = get_column("continues")
    has_continuation = np.bincount(last_nodes[continues], minlength=len(node)) > 0
    is_false_leaf = (closes == opens + 1) & (has_continuation | ~closes_in_shard)
    n_leaves = (
        tree.leaf_rank(closes)
        - tree.leaf_rank(opens)
        - sum_over_subtrees(is_false_leaf)
    )

    turn_indices = concat_ranges(lengths_to_offsets(lengths)[1:] - n_opened, n_opened)
    node_ids = paths["path"].flatten().take(turn_indices)
    tokens = paths["tokens"].flatten().to_numpy()[turn_indices]
    saved_tokens = sum_over_subtrees((n_convs - opens_in_shard) * tokens)
    depth = get_column("top")[path_start] + level
    # A later section's root is an earlier section's last node; all but its children count there.
    is_section_boundary = (level == 0) & (depth > 0)
    on_spine = (
        ~opens_in_shard | ~closes_in_shard | has_continuation | is_section_boundary
    )
    has_id = (
        sum_over_paths(paths["conv_id"].is_valid().to_numpy(zero_copy_only=False)) > 0
    )
    conv_id = pa.array(min_ids, mask=~has_id)
    nullable_parent = pa.array(parent, mask=level == 0)
    return pa.record_batch(
        {
            "node": node_ids,
            "parent": node_ids.take(nullable_parent),
            "depth": depth,
            "tokens": tokens,
            "conv_id": conv_id,
            "parent_conv_id": conv_id.take(nullable_parent),
            "n_convs": n_convs * ~is_section_boundary,
            "n_ends": np.bincount(last_nodes[~continues], minlength=len(node)),
            "n_children": np.bincount(
                parent[opens_in_shard & (level > 0)], minlength=len(node)
            ),
            "n_leaves": (n_leaves + sum_over_paths(get_column("leaves_below")))
            * ~is_section_boundary,
            "saved_tokens": (saved_tokens + sum_over_paths(get_column("saved_below")))
            * ~is_section_boundary,
            "on_spine": on_spine,
            "parent_on_spine": on_spine[parent],
        }
    )
