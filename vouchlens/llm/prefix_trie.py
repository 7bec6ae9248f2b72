"""Build a prefix trie of conversation turns and measure the tokens that prefix caching would save.

A conversation is a path of nodes, each identified by a 128-bit hash of its turn prefix, so no text
is shuffled. Paths are sorted and range-partitioned with the id as a tiebreaker, which avoids skew
from a common first turn or a heavily duplicated conversation. Each shard of the sorted paths is
encoded as balanced parentheses (:mod:`vouchlens.llm.trie_shards`), and the few nodes that span
shards are merged afterwards. Very long conversations are split into sections of bounded length.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vouchlens.llm.corpus import settle, text_or_empty
from vouchlens.llm.trie_shards import (
    COUNT_COLUMNS,
    SHARD_SCHEMA,
    nodes_of,
    split_into_shards,
)
from vouchlens.operators.joins import lookup_join
from vouchlens.operators.ordered import (
    RunningChecksum,
    NextValue,
    PreviousValue,
    RunningSum,
    with_running_measures,
)
from vouchlens.workspace import pin_and_count

_SECTION_TURNS = 256
_SHARD_TURNS = 1 << 16
_HASH_HALVES = ("high", "low")


@dataclass(frozen=True)
class PrefixTrie:
    """A prefix trie represented as two DataFrames."""

    nodes: DataFrame
    """One row per ``node``. A node's members are the conversations that start with its prefix.

    Columns: ``parent``, ``depth`` in turns, ``tokens`` in the last turn, ``conv_id`` and
    ``parent_conv_id`` (minimum member id of the node and its parent), ``n_convs`` (members),
    ``n_ends`` (members ending here) and ``n_children``. Subtree totals include the node itself:
    ``n_leaves`` and ``saved_tokens``, the sum of ``tokens * (n_convs - 1)``.
    """
    ends: DataFrame
    """The terminal ``node`` of each ``conv_id``. Identical conversations share the same node."""


def build_prefix_trie(
    turns_df: DataFrame,
    conversations_df: DataFrame | None = None,
    tokens: Column | None = None,
) -> PrefixTrie:
    """Build a trie with an empty root from ``conv_id``, ``turn``, ``role`` and ``text`` columns.

    ``tokens`` is the cost of a turn and must depend only on its role and text. It defaults to the
    text length in code points. ``conversations_df`` optionally lists conversation ids; those with
    no turns end at the root.

    Rows are ordered by ``turn`` (nulls first), then by role and text hash. Duplicate rows count as
    separate turns. A null role or text is treated as empty, and texts are never truncated. Rows
    with a null id form one conversation, which is a node's minimum member only if it is the sole
    member. Other columns are ignored. With no conversations there are no nodes, not even a root.
    """
    paths_df = _build_path_sections(turns_df, tokens)
    shard_turns = _SHARD_TURNS
    if conversations_df is not None:
        paths_df = paths_df.unionByName(
            _empty_conversation_paths(conversations_df, paths_df)
        )

    def encode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(nodes_of, split_into_shards(batches, shard_turns))

    nodes_df = settle(
        _with_trie_order(paths_df).mapInArrow(encode_shards, SHARD_SCHEMA)
    )
    ends_df = paths_df.filter("NOT continues").select(
        "conv_id", F.element_at("path", -1).alias("node")
    )
    return PrefixTrie(_merge_cross_shard_nodes(nodes_df), ends_df)


def _build_path_sections(turns_df: DataFrame, tokens: Column | None) -> DataFrame:
    """Build each conversation's node ``path`` and ``tokens``, split into bounded-length sections.

    Each section starts with its parent node at depth ``top``: either the root or the last node of
    the previous section. ``continues`` is true for every section except the last.
    """
    role = F.coalesce(F.col("role").cast("string"), F.lit(""))
    token_count = (
        F.length(text_or_empty()) if tokens is None else F.coalesce(tokens, F.lit(0))
    )
    turn_hashes = (
        F.xxhash64(F.lit(half), role, text_or_empty()).alias(f"own_{half}")
        for half in _HASH_HALVES
    )
    hashed_df = turns_df.select(
        F.col("conv_id").cast("long"),
        "turn",
        role.alias("role"),
        token_count.cast("long").alias("tokens"),
        *turn_hashes,
    )
    positional_hashes = {
        half: F.xxhash64(f"own_{half}", "depth") for half in _HASH_HALVES
    }
    prefixes_df = with_running_measures(
        settle(hashed_df),
        ["conv_id"],
        ["turn", "role", "own_high", "own_low"],
        {"depth": RunningSum(F.lit(1)), "next_role": NextValue("role")},
        {
            half: RunningChecksum(turn_hash)
            for half, turn_hash in positional_hashes.items()
        },
    )
    parent = F.struct(
        *(
            F.col(half).bitwiseXOR(turn_hash).alias(half)
            for half, turn_hash in positional_hashes.items()
        )
    )
    step = F.struct(
        "depth", F.struct(*_HASH_HALVES).alias("node"), parent.alias("parent"), "tokens"
    )
    return settle(
        prefixes_df.groupBy("conv_id", F.expr(f"(depth - 1) DIV {_SECTION_TURNS}"))
        .agg(
            F.sort_array(F.collect_list(step)).alias("steps"),
            F.expr("every(next_role IS NOT NULL) AS continues"),
        )
        .selectExpr(
            "conv_id",
            "steps[0].depth - 1 AS top",
            "array_prepend(steps.node, steps[0].parent) AS path",
            "array_prepend(steps.tokens, 0L) AS tokens",
            "continues",
        )
    )


def _empty_conversation_paths(
    conversations_df: DataFrame, paths_df: DataFrame
) -> DataFrame:
    """Return a root-only path for each listed conversation that has no turns."""
    conv_ids_df = conversations_df.select(F.col("conv_id").cast("long")).distinct()
    return conv_ids_df.subtract(
        paths_df.filter("top = 0").select("conv_id")
    ).selectExpr(
        "conv_id",
        "0L AS top",
        "array(struct(0L AS high, 0L AS low)) AS path",
        "array(0L) AS tokens",
        "false AS continues",
    )


def _with_trie_order(paths_df: DataFrame) -> DataFrame:
    """Add each path's sort ``position`` and common prefix lengths with the previous and next paths.

    ``saved_below`` and ``leaves_below`` hold what a conversation's later sections contribute to the
    subtree of each node in this section: their shared tokens, and a leaf if the last one closes it.
    """

    def common_prefix_length(neighbour_col: str) -> Column:
        matches = F.zip_with("path", neighbour_col, lambda left, right: left == right)
        return F.when(F.isnull(neighbour_col), 0).otherwise(
            F.size(F.filter(matches, lambda x: x))
        )

    window_measures = {
        "position": RunningSum(F.lit(1)),
        "before": PreviousValue("path"),
        "after": NextValue("path"),
    }
    ordered_df = with_running_measures(
        paths_df, [], ["path", "continues", "conv_id"], window_measures
    )
    prefix_lengths = {
        f"shared_{side}": common_prefix_length(side) for side in ("before", "after")
    }
    prefix_lengths_df = ordered_df.withColumns(prefix_lengths).drop("before", "after")
    materialized_df, num_splits = pin_and_count(
        prefix_lengths_df, where=F.col("continues")
    )
    is_split = F.expr("continues OR top > 0")
    unsplit_df = materialized_df.filter(~is_split).selectExpr(
        "*", "0L AS saved_below", "0L AS leaves_below"
    )
    if not num_splits:
        return unsplit_df

    section_counts = {
        "saved_below": F.expr(
            "aggregate(slice(tokens, 1, shared_before), 0L, (a, b) -> a + b)"
        ),
        "leaves_below": F.expr("bigint(NOT continues AND shared_after < size(path))"),
    }
    running_totals = {name: RunningSum(value) for name, value in section_counts.items()}
    totals_df = with_running_measures(
        materialized_df.filter(is_split), ["conv_id"], [F.desc("top")], running_totals
    )
    return unsplit_df.unionByName(
        totals_df.withColumns(
            {name: F.col(name) - section_counts[name] for name in section_counts}
        )
    )


def _merge_cross_shard_nodes(nodes_df: DataFrame) -> DataFrame:
    """Aggregate nodes that span shards and propagate their minimum ``conv_id`` to their children."""
    spine_df = settle(
        nodes_df.filter("on_spine")
        .groupBy("node", "depth")
        .agg(
            *(F.max(name).alias(name) for name in ("parent", "tokens")),
            *(F.min(name).alias(name) for name in ("conv_id", "parent_conv_id")),
            *(F.sum(name).alias(name) for name in COUNT_COLUMNS),
        )
    )
    shard_local_df = nodes_df.filter("NOT on_spine")
    children_df = spine_df.unionByName(
        shard_local_df.filter("parent_on_spine").select(*spine_df.columns)
    )
    parents_df = spine_df.selectExpr("node AS parent", "conv_id AS merged_id")
    updated_children_df = (
        lookup_join(children_df, parents_df, ["parent"], spread_by=["node"])
        .withColumn("parent_conv_id", F.least("parent_conv_id", "merged_id"))
        .drop("merged_id")
    )
    return (
        shard_local_df.filter("NOT parent_on_spine")
        .drop("on_spine", "parent_on_spine")
        .unionByName(updated_children_df)
    )
