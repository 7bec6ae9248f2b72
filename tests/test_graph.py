"""Test graph algorithms against brute force on a skewed random graph and on very deep graphs."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tests.support import counting_shuffle, make_df, collect_sorted_rows
from vouchlens.operators.graph.communities import bounded_communities
from vouchlens.operators.graph.components import connected_components, strong_components
from vouchlens.operators.graph.distance import find_nearest_origin
from vouchlens.operators.graph.forest import trace_to_roots
from vouchlens.operators.graph.pagerank import pagerank
from vouchlens.plans.network import referral_communities

_RNG = random.Random(5)
RANDOM_EDGES = sorted(
    {tuple(_RNG.sample(range(300), 2)) for _ in range(330)}
    | {(0, leaf) for leaf in range(1000, 1200)}
    | {(500, 501), (501, 500), (501, 502), (502, 503), (503, 504), (504, 503)}
)


def edges(spark, pairs):
    return make_df(spark, pairs, src="bigint", dst="bigint")


def find_communities(spark, pairs, max_size):
    edges_df = edges(spark, pairs).selectExpr("*", "1 AS weight")
    return collect_groups(bounded_communities(edges_df, max_size))


def symmetrize_edges(pairs):
    return [*pairs, *((dst, src) for src, dst in pairs)]


def shortest_distances(start, pairs):
    adjacency = defaultdict(list)
    for src, dst in pairs:
        adjacency[src].append(dst)
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in adjacency[node]:
            if neighbour not in distances:
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
    return distances


def collect_groups(membership_df):
    groups = defaultdict(set)
    for node, leader in membership_df.select("node", "leader").collect():
        groups[leader].add(node)
    assert all(leader in group for leader, group in groups.items())
    return {frozenset(group) for group in groups.values()}


def test_connected_components(strained):
    pairs = RANDOM_EDGES + [(node, node + 1) for node in range(2000, 5000)]
    starts = {src for src, _ in RANDOM_EDGES} | {2000}
    expected = {
        frozenset(shortest_distances(start, symmetrize_edges(pairs)))
        for start in starts
    }
    assert (
        collect_groups(connected_components(edges(strained, [*pairs, (9999, 9999)])))
        == expected
    )


def test_strong_components(spark):
    reachable = {src: shortest_distances(src, RANDOM_EDGES) for src, _ in RANDOM_EDGES}
    components = {
        frozenset(target for target in targets if node in reachable.get(target, ()))
        for node, targets in reachable.items()
    }
    cycle = [(2000 + i, 2000 + (i + 1) % 400) for i in range(400)]
    expected = {group for group in components if len(group) > 1} | {
        frozenset(range(2000, 2400))
    }
    assert (
        collect_groups(strong_components(edges(spark, RANDOM_EDGES + cycle)))
        == expected
    )


def test_trace_to_roots_handles_deep_chains_and_cycles(spark):
    chain = [(0, None), *((node, node - 1) for node in range(1, 1025)), (2000, 1)]
    cyclic = [(-1, -2), (-2, -3), (-3, -1), (-4, -1)]
    result_df = trace_to_roots(
        make_df(spark, chain + cyclic, node="bigint", parent="bigint")
    )
    expected = [(node, parent, None, None, None) for node, parent in sorted(cyclic)]
    expected += [
        (node, parent, 0, node, 1024 - node + (node <= 1))
        for node, parent in chain[:-1]
    ]
    assert collect_sorted_rows(result_df) == [*expected, (2000, 1, 0, 2, 0)]


def test_trace_to_roots_handles_branches_of_varying_depth(strained):
    rng = random.Random(1)
    parents = {
        node: (
            node - rng.randint(1, min(node, 6))
            if node and rng.random() > 0.01
            else None
        )
        for node in range(600)
    }
    paths = {}
    for node, parent in parents.items():
        paths[node] = [*paths.get(parent, []), node]
    subtree_sizes = Counter(ancestor for path in paths.values() for ancestor in path)
    result_df = trace_to_roots(
        make_df(strained, parents.items(), node="bigint", parent="bigint")
    )
    assert collect_sorted_rows(result_df) == [
        (node, parents[node], path[0], len(path) - 1, subtree_sizes[node] - 1)
        for node, path in paths.items()
    ]


def assert_finds_nearest_origins(spark, pairs, origins):
    nearest = {}
    for origin in origins:
        for node, hops in shortest_distances(origin, symmetrize_edges(pairs)).items():
            nearest[node] = min(nearest.get(node, (hops, origin)), (hops, origin))
    result_df = find_nearest_origin(
        edges(spark, pairs), make_df(spark, zip(origins), node="bigint")
    )
    assert collect_sorted_rows(result_df) == sorted(
        (node, *entry) for node, entry in nearest.items()
    )


def test_nearest_origin_breaks_ties_and_excludes_unreachable_nodes(strained):
    chain = [(7, 3000), *((node, node + 1) for node in range(3000, 3018))]
    unreachable = [(node, node + 1) for node in range(10_000, 12_000, 2)]
    assert_finds_nearest_origins(
        strained, RANDOM_EDGES + chain + unreachable, [7, 8, 1003, 777_777]
    )


def test_nearest_origin_handles_very_long_chains(spark):
    chain = [(node, node + 1) for node in range(10_000, 14_000)]
    leaf_edges = [(node, -node) for node in range(10_000, 14_000, 2)]
    shortcuts = [
        (10_100, 10_700),
        (10_650, 13_000),
        (12_000, 12_002),
        (11_000, 7),
        (12_500, 8),
    ]
    assert_finds_nearest_origins(
        spark, RANDOM_EDGES + chain + leaf_edges + shortcuts, [10_000, 14_000]
    )


def test_pagerank_matches_reference_power_iteration(spark):
    nodes = {node for pair in RANDOM_EDGES for node in pair}
    out_degree = Counter(src for src, _ in RANDOM_EDGES)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(7):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_degree[node]
        )
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for src, dst in RANDOM_EDGES:
            contributions[dst] += scores[src] / out_degree[src]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * total
            for node, total in contributions.items()
        }
    assert dict(
        collect_sorted_rows(pagerank(edges(spark, RANDOM_EDGES), 7))
    ) == pytest.approx(scores, rel=1e-12)


def test_communities_recover_planted_cliques(spark):
    cliques = [range(start, start + 6) for start in range(0, 48, 6)]
    internal_edges = [pair for clique in cliques for pair in combinations(clique, 2)]
    bridges = [(clique[0], (clique[0] + 7) % 48) for clique in cliques]
    communities = find_communities(
        spark, [*internal_edges, *bridges, (90, 91)], max_size=10
    )
    assert communities == {*map(frozenset, cliques), frozenset({90, 91})}


def test_disconnected_pairs_do_not_affect_ring_communities(spark):
    groups = [range(start, start + 20) for start in range(0, 80, 20)]
    ring = [
        pair for group in groups for pair in combinations(group, 2) if sum(pair) % 3
    ]
    ring += [(group[0], (group[0] + 21) % 80) for group in groups]
    disconnected = [(node, node + 1) for node in range(1000, 41_000, 2)]
    communities = find_communities(spark, ring + disconnected, max_size=100)
    assert communities == {*map(frozenset, groups), *map(frozenset, disconnected)}


def test_communities_are_bounded_and_connected_except_for_hub_overflow(strained):
    communities = find_communities(strained, RANDOM_EDGES, max_size=12)
    assert sum(map(len, communities)) == len(
        {node for pair in RANDOM_EDGES for node in pair}
    )
    assert max(map(len, communities)) == 12
    for group in communities:
        internal_edges = [pair for pair in RANDOM_EDGES if group.issuperset(pair)]
        is_overflow = all(
            0 in pair for pair in RANDOM_EDGES if group.intersection(pair)
        )
        assert (
            is_overflow
            or shortest_distances(min(group), symmetrize_edges(internal_edges)).keys()
            == group
        )
    assert sum(max(group) >= 1000 for group in communities) == 17


def test_leaf_nodes_are_excluded_from_component_search_and_merges(strained):
    stars = [range(hub, hub + 100) for hub in range(0, 1000, 100)]
    pairs = [(star[0], leaf) for star in stars for leaf in star[1:]]
    pairs += [(0, star[0]) for star in stars[1:]]
    with counting_shuffle(strained) as shuffle_metrics:
        assert find_communities(strained, pairs, max_size=100) == set(
            map(frozenset, stars)
        )
    assert 0 < shuffle_metrics["rows"] < 20 * len(pairs)


def test_referral_communities_have_high_modularity(spark, sample):
    nodes = referral_communities(spark, sample).toPandas()
    assert not nodes.duplicated(["node_kind", "node_id"]).any()
    assert (
        nodes.groupby("community_id").node_id.transform("size") == nodes.community_size
    ).all()
    communities = nodes.drop_duplicates("community_id")
    degrees = 2 * communities.inner_links + communities.outer_links
    modularity = (
        2 * communities.inner_links / degrees.sum() - (degrees / degrees.sum()) ** 2
    ).sum()
    assert modularity > 0.85
    assert communities.community_size.max() == 100


def test_empty_input_returns_no_communities(spark, empty):
    assert referral_communities(spark, empty).count() == 0
