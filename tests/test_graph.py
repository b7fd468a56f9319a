"""Tests for graph traversals on inputs with known results: long shuffled paths and large stars."""

from __future__ import annotations

import random

from eventweir.operators import graph
from eventweir.operators.graph import connected_components, find_roots, hop_distances
from tests.support import assert_same_rows, create_df, collect_rows


def shuffled_names(prefix: str, count: int) -> list[str]:
    return random.Random(count).sample([f"{prefix}{n}" for n in range(count)], count)


def test_connected_components_on_path_star_and_cycle(spark):
    path = shuffled_names("p", 200)
    star = shuffled_names("s", 300)
    cycle = shuffled_names("c", 9)
    edges = [
        *zip(path, path[1:]),
        *[(star[0], node) for node in star],
        *zip(cycle, cycle[1:] + cycle[:1]),
        ("x", "x"),
    ]
    expected = [
        (node, min(nodes))
        for nodes in (path, star, cycle)
        for node in nodes
        if node != min(nodes)
    ]
    assert_same_rows(
        collect_rows(
            connected_components(create_df(spark, "a string, b string", edges))
        ),
        expected,
    )


def test_hop_distances_on_path_ending_in_high_degree_hub(spark, monkeypatch):
    # Frontiers along the path are broadcast; the high-degree hub's frontier exceeds the threshold.
    monkeypatch.setattr(graph, "BROADCAST_ROWS", 100)
    path = shuffled_names("p", 11)
    hub_members = shuffled_names("c", 200)
    memberships = [(node, f"hub{n}") for n in range(10) for node in path[n : n + 2]]
    memberships += [(node, "crowd") for node in (path[-1], *hub_members)]
    memberships += [(node, path[0]) for node in ("c7", "c12", "beyond")] + [
        ("far", "island"),
        ("away", "island"),
    ]
    result_df = hop_distances(
        create_df(spark, "node string, hub string", memberships),
        create_df(spark, "node string", [(path[0],), ("alone",)]),
    )
    expected = [
        *zip(path, range(11), [None, *path]),
        *[(node, 11, path[-1]) for node in hub_members],
    ]
    assert_same_rows(
        collect_rows(result_df), [*expected, ("beyond", 12, "c12"), ("alone", 0, None)]
    )


def test_find_roots_on_long_chain_with_branches(spark):
    chain = shuffled_names("n", 300)
    parent_edges = [*zip(chain[1:], chain), ("leaf", chain[100]), ("child", "parent")]
    expected = [(node, chain[0], depth) for depth, node in enumerate(chain) if depth]
    result_df = find_roots(create_df(spark, "node string, parent string", parent_edges))
    assert_same_rows(
        collect_rows(result_df),
        [*expected, ("leaf", chain[0], 101), ("child", "parent", 1)],
    )
