"""Test cascading orphans and shortest paths at arbitrary depth against reference traversals."""

from __future__ import annotations

import random

import pytest

from tablewright.operators.cascade import find_cascading_orphans, find_shortest_paths
from tests.support import assert_rows_equal


@pytest.mark.parametrize("length", [0, 1, 4, 130])
def test_finds_cascading_orphans_at_any_depth(frame, length):
    orphan_chain = {node: node - 1 for node in range(1, length + 1)}
    rooted_chain = {1000: None, **{node: node - 1 for node in range(1001, 1200)}}
    cycles = {2000: 2000, 2001: 2002, 2002: 2003, 2003: 2001, 2004: 2001}
    nodes_df = frame(
        "id int, parent int", *(orphan_chain | rooted_chain | cycles).items()
    )
    assert_rows_equal(
        find_cascading_orphans(nodes_df, "id", "parent"),
        [(node, node, 0) for node in orphan_chain],
    )


def test_shortest_paths_match_breadth_first_search(frame):
    rng = random.Random(5)
    edges = [("ring", node, (node + 1) % 21) for node in range(21)]
    edges += [("tangle", rng.randrange(25), rng.randrange(25)) for _ in range(45)]
    expected = []
    for graph, start in {edge[:2] for edge in edges}:
        seen, frontier, depth = {start}, {start}, 0
        while (
            frontier := {t for g, s, t in edges if g == graph and s in frontier} - seen
        ):
            seen, depth = seen | frontier, depth + 1
            expected += [(graph, start, node, depth) for node in frontier]
    edges_df = frame(
        "graph string, source int, target int", *edges, *edges[:3], ("ring", None, 1)
    )
    assert_rows_equal(find_shortest_paths(edges_df, ["graph"]), expected)


def test_empty_graph_returns_no_paths(frame):
    assert find_shortest_paths(frame("source int, target int")).isEmpty()
