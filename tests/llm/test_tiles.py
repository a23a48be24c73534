"""Test that skewed candidate groups are split across tasks without losing connectivity."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from tablewright.llm import tiles
from tablewright.scratch import ScratchDir
from tests.llm import brute_force

MEMBERS_SCHEMA = "group long, node long, weight long, place long"
WEIGHT = 10


def find_group_components(spark, frame, positions, largest_tile):
    """Return one group's connected components, linking nodes at most 1 position apart."""

    def compare_tile(tile):
        if len(tile) > largest_tile:
            raise ValueError(f"one task compares {len(tile)} members")
        tile_positions = tile["place"].to_numpy()
        return tiles.build_spanning_forest(
            tile["node"].to_numpy(),
            lambda row, candidates, labels: labels[
                candidates[
                    np.abs(tile_positions[candidates] - tile_positions[row]) <= 1
                ]
            ],
        )

    members = frame(
        MEMBERS_SCHEMA, *((7, node, WEIGHT, pos) for node, pos in enumerate(positions))
    )
    with ScratchDir(spark) as scratch:
        edges = tiles.find_edges_in_groups(
            members, compare_tile, WEIGHT * len(positions), scratch
        ).collect()
    assert all(root < node for node, root in edges)
    return brute_force.find_connected_components(range(len(positions)), edges)


@pytest.mark.parametrize("broadcast_groups", [0, 100])
def test_splits_skewed_group_and_preserves_components(
    spark, frame, monkeypatch, broadcast_groups
):
    monkeypatch.setattr(tiles, "_BROADCAST_GROUPS", broadcast_groups)
    cliques = [0] * 200 + [500] * 90
    chain = range(1, 60)
    isolated = range(1000, 1100, 2)
    other_positions = [*cliques, *chain, *isolated]
    positions = [-50, *random.Random(5).sample(other_positions, len(other_positions))]
    nodes = range(len(positions))
    edges = [
        (a, b)
        for a, b in combinations(nodes, 2)
        if abs(positions[a] - positions[b]) <= 1
    ]
    actual = find_group_components(
        spark, frame, positions, largest_tile=len(positions) // 3
    )
    assert actual == brute_force.find_connected_components(nodes, edges)


def test_fully_connected_group_skips_second_comparison_pass(spark, frame, monkeypatch):
    monkeypatch.delattr(tiles, "_compare_chunks")
    assert set(
        find_group_components(spark, frame, [0] * 400, largest_tile=100).values()
    ) == {0}
