"""Check that the edit-similarity join misses no matches and prunes unnecessary work.

All lines and their typos are synthetic.
"""

from __future__ import annotations

import random
import string
from fractions import Fraction
from itertools import combinations
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark import SparkContext

from tablewright.llm import edit_distance, edit_join, edit_pieces
from tablewright.scratch import ScratchDir
from tests.llm import brute_force
from tests.support import assert_rows_equal, written_plans

TENTH = Fraction(1, 10)


def random_string(rng, length, alphabet=string.ascii_lowercase):
    return "".join(rng.choices(alphabet, k=length))


def apply_evenly_spaced_edits(line, rng, n_edits):
    """Spread edits over as many segments as possible, using one edit type per half of the line."""
    edit_types = rng.choices([("é", 0), ("語", 1), ("", 1)], k=2)
    for i, pos in reversed(
        [(n, (2 * n + 1) * len(line) // (2 * n_edits)) for n in range(n_edits)]
    ):
        inserted, n_deleted = edit_types[2 * i // n_edits]
        line = line[:pos] + inserted + line[pos + n_deleted :]
    return line


def find_tile_groups(lines, slack=TENTH, n_replicated=0):
    """Return the connected components found within one tile.

    Lines must be sorted by ascending length. The first `n_replicated` are flagged as `visiting`,
    i.e. replicated from another tile.
    """
    nodes = np.arange(len(lines))
    lengths = list(map(len, lines))
    table = pa.table(
        {
            "visiting": nodes < n_replicated,
            "node": nodes,
            "length": lengths,
            "line": lines,
        }
    )
    edge_batches = edit_join._link_tile(
        table.take(np.roll(nodes, -n_replicated)).to_batches(17), slack
    )
    edges = [
        edge
        for batch in edge_batches
        for edge in zip(*(endpoints.tolist() for endpoints in batch))
    ]
    return brute_force.find_connected_components(nodes.tolist(), edges)


def test_equal_length_lines_need_few_shuffle_passes(spark, frame):
    rng = random.Random(1)
    lines = [random_string(rng, 100) for _ in range(598)]
    lines += [f"{lines[0][:90]}0000000000", f"{lines[1][:89]}00000000000"]
    rows = [(164 * i, 100, line) for i, line in enumerate(lines)]
    with ScratchDir(spark) as scratch:
        lines_df = scratch.materialize(
            frame("node long, length int, line string", *rows)
        )
        with mock.patch.object(
            SparkContext, "defaultParallelism", 1
        ), written_plans() as plans:
            edges = edit_join.link_similar_lines(lines_df, TENTH, 4100, scratch)
        assert_rows_equal(edges, [(164 * 598, 0)])
    assert len(plans) <= 4


@pytest.mark.parametrize("crowded", [False, True])
@pytest.mark.parametrize("slack", ["0", "1/50", "1/10", "1/4", "1/2", "1"])
def test_tile_components_match_brute_force(monkeypatch, slack, crowded):
    if crowded:
        monkeypatch.setattr(edit_join, "_CROWD", 2)
        monkeypatch.setattr(edit_join, "_CROWD_PER_CHARACTER", 0)
    rng, slack, lines = random.Random(2), Fraction(slack), set()
    for length in [1, 2, 9, 10, 20, 35, 60, 100, 170, 400] * 2:
        line = random_string(
            rng, length, rng.choice(["ab", "abcdé語 ", string.ascii_lowercase])
        )
        edit_counts = (int(length * slack) + extra for extra in (0, 0, 0, 1, 2))
        lines |= {
            line,
            *(apply_evenly_spaced_edits(line, rng, n_edits) for n_edits in edit_counts),
        }
    lines = sorted(sorted(lines - {""}), key=len)
    edges = [
        (i, j)
        for (i, short), (j, long) in combinations(enumerate(lines), 2)
        if len(long) - len(short) <= slack * len(long)
        and edit_distance.edit_distance(short, long) <= slack * len(long)
    ]
    for n_replicated in (0, len(lines) // 2, len(lines) - 4):
        tile_edges = [edge for edge in edges if edge[1] >= n_replicated]
        expected = brute_force.find_connected_components(
            list(range(len(lines))), tile_edges
        )
        assert find_tile_groups(lines, slack, n_replicated) == expected


def test_dense_clusters_and_repetitive_lines_avoid_all_pairs_verification():
    rng = random.Random(3)
    line = random_string(rng, 300)
    positions = [rng.randrange(295) for _ in range(600)]
    near_duplicates = {
        line[:pos] + random_string(rng, 5) + line[pos + 5 :] for pos in positions
    }
    repetitive_lines = [
        "the " * 100 + f"{random_string(rng, 4)} " * 400 for _ in range(60)
    ]
    lines = sorted(sorted(near_duplicates) + repetitive_lines, key=len)
    verify = edit_distance.pairs_within_edits
    with mock.patch.object(edit_join, "pairs_within_edits", wraps=verify) as verify_spy:
        assert len(set(find_tile_groups(lines).values())) == 1 + len(repetitive_lines)
    assert sum(len(call.args[0]) for call in verify_spy.call_args_list) < 2 * len(lines)


def test_batch_verification_respects_per_pair_edit_limits():
    rng, pairs = random.Random(4), []
    for length in [1, 5, 7, 8, 30, 64, 130, 260] * 6:
        line = random_string(rng, length, "ab\0é😀")
        edited = apply_evenly_spaced_edits(line, rng, rng.randrange(length // 3 + 2))
        pairs.append(sorted([line, edited[1:] + "b"], key=len))
    distances = np.array([brute_force.levenshtein(*pair) for pair in pairs])
    shorter, longer = map(pa.array, zip(*pairs))
    length_diffs = [len(long) - len(short) for short, long in pairs]
    for limits in (distances, distances + 9, np.maximum(distances - 1, length_diffs)):
        within_limit = edit_distance.pairs_within_edits(longer, shorter, limits)
        assert within_limit.tolist() == (distances <= limits).tolist()


def test_verification_stops_early_when_edit_limit_is_exceeded():
    rng = random.Random(6)
    line = random_string(rng, 1000)
    candidates = [line, f"{'0' * 100}{line[100:]}", f"{line[:899]}{'0' * 101}"]
    candidates += [random_string(rng, 1000) for _ in range(37)]
    with mock.patch.object(
        edit_distance, "_matches", wraps=edit_distance._matches
    ) as matches_spy:
        arrays = pa.array([line] * 40), pa.array(candidates)
        within_limit = edit_distance.pairs_within_edits(*arrays, np.full(40, 100))
    assert within_limit.tolist() == [True, True] + [False] * 38
    assert sum(call.args[1].size for call in matches_spy.call_args_list) < 40 * 1000 / 3


def test_long_pairs_with_common_prefix_and_suffix_respect_edit_limits():
    rng, pairs = random.Random(7), []
    for length in [0, 300, 900, 2000] * 4:
        prefix, middle, suffix = (
            random_string(rng, n, "abé語") for n in (rng.randrange(900), length, 70)
        )
        variants = middle, apply_evenly_spaced_edits(middle, rng, length // 2)
        pairs.append(
            sorted((prefix + variant + suffix for variant in variants), key=len)
        )
    distances = np.array([edit_distance.edit_distance(*pair) for pair in pairs])
    shorter, longer = map(pa.array, zip(*pairs))
    length_diffs = [len(long) - len(short) for short, long in pairs]
    for limits in (distances, np.maximum(distances - 1, length_diffs)):
        within_limit = edit_distance.pairs_within_edits(longer, shorter, limits)
        assert within_limit.tolist() == (distances <= limits).tolist()


def test_long_lines_skip_index_lookups_for_short_line_segments():
    rng = random.Random(8)
    find = edit_pieces.Postings.find
    lines = [random_string(rng, length) for length in [10, 12, 14, *[200] * 5000]]
    lines += [f"{lines[0]}0", f"{lines[-1]}{'0' * 22}"]
    with mock.patch.object(
        edit_pieces.Postings, "find", autospec=True, side_effect=find
    ) as find_spy:
        assert (
            len(set(find_tile_groups(sorted(lines, key=len)).values()))
            == len(lines) - 2
        )
    assert sum(len(call.args[1]) for call in find_spy.call_args_list) < 1.5 * sum(
        map(len, lines)
    )


@pytest.mark.parametrize("n_copies", [2, 400])
def test_duplicate_lines_produce_same_edges_as_distinct_lines(spark, frame, n_copies):
    rng = random.Random(9)
    lines = [random_string(rng, 40 + i) for i in range(100)]
    lines += [f"{lines[0]}0000", f"{lines[1]}00000"]
    rows = [(node, len(line), line) for node, line in enumerate(lines)]
    counts = [(length, 1 if node % 100 else n_copies) for node, length, _ in rows]
    lines_df = frame(
        "node long, length int, line string", *rows, *rows[::100] * (n_copies - 1)
    )
    with ScratchDir(spark) as scratch:
        counts_df = frame("length int, n_copies long", *counts)
        assert_rows_equal(
            edit_join.link_similar_lines(lines_df, TENTH, 4100, scratch, counts_df),
            [(100, 0)],
        )


def test_very_long_lines_match_only_within_edit_limit():
    line = random_string(random.Random(5), 21_000)
    at_limit = "".join("0" if pos % 10 == 9 else char for pos, char in enumerate(line))
    over_limit = "".join(
        "1" if pos % 10 == 4 or not pos else char for pos, char in enumerate(line)
    )
    assert find_tile_groups([line, at_limit, over_limit]) == {0: 0, 1: 0, 2: 2}
