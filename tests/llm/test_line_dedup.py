"""Test fuzzy line deduplication against a brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm import arrays, simhash
from tablewright.llm.edit_distance import edit_distance, within_edits
from tablewright.llm.line_dedup import deduplicate_lines
from tests.llm import brute_force
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    replace_random_words,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, written_plans


def normalised(line):
    return " ".join(
        brute_force.extract_normalised_words(re.sub("[0-9]", "0", line.lower()))
    )


def deduplicate_rows(rows):
    lines_by_row = {row: [] if row[1] is None else row[1].split("\n") for row in rows}
    lines = sorted(
        {normalised(line) for doc_lines in lines_by_row.values() for line in doc_lines}
        - {""}
    )
    edges = [
        (left, right)
        for left, right in combinations(lines, 2)
        if 10 * abs(len(left) - len(right)) <= max(len(left), len(right))
        and 10 * edit_distance(left, right) <= max(len(left), len(right))
    ]
    assert len(edges) > 50
    components = brute_force.find_connected_components(lines, edges)
    seen = set()
    results = {}
    for row in sorted(lines_by_row, key=lambda row: (row[0] is not None, row[0] or 0)):
        retained_lines = []
        for line in lines_by_row[row]:
            if (
                component := components.get(normalised(line))
            ) is None or component not in seen:
                retained_lines.append(line)
            seen.add(component)
        text = None if row[1] is None else "\n".join(retained_lines)
        results[row] = (
            row[0],
            text,
            len(lines_by_row[row]),
            len(lines_by_row[row]) - len(retained_lines),
        )
    return [results[row] for row in rows]


@pytest.mark.parametrize(
    "chunks", [{}, {"chunk_fingerprints": 8, "chunk_characters": 4000}]
)
def test_keeps_first_line_of_each_duplicate_group(frame, chunks):
    halves = prose("first half", 150), prose("second half", 150)
    lines = [
        replace_random_words(prose(seed % 2, 80), seed, seed % 4) for seed in range(80)
    ]
    lines += [
        " ".join(halves),
        " ".join(reversed(halves)),
        *(prose(n, 9) for n in range(2, 30)),
    ]
    lines += [
        "Page 12 of 30",
        "page 13, of 30.",
        "",
        "",
        "---",
        "---",
        *["Subscribe!"] * 20,
    ]
    random.Random(3).shuffle(lines)
    rows = [
        (doc_id, "\n".join(lines[doc_id::25])) for doc_id in range(25)
    ] + EDGE_CASE_ROWS
    assert_rows_equal(
        deduplicate_lines(
            with_conflicting_columns(frame(DOCS_SCHEMA, *rows)), **chunks
        ),
        deduplicate_rows(rows),
    )


def mistyped(line, rng, n_edits):
    """Return ``line`` with ``n_edits`` random character insertions, substitutions or deletions."""
    for _ in range(n_edits):
        pos = rng.randrange(len(line))
        inserted, n_deleted = rng.choice([("é", 0), ("q", 1), ("", 1)])
        line = line[:pos] + inserted + line[pos + n_deleted :]
    return line


@pytest.mark.parametrize("chunks", [{}, {"chunk_index": 300}])
def test_dedup_depends_only_on_edit_similarity_at_any_line_length(frame, chunks):
    rng, lines = random.Random(5), []
    for seed, length in enumerate([9, 10, 19, 20, 31, 40, 80, 86, 198, 300] * 8):
        line = prose(seed, 99)[:length]
        evenly_edited = "".join(
            "語" if pos % 10 == 9 else char for pos, char in enumerate(line)
        )
        typo_variants = [
            mistyped(line, rng, n_edits)
            for n_edits in (1, length // 10, length // 10 + 1)
        ]
        lines += [
            line,
            evenly_edited,
            replace_random_words(line, seed, 1),
            line[length // 10 :],
            *typo_variants,
        ]
    rows = list(enumerate(lines))
    assert_rows_equal(
        deduplicate_lines(frame(DOCS_SCHEMA, *rows), **chunks), deduplicate_rows(rows)
    )


def test_simhash_detects_near_duplicate_long_lines(frame):
    line, other = prose(1, 400), prose(2, 400)
    docs = frame(DOCS_SCHEMA, (1, line), (2, f"{line}s\n{other}"))
    result = deduplicate_lines(
        docs, max_bits=5, chunk_fingerprints=1, chunk_characters=4000
    )
    assert_rows_equal(result, [(1, line, 1, 0), (2, other, 2, 1)])


def test_finds_duplicate_lines_in_single_text_scan(frame):
    line, other = prose(1, 40), prose(2, 40)
    docs = frame(
        DOCS_SCHEMA,
        (1, f"{line}\n{line.upper()}"),
        (2, f"{line}s\n{other}"),
        (3, other),
    )
    with written_plans() as plans:
        result = deduplicate_lines(docs)
    assert_rows_equal(result, [(1, line, 2, 1), (2, other, 2, 1), (3, "", 1, 1)])
    assert sum("text#" in plan.text for plan in plans) == 1


@pytest.mark.parametrize(
    "letters, lowered",
    [("ÉЖΣ語😀", "éжσ語😀"), ("İ\u212a", "ik"), ("Ⱥ ẞ", "ⱥ ß"), ("Ж" * 99, "ж" * 99)],
    ids=["same_size", "into_ascii", "sizes_cancel", "majority"],
)
def test_lowercases_non_ascii_letters_regardless_of_byte_length(letters, lowered):
    lines = pa.array(["X" * 99, f"A{letters}Z", "", letters])
    assert simhash.normalise(lines).to_pylist() == [
        "x" * 99,
        f"a{lowered}z",
        "",
        lowered,
    ]


def test_empty_table_returns_no_rows(frame):
    assert deduplicate_lines(frame(DOCS_SCHEMA)).count() == 0


@settings(max_examples=200)
@given(
    st.text("abé", max_size=150),
    st.text("abé", max_size=8),
    st.integers(0, 150),
    st.data(),
)
def test_edit_distance_matches_reference_levenshtein(left, inserted, pos, data):
    right = data.draw(
        st.sampled_from([inserted, f"{inserted}{left[:pos]}b{left[pos + 3 :]}a"])
    )
    distance = brute_force.levenshtein(left, right)
    assert edit_distance(left, right) == distance
    assert within_edits(left, right, distance) and not within_edits(
        left, right, distance - 1
    )


@settings(max_examples=50)
@given(st.lists(st.text("aB7É .,\t", max_size=600), min_size=1, max_size=4))
def test_simhash_is_bitwise_majority_of_ngram_hashes(lines):
    lines, expected = simhash.normalise(pa.array(lines)), list(map(normalised, lines))
    assert lines.to_pylist() == expected
    for line, fingerprint in zip(expected, simhash.compute_simhashes(lines).tolist()):
        padded = f"\n\n\n{line}\n\n\n".encode()
        ngrams = {
            int.from_bytes(padded[pos : pos + 4], "little")
            for pos in range(len(padded) - 3)
        }
        hashes = arrays.mix64(np.array([*ngrams], np.uint64)).tolist()
        majority_bits = [
            2 * sum(h >> bit & 1 for h in hashes) > len(hashes) for bit in range(64)
        ]
        assert majority_bits == [bool(fingerprint >> bit & 1) for bit in range(64)]


@pytest.mark.parametrize("distance, wanted_bits", [(0, 0), (3, 16), (3, 30), (5, 18)])
def test_fingerprints_within_hamming_distance_share_a_block(distance, wanted_bits):
    masks = simhash.block_masks(simhash.ALL_BITS, distance, wanted_bits)
    rng = random.Random(4)
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), distance))
        assert any(mask & flipped_bits == 0 for mask in masks)
