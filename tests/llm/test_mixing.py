"""Tests for data mixture targets, sampling and shard assignment."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablewright.llm import arrays
from tablewright.llm.mixing import Mix, allocate_by_weight
from tablewright.llm.shard_tree import ShardTree
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, prose, with_conflicting_columns
from tests.support import assert_rows_equal, session_settings

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
WEIGHTS = {"hot": 1, "Z": 5, "é": 2, "": 2, None: 9}
SOURCES = ["hot", "hot", "hot", *WEIGHTS, "unweighted"]
ROWS = [(n, prose(n, n % 40), SOURCES[n % len(SOURCES)]) for n in range(600)]


@settings(max_examples=200)
@given(
    st.lists(st.tuples(st.integers(0, 50), st.integers(1, 5))),
    st.sampled_from([0.5, 1.5, 3]),
)
def test_redistributes_excess_from_capped_sources(sources, scale):
    sizes = [size for size, _ in sources]
    weights = [weight for _, weight in sources]
    expected = brute_force.compute_mixture_targets(
        dict(enumerate(sizes)), dict(enumerate(weights)), scale, 2
    )
    assert dict(
        enumerate(map(float, allocate_by_weight(sizes, weights, scale, 2)))
    ) == pytest.approx(expected)


def test_shards_are_balanced_random_samples():
    quotas = np.array([7000, 0, 2100, 1, 702])
    sources = arrays.lengths_to_segment_ids(quotas)
    blocks = arrays.concat_ranges(0, quotas)
    tree = ShardTree(quotas, shards=7, seed=0)
    shards = tree.shards_of(sources, blocks)
    assert set(np.bincount(shards)) == {1400, 1401}
    largest_source_counts = np.bincount(shards[sources == 0])
    assert 0 < np.abs(largest_source_counts - 1000).max() < 70
    assert np.array_equal(tree.shards_of(sources[::-13], blocks[::-13]), shards[::-13])


def test_sampled_size_per_source_is_within_half_a_document_of_target(spark, frame):
    options = {"scale": 1.2, "shards": 5, "block_words": 50}
    docs = with_conflicting_columns(frame(DOCUMENTS_SCHEMA, *ROWS))
    mix = Mix(docs, WEIGHTS, **options)
    ledger = mix.ledger().collect()
    source_sizes = Counter()
    sampled_sizes = Counter()
    for row in ledger:
        source_sizes[ROWS[row.doc_id][2]] += row.doc_id % 40
        sampled_sizes[ROWS[row.doc_id][2]] += row.taken
    targets = brute_force.compute_mixture_targets(
        source_sizes, WEIGHTS | {"unweighted": 0}, 1.2, 2
    )
    for row in ledger:
        source = ROWS[row.doc_id][2]
        assert (row.source_size, row.target) == (
            source_sizes[source],
            pytest.approx(targets[source]),
        )
        assert (
            row.taken in (0, row.size, 2 * row.size)
            and abs(sampled_sizes[source] - row.target) <= 20
        )

    sampled_df = mix.documents()
    shard_assignments = sampled_df.select("doc_id", F.spark_partition_id()).collect()
    assert sampled_df.columns == docs.columns
    assert_rows_equal(
        shard_assignments,
        [(row.doc_id, shard) for row in ledger for shard in row.shards],
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        rerun_df = Mix(docs.repartition(2), WEIGHTS, **options).documents()
        assert (
            rerun_df.select("doc_id", F.spark_partition_id()).collect()
            == shard_assignments
        )


def test_edge_case_rows_are_treated_as_separate_documents(frame):
    mix = Mix(
        frame(DOCUMENTS_SCHEMA, *((*row, None) for row in EDGE_CASE_ROWS)),
        {None: 1},
        scale=2,
    )
    sizes = [
        (doc_id, len(brute_force.split_on_whitespace(text)))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows_equal(
        mix.ledger().select("doc_id", "size", "taken"),
        [(n, s, 2 * s) for n, s in sizes],
    )
    assert mix.documents().count() == 2 * sum(size > 0 for _, size in sizes)


@pytest.mark.parametrize("rows", [[], [(1, None, "a")]])
def test_corpus_without_words_returns_empty_mix(frame, rows):
    mix = Mix(frame(DOCUMENTS_SCHEMA, *rows), {"a": 1})
    assert (len(mix.ledger().collect()), mix.documents().collect()) == (len(rows), [])
