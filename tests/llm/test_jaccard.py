"""Test the Jaccard similarity join against brute force, and the graph operations it relies on."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablewright.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    find_local_components,
)
from tablewright.llm.hot_keys import salted_join
from tablewright.llm.jaccard import (
    drop_near_duplicates,
    jaccard_components,
    jaccard_links,
)
from tablewright.scratch import ScratchDir
from tests.llm import brute_force
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    replace_random_words,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, session_settings

MANY_TASKS_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def make_near_duplicate_corpus():
    """Build a test corpus for near-duplicate detection.

    Includes a dense cluster of near duplicates and near misses, a chain of overlapping documents,
    exact duplicates, and shingle sets right at the similarity threshold.
    """
    cluster = [
        replace_random_words(prose("crowd", 150), seed, seed % 5) for seed in range(70)
    ]
    chain_words = prose("chain", 400).split()
    chain = [" ".join(chain_words[start : start + 100]) for start in range(0, 120, 4)]
    borderline = [
        " ".join(prose("edge", 22).split()[:length]) for length in (22, 20, 18)
    ]
    boilerplate = [f"{prose(seed, 40)} {prose('footer', 40)}" for seed in range(15)]
    templated = [f"{prose('form', 90)} serial{i}" for i in range(6)]
    texts = [
        *cluster,
        *chain,
        *borderline,
        *boilerplate,
        *templated,
        "ONE",
        "one two",
        "É",
        "é",
        "",
    ]
    random.Random(1).shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS, (None, cluster[0])]


@pytest.mark.parametrize(
    "width, threshold, options",
    [(3, 0.9, {"chunk_shingles": 3000}), (5, 0.8, {}), (1, 0.4, {"orders": 1})],
)
def test_components_match_brute_force(frame, width, threshold, options):
    rows = make_near_duplicate_corpus()
    result = jaccard_components(
        with_conflicting_columns(frame(DOCS_SCHEMA, *rows)), width, threshold, **options
    )
    assert_rows_equal(result, brute_force.jaccard_components(rows, width, threshold))


@pytest.mark.parametrize("options", [{}, {"chunk_shingles": 3000}])
def test_edges_and_degrees_match_brute_force(frame, options):
    rows = make_near_duplicate_corpus()
    rows += [
        (8000, replace_random_words(prose("crowd", 150), seed, 1))
        for seed in ("one", "other")
    ]
    shingle_sets = []
    for _, text in rows:
        words = brute_force.split_on_whitespace(brute_force.lowercase_ascii(text))
        shingle_sets.append(
            set(brute_force.sliding_windows(words, min(3, len(words))))
            if words
            else set()
        )
    edges = [
        (i, j, similarity)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if None not in (rows[i][0], rows[j][0])
        and (overlap := len(left & right))
        and (similarity := overlap / (len(left) + len(right) - overlap)) >= 0.9
    ]
    degrees = Counter(node for edge in edges for node in edge[:2])
    documents, pairs = jaccard_links(
        with_conflicting_columns(frame(DOCS_SCHEMA, *rows)), 3, 0.9, **options
    )
    expected = [
        (doc_id, len(shingle_sets[i]), degrees[i]) for i, (doc_id, _) in enumerate(rows)
    ]
    assert_rows_equal(documents.select("doc_id", "n_shingles", "n_links"), expected)

    actual_pairs = pairs.collect()
    valid_pairs = {(*sorted((rows[i][0], rows[j][0])), score) for i, j, score in edges}
    assert {
        (pair.doc_id, pair.other_id, pair.similarity) for pair in actual_pairs
    } <= valid_pairs
    assert (
        len({frozenset((p.class_id, p.other_class_id)) for p in actual_pairs})
        == len(actual_pairs)
        > 100
    )


def test_jaccard_links_handles_empty_input(frame):
    assert [df.count() for df in jaccard_links(frame(DOCS_SCHEMA))] == [0, 0]


def test_jaccard_components_handles_empty_input(frame):
    assert jaccard_components(frame(DOCS_SCHEMA)).count() == 0


def test_deduplication_keeps_one_document_per_component(frame):
    text, other_text = prose(1, 200), prose(2, 200)
    rows = [
        (5, text),
        (3, replace_random_words(text, 0, 1)),
        (7, other_text),
        (7, other_text),
        (8, None),
        (9, None),
    ]
    docs = with_conflicting_columns(frame(DOCS_SCHEMA, *rows, (None, "a"), (None, "b")))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows_equal(deduplicated.select("doc_id"), zip([3, 7, 8, 9, None, None]))


@settings(max_examples=100)
@given(st.lists(st.tuples(st.integers(-9, 9), st.integers(-9, 9)), min_size=1))
def test_local_components_match_brute_force(edges):
    roots = brute_force.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = dict(zip(*find_local_components(*np.array(edges).T)))
    assert actual == {node: root for node, root in roots.items() if node != root}


def test_connects_path_and_star_graphs_across_partitions(spark, frame):
    nodes = random.Random(2).sample(range(200), 200)
    edges = [*zip(nodes, nodes[1:]), *((999, leaf) for leaf in range(500, 600))]
    with session_settings(spark, MANY_TASKS_SETTINGS), ScratchDir(spark) as scratch:
        roots = connected_components(
            frame(EDGE_SCHEMA, *(sorted(edge)[::-1] for edge in edges)), scratch
        )
        expected = [
            (node, 0 if node < 200 else 500) for node in [*nodes, *range(500, 600), 999]
        ]
        assert_rows_equal(
            roots, [(node, root) for node, root in expected if node != root]
        )


def test_salted_join_spreads_skewed_key_across_partitions(spark):
    skewed_df = spark.range(30_000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")
    key_counts = skewed_df.groupBy("key").agg(F.count("*").alias("n_rows"))
    with session_settings(spark, MANY_TASKS_SETTINGS):
        partition_counts = (
            salted_join(skewed_df, key_counts, "key")
            .groupBy(F.spark_partition_id())
            .count()
        )
        sizes = [size for _, size in partition_counts.collect()]
    assert sum(sizes) == 30_000 and max(sizes) < 6000
