"""Check benchmark contamination detection against a brute-force n-gram scan."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tablewright.llm.decontamination import drop_contaminated, find_contamination
from tests.llm import brute_force
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

ITEMS_SCHEMA = "item_id long, text string"
QUESTION = prose("question", 30).split()


@pytest.mark.parametrize(
    "window, options", [(10, {}), (4, {"shingle": 2, "block_bytes": 4000})]
)
def test_contamination_matches_brute_force(frame, window, options):
    rng = random.Random(6)

    def random_text(n_words):
        return " ".join(rng.choices(["a", "B", "é,"], k=n_words))

    items = [
        (10, " ".join(QUESTION)),
        (9, " ".join(QUESTION[5:20])),
        (9, "Two"),
        (None, "one two"),
    ]
    items += [(1, None), (2, "?!"), *((20 + n, random_text(n)) for n in (5, 7, 9, 12))]
    rows = [
        (n, f"{prose(n, n % 3)} {'-'.join(QUESTION[n : 2 * n]).upper()}")
        for n in range(22)
    ]
    rows += [
        *((100 + n, random_text(20 * n)) for n in range(20)),
        *EDGE_CASE_ROWS,
        rows[12],
    ]
    docs = with_conflicting_columns(frame(DOCS_SCHEMA, *rows))
    result = find_contamination(
        docs, with_conflicting_columns(frame(ITEMS_SCHEMA, *items)), window, **options
    )
    summary = result.select("doc_id", "n_words", "n_hit", F.array_join("item_ids", ","))
    assert_rows_equal(summary, brute_force.contamination(rows, items, window))


def test_merges_spans_and_drops_only_contaminated_documents(frame):
    leaked_text = " ".join([*QUESTION[:12], "gap", *QUESTION[20:]])
    docs = with_conflicting_columns(
        frame(
            DOCS_SCHEMA, (1, leaked_text), (1, "clean"), (None, leaked_text), (2, None)
        )
    )
    benchmark = frame(ITEMS_SCHEMA, (1, " ".join(QUESTION)))
    spans = find_contamination(docs, benchmark).where("doc_id IS NULL").first().spans
    assert spans == [(0, 12), (13, 23)]
    assert_rows_equal(
        drop_contaminated(docs, benchmark),
        with_conflicting_columns(frame(DOCS_SCHEMA, (1, "clean"), (2, None))),
    )


def test_handles_empty_corpus_or_benchmark(frame):
    assert (
        find_contamination(frame(DOCS_SCHEMA), frame(ITEMS_SCHEMA, (1, "a"))).count()
        == 0
    )
    result = find_contamination(frame(DOCS_SCHEMA, (1, "a b")), frame(ITEMS_SCHEMA))
    assert_rows_equal(result.select("n_words", "n_hit"), [(2, 0)])
