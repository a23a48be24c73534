"""Test the toxicity classifier on held-out texts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tablewright.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.llm.corpus import (
    DOCS_SCHEMA,
    INSULTS,
    EDGE_CASE_ROWS,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

LABELS_SCHEMA = "doc_id long, toxic int"


def make_toxic_text(seed, insult):
    return f"{prose(seed, 30)} {insult} {prose(-seed, 30)} {insult.upper()}!"


@pytest.fixture(scope="module")
def model(frame):
    rows = [
        (n, prose(n, 60) if n % 5 else make_toxic_text(n, INSULTS[n % 4]))
        for n in range(400)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(400)]
    labels += [
        (0, 0),
        (1, None),
        (None, 1),
        (9000, 0),
        (9008, 0),
        (9100, 0),
        (77_777, 1),
    ]
    return train_toxicity(
        with_conflicting_columns(frame(DOCS_SCHEMA, *rows, *EDGE_CASE_ROWS)),
        frame(LABELS_SCHEMA, *labels),
    )


def test_detects_unseen_misspellings_and_keeps_clean_texts(frame, model):
    spellings = [*INSULTS, "blockheads", "nincompooop", "dunderhed", "lamebraine"]
    toxic = [
        (n, make_toxic_text(n, word)) for n, word in enumerate(spellings, start=1000)
    ]
    clean = [*((n, prose(n, 60)) for n in range(2000, 2100)), *EDGE_CASE_ROWS]
    docs = with_conflicting_columns(frame(DOCS_SCHEMA, *toxic, *clean))
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns
    assert_rows_equal(filtered_df.select("doc_id", "text"), clean)


def test_detects_toxicity_at_end_of_long_text(frame, model):
    rows = [(1, f"{prose(1, 20_000)} {' '.join(INSULTS * 200)}"), (2, None), (3, "")]
    scores = dict(score_toxicity(frame(DOCS_SCHEMA, *rows), model).collect())
    assert scores[1] > 0.5 > scores[2] == scores[3] > 0


@pytest.mark.parametrize("labels", [[], [(9003, 0)]])
def test_scores_are_low_without_toxic_training_examples(frame, labels):
    docs = frame(DOCS_SCHEMA, *EDGE_CASE_ROWS)
    scores = score_toxicity(docs, train_toxicity(docs, frame(LABELS_SCHEMA, *labels)))
    assert scores.where(F.col("score").between(0, 0.4)).count() == len(EDGE_CASE_ROWS)


def test_empty_table_returns_no_scores(frame, model):
    assert score_toxicity(frame(DOCS_SCHEMA), model).collect() == []
