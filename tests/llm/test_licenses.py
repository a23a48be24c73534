"""Test license detection against a brute-force phrase search."""

from __future__ import annotations

import random

from tablewright.llm.license_templates import TEMPLATES, Template
from tablewright.llm.licenses import scan_licenses
from tests.llm import brute_force
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_physical_plan

BASE_COLUMNS = "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"


def test_finds_all_base_phrase_occurrences(frame):
    fragments = [
        "GNU General",
        "public",
        "License",
        "license,",
        "MIT",
        "mİt",
        "Apache",
        "CC-",
        "by",
        "é",
    ]
    rng = random.Random(5)
    rows = [
        (n, " ".join(rng.choices(fragments, k=n))) for n in range(150)
    ] + EDGE_CASE_ROWS
    rows += [
        (500, f"{prose(1, 20_000)} gnu_general\npublic LICENSE"),
        (501, "cc by " * 3000),
    ]
    result = scan_licenses(with_conflicting_columns(frame(DOCS_SCHEMA, *rows)))
    assert_rows_equal(
        result.select(*BASE_COLUMNS),
        [(n, *brute_force.base_licenses(t)) for n, t in rows],
    )
    assert "Python" not in get_physical_plan(
        result
    ) and "Exchange" not in get_physical_plan(result)


def test_notice_matching_requires_key_phrases_but_tolerates_rewording(frame):
    notices = [(template.label, template.wording) for template in TEMPLATES]
    mit = notices[-4][1]
    reworded = mit.replace("any person", "anyone at all")
    texts = [
        *(text for _, text in notices),
        reworded,
        mit.replace("free of", "against a"),
        None,
    ]
    rows = [
        (n, text and f"{prose(n, n)} {text} {prose(n, 9)}")
        for n, text in enumerate(texts)
    ]
    *exact_rows, reworded_row, missing_phrase_row, null_row = (
        scan_licenses(frame(DOCS_SCHEMA, *rows)).orderBy("doc_id").collect()
    )
    for (label, _), row in zip(notices, exact_rows, strict=True):
        assert (label, row.doc_id, 1.0) in [
            (m.label, m.start, m.score) for m in row.matches
        ]
    assert reworded_row.labels == "mit" and 0.6 < reworded_row.score < 1
    assert (
        (missing_phrase_row.labels, missing_phrase_row.score)
        == (null_row.labels, null_row.score)
        == ("", 0)
    )


def test_handles_single_word_template_and_empty_table(frame):
    templates = [Template("short", "Copyleft")]
    assert (
        scan_licenses(frame(DOCS_SCHEMA, (1, "copyleft")), templates).first().labels
        == "short"
    )
    assert scan_licenses(frame(DOCS_SCHEMA), templates).collect() == []
