"""Tests for quality metrics, filtering policies and rule ablations."""

from __future__ import annotations

import random

import pytest

from tablewright.llm import quality
from tests.llm import brute_force
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_physical_plan

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
LINES = [prose(number, 6) for number in range(10)]
# Deliberately low-quality texts, keyed by the strict policy rules they fail ("" fails none).
EXAMPLES = {
    "": "\n".join(LINES),
    "too_short": prose(1, 19),
    "repeated_passages": f"{prose(1, 20)} {prose(1, 20)}",
    "symbol_heavy": prose(1, 40).replace(" ", " | "),
    "shouting": prose(1, 40).upper(),
    "too_short,shouting": "STOP",
    "odd_word_length": " ".join(
        line.replace(" ", "") + str(n) for n, line in enumerate(LINES * 2)
    ),
    "digit_heavy": " ".join(map(str, range(1000, 1040))),
    "mostly_repeated_lines,repeated_lines": prose(1, 90) + "\nmore" * 5,
    "bullet_list": "\n".join(f" - {line}" for line in LINES),
    "trailing_off": "... \n".join(LINES),
}


def test_metrics_match_brute_force_counts(frame):
    rng, fragments = random.Random(7), [
        "a ",
        "a ",
        "b ",
        "é#\n",
        "\n",
        " \r\n",
        "<\U0001f600> ",
    ]
    rows = [
        (n, "".join(rng.choices(fragments[: 2 + n % 6], k=3 * n))) for n in range(120)
    ]
    rows += [*EDGE_CASE_ROWS, (500, "same " * 20_000)]
    ledger = quality.quality_ledger(with_conflicting_columns(frame(DOCS_SCHEMA, *rows)))
    assert_rows_equal(
        ledger.select(*BASE_COLUMNS),
        [(n, *brute_force.base_quality(t)) for n, t in rows],
    )
    assert "Python" not in get_physical_plan(
        ledger
    ) and "Exchange" not in get_physical_plan(ledger)


@pytest.fixture(scope="module")
def ledger(frame, tmp_path_factory):
    docs = frame(DOCS_SCHEMA, *enumerate(EXAMPLES.values()))
    return quality.write_ledger(
        docs, str(tmp_path_factory.mktemp("quality") / "ledger")
    )


@pytest.mark.parametrize("policy", [quality.BASE, quality.STANDARD, quality.STRICT])
def test_policy_applies_only_its_own_rules(ledger, policy):
    rule_names = [rule.name for rule in policy.rules]
    reasons = [
        ",".join(name for name in failed_rules.split(",") if name in rule_names)
        for failed_rules in EXAMPLES
    ]
    result = quality.apply_policy(ledger, policy).select(
        "doc_id", "policy", "kept", "reasons"
    )
    assert_rows_equal(
        result,
        [(n, policy.version, not reason, reason) for n, reason in enumerate(reasons)],
    )


def test_ablation_matches_policy_with_rule_removed(ledger):
    baseline_count = quality.apply_policy(ledger).where("kept").count()
    for ablation in quality.compute_rule_ablations(ledger).collect():
        ablated_policy = quality.Policy(
            "trial", [r for r in quality.STANDARD.rules if r.name != ablation.rule]
        )
        assert (
            ablation.n_regained
            == ledger.where(~ablated_policy.rejects()).count() - baseline_count
        )
        assert ablation.n_failed == sum(
            ablation.rule in failed_rules.split(",") for failed_rules in EXAMPLES
        )


def test_handles_empty_table_and_rejects_duplicate_rule_bits(frame):
    ablations = quality.compute_rule_ablations(
        quality.quality_ledger(frame(DOCS_SCHEMA))
    )
    assert {row.n_failed for row in ablations.collect()} == {0}
    with pytest.raises(ValueError, match="bit of its own"):
        quality.quality_ledger(
            frame(DOCS_SCHEMA), [quality.TOO_SHORT, quality.Rule(0, "other", "true")]
        )
