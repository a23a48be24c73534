"""A ledger of quality rules, in built-in functions alone.

Texts are measured once. The ledger stores the measurements and a bit for each rule that failed.
Changing the policy, or asking what a rule costs, then reads the ledger and never the corpus.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.words import (
    WHITE_SPACE,
    bind,
    null_to_empty,
    split_on_whitespace,
    select_texts,
)

REPEAT_WINDOW = 8
SYMBOLS = "#*$%&|<>"
_WHITESPACE_CHARS = " \t\n\x0b\x0c\r"


@dataclass(frozen=True)
class Rule:
    """A rule fails where the SQL condition ``fails`` over the measurements is true.

    Stored ledgers refer to a rule by its ``bit``, 0 to 62, which must therefore never be reused.
    """

    bit: int
    name: str
    fails: str

    def failed(self) -> Column:
        """Whether a row of the ledger has the rule's bit."""
        return F.getbit("failures", F.lit(self.bit)) == 1


@dataclass(frozen=True)
class Policy:
    """A version of the filter, which rejects a text that fails any of its ``rules``."""

    version: str
    rules: Sequence[Rule]

    @property
    def mask(self) -> int:
        return sum({1 << rule.bit for rule in self.rules})

    def rejects(self) -> Column:
        """The verdict on a row of the ledger."""
        return F.col("failures").bitwiseAND(self.mask) != 0


# Heuristics in the manner of Rae et al. (2021) and Raffel et al. (2020), for any spaced language.
TOO_SHORT = Rule(0, "too_short", "n_words < 20")
REPEATED_PASSAGES = Rule(1, "repeated_passages", "100 * n_repeat_words > 30 * n_words")
SYMBOL_HEAVY = Rule(2, "symbol_heavy", "100 * n_symbols > 25 * n_words")
UPPERCASE_HEAVY = Rule(3, "shouting", "100 * n_capitals > 50 * word_chars")
ABNORMAL_WORD_LENGTH = Rule(
    4, "odd_word_length", "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words"
)
DIGIT_HEAVY = Rule(5, "digit_heavy", "100 * n_digits > 50 * word_chars")
MOSTLY_REPEATED_LINES = Rule(
    6, "mostly_repeated_lines", "100 * n_dup_lines > 50 * n_lines"
)
REPEATED_LINES = Rule(7, "repeated_lines", "100 * n_dup_lines > 30 * n_lines")
BULLET_LIST = Rule(8, "bullet_list", "100 * n_bullet_lines > 90 * n_lines")
ELLIPSIS_HEAVY = Rule(9, "trailing_off", "100 * n_ellipsis_lines > 30 * n_lines")

BASE = Policy("base-1", (TOO_SHORT, REPEATED_PASSAGES))
STANDARD = Policy(
    "standard-1",
    (
        *BASE.rules,
        SYMBOL_HEAVY,
        UPPERCASE_HEAVY,
        ABNORMAL_WORD_LENGTH,
        DIGIT_HEAVY,
        MOSTLY_REPEATED_LINES,
    ),
)
STRICT = Policy(
    "strict-1", (*STANDARD.rules, REPEATED_LINES, BULLET_LIST, ELLIPSIS_HEAVY)
)


def quality_ledger(docs: DataFrame, rules: Sequence[Rule] = STRICT.rules) -> DataFrame:
    """One row per input row: ``doc_id``, the whole text's measurements and its ``failures``.

    Words lie between ASCII white space, and only lines with a word count. Nothing is shuffled.
    A null or empty text measures 0 throughout. Null and repeated ids pass through, and an empty
    table gives an empty ledger. A rule whose condition is null has not failed.
    """
    if len({rule.bit for rule in rules} & set(range(63))) != len(rules):
        raise ValueError("each rule needs a bit of its own, from 0 to 62")
    text = null_to_empty("text")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]"))
    measured = bind(
        split_on_whitespace(text),
        lambda words: bind(lines, lambda own: _compute_text_metrics(text, words, own)),
    )
    bits = (F.when(F.expr(rule.fails), 1 << rule.bit).otherwise(0) for rule in rules)
    ledger = select_texts(docs).select("doc_id", F.inline(F.array(measured)))
    return ledger.withColumn("failures", sum(bits, F.lit(0).cast("long")))


def write_ledger(
    docs: DataFrame, path: str, rules: Sequence[Rule] = STRICT.rules
) -> DataFrame:
    """Store the ledger as Parquet at a new ``path``, and return it as read back."""
    ledger = quality_ledger(docs, rules)
    ledger.write.parquet(path)
    return docs.sparkSession.read.schema(ledger.schema).parquet(path)


def apply_policy(ledger: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """The ledger with the ``policy``'s version, whether a text is ``kept``, or the ``reasons``."""
    failed = [F.when(rule.failed(), rule.name) for rule in policy.rules]
    verdict = {"kept": ~policy.rejects(), "reasons": F.concat_ws(",", *failed)}
    return ledger.withColumns({"policy": F.lit(policy.version), **verdict})


def compute_rule_ablations(ledger: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Per ``rule``: the texts that fail it, and the texts and words that it alone rejects.

    The ledger is first reduced to one row for each pattern of failures.
    """
    patterns = ledger.groupBy(
        F.col("failures").bitwiseAND(policy.mask).alias("failures")
    ).agg(F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words"))

    def total(where: Column, column: str) -> Column:
        return F.coalesce(F.sum(F.when(where, F.col(column))), F.lit(0))

    def effect(rule: Rule) -> Column:
        alone = F.col("failures") == 1 << rule.bit
        return F.struct(
            F.lit(rule.name).alias("rule"),
            total(rule.failed(), "n_docs").alias("n_failed"),
            total(alone, "n_docs").alias("n_regained"),
            total(alone, "n_words").alias("words_regained"),
        )

    effects = patterns.agg(F.array(*map(effect, policy.rules)).alias("rules"))
    return effects.select(F.inline("rules"))


def _compute_text_metrics(text: Column, words: Column, lines: Column) -> Column:
    def characters(members: str) -> Column:
        return F.length(
            F.concat_ws("", F.regexp_extract_all(text, F.lit(f"[{members}]+"), 0))
        )

    def is_bullet(line: Column) -> Column:
        return F.left(F.ltrim(line, F.lit(_WHITESPACE_CHARS)), F.lit(2)).rlike(
            r"^[-*•·‣]\s"
        )

    def ends_in_ellipsis(line: Column) -> Column:
        return F.right(F.rtrim(line, F.lit(_WHITESPACE_CHARS)), F.lit(3)).rlike(
            r"\.\.\.$|…$"
        )

    measurements = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": characters(SYMBOLS),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": F.size(lines),
        "n_capitals": characters("A-Z"),
        "n_digits": characters("0-9"),
        "n_bullet_lines": F.size(F.filter(lines, is_bullet)),
        "n_ellipsis_lines": F.size(F.filter(lines, ends_in_ellipsis)),
    }
    return F.struct(
        *(value.cast("long").alias(name) for name, value in measurements.items())
    )


def _count_repeated_words(words: Column) -> Column:
    """The words within windows that occur more than once.

    Most texts have no two windows with one hash, and are done. In the others, sorting brings equal
    windows together, and each repeated one adds the words that the next does not cover.
    """
    width = F.lit(REPEAT_WINDOW)
    starts = F.sequence(F.lit(1), F.size(words) - width + 1)

    def repeated_starts(windows: Column) -> Column:
        def has_twin(window: Column, n: Column) -> Column:
            return window["hash"].isin(
                F.get(windows, n - 1)["hash"], F.get(windows, n + 1)["hash"]
            )

        return F.sort_array(F.filter(windows, has_twin)["start"])

    def covered(firsts: Column) -> Column:
        gaps = F.transform(firsts, lambda start, n: F.get(firsts, n + 1) - start)
        return F.aggregate(
            gaps, F.lit(0), lambda total, gap: total + F.least(gap, width)
        )

    def count(hashes: Column) -> Column:
        windows = F.transform(
            hashes, lambda own, n: F.struct(own.alias("hash"), n.alias("start"))
        )
        in_repeats = bind(bind(F.sort_array(windows), repeated_starts), covered)
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            in_repeats
        )

    hashed = F.transform(starts, lambda start: F.xxhash64(F.slice(words, start, width)))
    return F.when(F.size(words) > width, bind(hashed, count)).otherwise(0)
