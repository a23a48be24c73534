"""Small test corpora. All texts, including the insults, are synthetic."""

from __future__ import annotations

import random
import string

DOCS_SCHEMA = "doc_id long, text string"
INSULTS = ("blockhead", "nincompoop", "dunderhead", "lamebrain")
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "score node root group weight class salt key row size slice words text_key n_words n_tokens id "
    "shard shards epoch position start n_rows first toxic line removed failures target name"
).split()

_vocabulary_rng = random.Random(0)
VOCABULARY = [
    "".join(
        _vocabulary_rng.choices(string.ascii_lowercase, k=_vocabulary_rng.randint(2, 9))
    )
    for _ in range(3000)
]


def prose(seed: object, n_words: int) -> str:
    return " ".join(random.Random(f"prose {seed}").choices(VOCABULARY, k=n_words))


def replace_random_words(text: str, seed: object, n_edits: int) -> str:
    """Replace randomly chosen words with one of the first three vocabulary words."""
    words = text.split(" ")
    rng = random.Random(f"edits {seed}")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(VOCABULARY[:3])
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "One  two\n",
    " one two   É é İ K ß 語 \U0001f600 \x00 \x1c",
    "<|endoftext|> a <s> b\n </s>▁ ▁c  d 's\u0085 x ",
    "x" * 20_000,
    prose("long", 30_000),
]
# The edge-case texts, plus null IDs, duplicate IDs and duplicate rows.
EDGE_CASE_ROWS = [
    *((9000 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS)),
    (None, None),
    (None, prose("no id", 30)),
    (-(2**63), prose("lowest id", 30)),
    *[(9100, prose("repeated", 30))] * 2,
    (9100, prose("same id", 25)),
]


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )
