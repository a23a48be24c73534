"""Shared column expressions for word splitting and document keys."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"\x20\x09-\x0D"
WHITESPACE_WORD_PATTERN = rf"[^{WHITE_SPACE}]+"
# Matches digits, lowercase ASCII letters and all non-ASCII characters.
NORMALISED_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` as a string."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Like :func:`select_texts`, adding a ``text_key`` hash to distinguish texts sharing an id."""
    return select_texts(docs).withColumn("text_key", F.xxhash64("text"))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def split_on_whitespace(text: Column | str) -> Column:
    """Split the text on ASCII whitespace. Null input returns an empty array."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WHITESPACE_WORD_PATTERN), 0)


def extract_normalised_words(text: Column | str) -> Column:
    """Lowercase A-Z and split on ASCII punctuation and whitespace. Null returns an empty array."""
    lowercased = F.translate(
        null_to_empty(text), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(NORMALISED_WORD_PATTERN), 0)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Spark evaluates an expression everywhere it is referenced, which inside a lambda means once per
    array element. Passing it as the lambda's argument evaluates it only once.
    """
    return F.transform(F.array(value), func)[0]
