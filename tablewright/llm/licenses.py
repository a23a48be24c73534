"""Find licence notices through an index of their rarest words, in built-in functions alone."""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.license_templates import TEMPLATES, Template
from tablewright.llm.words import bind, extract_normalised_words, select_texts

_TEMPLATES_TYPE = (
    "array<struct<label: string, base: boolean, length: int, slack: int,"
    " key_phrases: array<string>, words: array<struct<text: string, share: double>>>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    anchors: int = 6,
    slack: int = 12,
    min_score: float = 0.6,
) -> DataFrame:
    """The licences that each whole text names or quotes.

    A template is indexed by its ``anchors`` words of highest IDF in the corpus, with their offsets.
    Each such word in a text votes for the place at which the template would begin. Where two votes
    agree, the template's key phrases must all stand within ``slack`` words of it, and the words
    there must hold ``min_score`` of its IDF weight. A template that is one phrase must stand at
    that very place. The corpus is scanned twice, and only counts of licence words are shuffled.

    Returns one row per input row: ``doc_id``, ``n_words``, the number ``n_base`` of places of base
    templates with their ``first_word`` and ``last_word``, the comma-joined ``base_labels`` and
    ``labels``, the best ``score`` and all ``matches``. Without a match, the positions are null, the
    labels empty and the score 0; so too for a null or empty text. Null and repeated ids pass
    through, and an empty table gives an empty result.
    """
    if anchors < 2 or not templates:
        raise ValueError("a scan needs a template, and at least two anchors for each")
    texts = select_texts(docs)
    idf = compute_idf(
        texts, sorted({word for each in templates for word in each.words})
    )

    def scan(words: Column) -> Column:
        verified = F.transform(
            _find_candidate_positions(words, templates, idf, anchors),
            lambda place: _verify(words, place, templates, idf, slack),
        )
        matches = F.filter(verified, lambda match: match["score"] >= min_score)
        return F.struct(
            F.size(words).cast("long").alias("n_words"), matches.alias("matches")
        )

    def joined(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    scanned = texts.select(
        "doc_id", F.inline(F.array(bind(extract_normalised_words("text"), scan)))
    )
    base = F.filter("matches", lambda match: match["base"])
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(base["start"]).alias("first_word"),
        F.array_max(base["start"]).alias("last_word"),
        joined(base["label"]).alias("base_labels"),
        joined(F.col("matches.label")).alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
        "matches",
    )


def compute_idf(texts: DataFrame, vocabulary: Sequence[str]) -> dict[str, float]:
    """The smoothed, always positive IDF of each word of ``vocabulary`` over all texts."""
    present = F.array_distinct(
        F.filter(extract_normalised_words("text"), lambda word: word.isin(*vocabulary))
    )
    # The empty word stands in every text, and so counts the texts.
    words = texts.select(F.explode(F.array_append(present, "")).alias("word"))
    counts = defaultdict(int, words.groupBy("word").count().collect())
    return {
        word: 1 + math.log((1 + counts[""]) / (1 + counts[word])) for word in vocabulary
    }


def _find_candidate_positions(
    words: Column, templates: Sequence[Template], idf: Mapping[str, float], anchors: int
) -> Column:
    """The places with two votes, each as ``start * len(templates) + template number``."""
    postings = defaultdict(list)
    for number, template in enumerate(templates):
        rarest = sorted(enumerate(template.words), key=lambda entry: -idf[entry[1]])[
            :anchors
        ]
        for offset, word in rarest * (2 if len(rarest) == 1 else 1):
            postings[word].append(number - offset * len(templates))
    index = _nested_literal(postings, "map<string, array<long>>")

    def votes_at(position: Column) -> Column:
        origin = position.cast("long") * len(templates)
        return F.transform(index[words[position]], lambda posting: origin + posting)

    def repeated(votes: Column) -> Column:
        return F.array_distinct(
            F.filter(votes, lambda vote, n: vote == F.get(votes, n + 1))
        )

    found = F.transform(
        words, lambda word, position: F.when(word.isin(*postings), position)
    )
    return bind(
        F.sort_array(F.flatten(F.transform(F.array_compact(found), votes_at))), repeated
    )


def _verify(
    words: Column,
    place: Column,
    templates: Sequence[Template],
    idf: Mapping[str, float],
    slack: int,
) -> Column:
    """The match at a place. Its score is null if a key phrase is missing."""
    number = F.pmod(place, F.lit(len(templates)))
    start = ((place - number) / len(templates)).cast("long")
    described = _nested_literal(
        [_template_to_dict(each, idf, slack) for each in templates], _TEMPLATES_TYPE
    )
    template = described[number.cast("int")]
    first = F.greatest(start - template["slack"], F.lit(0))
    length = F.greatest(
        start + template["length"] + template["slack"] - first, F.lit(0)
    )
    nearby = F.slice(words, (first + 1).cast("int"), length.cast("int"))

    def score(region: Column) -> Column:
        absent = F.filter(
            template["words"], lambda word: ~region.contains(word["text"])
        )
        missing = F.aggregate(
            absent, F.lit(0.0), lambda total, word: total + word["share"]
        )
        complete = F.forall(
            template["key_phrases"], lambda phrase: region.contains(phrase)
        )
        return F.when(complete, F.round(1 - missing, 6))

    return F.struct(
        template["label"].alias("label"),
        template["base"].alias("base"),
        start.alias("start"),
        bind(F.concat_ws(" ", F.lit(""), nearby, F.lit("")), score).alias("score"),
    )


def _template_to_dict(template: Template, idf: Mapping[str, float], slack: int) -> dict:
    distinct = sorted(set(template.words))
    weight = sum(map(idf.get, distinct))
    return {
        "label": template.label,
        "base": template.base,
        "length": len(template.words),
        "slack": 0 if template.key_phrases == [template.words] else slack,
        "key_phrases": [f" {' '.join(phrase)} " for phrase in template.key_phrases],
        "words": [
            {"text": f" {word} ", "share": idf[word] / weight} for word in distinct
        ],
    }


def _nested_literal(value: object, schema: str) -> Column:
    """A nested value, which the planner folds into one literal."""
    return F.from_json(F.lit(json.dumps(value)), schema)
