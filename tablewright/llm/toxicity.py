"""Score toxicity with averaged subword embeddings and a linear softmax (Joulin et al., 2017).

Each text is represented as a bag of its words' character n-grams. Their embeddings are averaged,
and a linear layer maps the average to class probabilities. The embeddings and layer are trained
jointly. An unseen misspelling still shares most of its n-gram embeddings with the correct word.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm import arrays
from tablewright.llm.batches import (
    Batches,
    Columns,
    map_batches,
    prepare_workers,
    iter_text_blocks,
)
from tablewright.llm.optimize import minimise_with_adam
from tablewright.llm.sampling import bounded_sample
from tablewright.llm.words import select_texts
from tablewright.scratch import ScratchDir

GRAM_LENGTHS = range(3, 8)
_BUCKET_BITS = 40
_FILTER_BITS = 22
_BLOCK_BYTES = 1 << 20
# Smooth the average with this many zero vectors so one spurious n-gram can't dominate a short text.
_PRIOR_SUBWORDS = 500
# Embeddings are stored divided by this factor to keep training step sizes near 1.
_SCALE = 200.0
# Critical value of the G statistic at p = 0.001.
_G_TEST_CRITICAL_VALUE = 10.83
_REGULARIZATION_STRENGTH = 5e-6


@dataclass(frozen=True)
class ToxicityModel:
    """Linear classifier with one ``embeddings`` row per hash in ``subwords`` (sorted ascending).

    Out-of-vocabulary subwords map to the zero vector but still count towards the average.
    """

    subwords: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        bag = _SubwordBag(texts)
        word_indices, subword_indices = bag.known(self.subwords)
        # The layer is linear, so it can be applied before averaging.
        subword_logits = self.embeddings @ (self.weights[:, 1] - self.weights[:, 0])
        word_logits = np.bincount(
            word_indices, subword_logits[subword_indices], len(bag.words.vocabulary)
        )
        logit_sums = np.bincount(bag.owners, word_logits[bag.words.codes], len(texts))
        return _sigmoid(logit_sums * bag.shares + self.bias[1] - self.bias[0])


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_rows: int = 20_000,
    max_subwords: int = 2048,
    dimensions: int = 8,
    steps: int = 150,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model to the documents whose ``doc_id`` has a ``label`` of 0 or 1 in ``labels``.

    Up to ``max_rows`` ids are sampled by hash. Spark selects the ``max_subwords`` n-grams most
    predictive of the label and counts them in each text. Only those counts are collected to the
    driver, so the two limits bound training memory regardless of text length.

    Null ids and labels are ignored. An id with conflicting labels is treated as toxic. Texts are
    deduplicated. With no labelled rows, the model classifies everything as non-toxic.
    """
    doc_labels = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
        .groupBy("doc_id")
        .agg(F.max(F.col(label).cast("boolean")).alias("toxic"))
    )
    with ScratchDir(docs.sparkSession) as scratch:
        sampled_labels = scratch.materialize(
            bounded_sample(doc_labels, "doc_id", max_rows, seed)
        )
        sample = scratch.materialize(
            select_texts(docs)
            .join(F.broadcast(sampled_labels), "doc_id")
            .groupBy("doc_id", "toxic")
            .agg(F.max("text").alias("text"))
            .groupBy("text")
            .agg(F.max("toxic").alias("toxic"), F.min("doc_id").alias("doc_id"))
        )
        subwords = _select_toxic_subwords(sample, max_subwords)
        features = map_batches(
            sample,
            partial(_count_subwords, subwords=subwords),
            "doc_id long, toxic boolean, rows array<int>, shares array<float>",
        )
        return _fit(
            features.toArrow().sort_by("doc_id"), subwords, dimensions, steps, seed
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a toxicity ``score`` from 0 to 1 for each row's full text.

    The score depends only on the text, so null and duplicate ids pass through. Null or empty texts
    are scored from the model's bias alone, and empty input returns an empty result.
    """
    return docs.select("doc_id", _build_score_column(docs, model).alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows scoring below ``threshold``, keeping all columns. Requires no shuffle."""
    return docs.where(_build_score_column(docs, model) < threshold)


def _build_score_column(docs: DataFrame, model: ToxicityModel) -> Column:
    prepare_workers(docs.sparkSession)

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        blocks = iter_text_blocks([pa.record_batch([texts], ["text"])], _BLOCK_BYTES)
        return pa.array(
            np.concatenate([[], *(model.score(block["text"]) for block in blocks)])
        )

    return toxicity(F.col("text").cast("string"))


class _SubwordBag:
    """Bag of subwords for a batch of texts. N-grams are extracted once per distinct word."""

    def __init__(self, texts: pa.Array) -> None:
        raw_words = arrays.split_words(texts)
        normalised = pc.utf8_trim(
            pc.utf8_lower(raw_words.vocabulary.cast(pa.string())), string.punctuation
        )
        vocabulary, codes, counts = arrays.Tokens.of(normalised, raw_words.counts)
        self.words = arrays.Tokens(vocabulary, codes[raw_words.codes], counts)
        self.owners = arrays.lengths_to_segment_ids(counts)
        self._lengths = pc.utf8_length(vocabulary).to_numpy() + 2

    @cached_property
    def shares(self) -> np.ndarray:
        """The weight of a single subword in each text's average embedding."""
        ngrams_per_word = sum(
            np.maximum(self._lengths - length + 1, 0) for length in GRAM_LENGTHS
        )
        ngrams_per_text = arrays.segment_sums(
            ngrams_per_word[self.words.codes], self.words.counts
        )
        return _SCALE / (ngrams_per_text + _PRIOR_SUBWORDS)

    def grams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield word indices and hashes per n-gram length. Word boundaries count as characters."""
        padded_text = "".join(
            [f" {word} " for word in arrays.as_list(self.words.vocabulary)]
        )
        code_points = np.frombuffer(padded_text.encode("utf-32-le"), np.uint32)
        word_indices = arrays.lengths_to_segment_ids(self._lengths)
        hashes = np.zeros(len(code_points) + 1, np.uint64)
        for length in range(1, GRAM_LENGTHS.stop):
            hashes = (hashes[:-1] + code_points[length - 1 :]) * np.uint64(
                0x9E3779B97F4A7C15
            )
            if length in GRAM_LENGTHS:
                within_word = word_indices[: len(hashes)] == word_indices[length - 1 :]
                buckets = hashes[within_word] >> np.uint64(64 - _BUCKET_BITS)
                yield word_indices[length - 1 :][within_word], buckets.view(np.int64)

    def known(self, subwords: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and subword index of each n-gram present in ``subwords``."""
        prefix_filter = np.zeros(1 << _FILTER_BITS, bool)
        shift = _BUCKET_BITS - _FILTER_BITS
        prefix_filter[subwords >> shift] = True
        matches = []
        for word_indices, hashes in self.grams():
            candidates = np.flatnonzero(prefix_filter[hashes >> shift])
            indices = np.searchsorted(subwords[:-1], hashes[candidates])
            matches.append(
                np.stack([word_indices[candidates], indices])[
                    :, subwords[indices] == hashes[candidates]
                ]
            )
        return tuple(np.concatenate(matches, axis=1))

    def in_texts(
        self, word_indices: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Count the per-word ``values`` in each text, returning text indices, values and counts."""
        values_per_word = np.bincount(
            word_indices, minlength=len(self.words.vocabulary)
        )
        lengths = values_per_word[self.words.codes]
        value_indices = arrays.concat_ranges(
            arrays.lengths_to_offsets(values_per_word)[self.words.codes], lengths
        )
        keys = values[np.argsort(word_indices, kind="stable")][value_indices]
        keys |= np.repeat(self.owners << _BUCKET_BITS, lengths)
        keys, counts = np.unique(keys, return_counts=True)
        return keys >> _BUCKET_BITS, keys & (1 << _BUCKET_BITS) - 1, counts


def _select_toxic_subwords(sample: DataFrame, limit: int) -> np.ndarray:
    """Select the subwords significantly overrepresented in toxic texts, using a G-test."""

    def count_doc_frequencies(batches: Batches) -> Iterator[Columns]:
        for docs in iter_text_blocks(batches, 2 * _BLOCK_BYTES):
            bag = _SubwordBag(docs["text"])
            is_toxic = docs["toxic"].to_numpy(zero_copy_only=False)
            for ngrams in bag.grams():
                text_indices, hashes, _ = bag.in_texts(*ngrams)
                keys, counts = np.unique(
                    2 * hashes + is_toxic[text_indices], return_counts=True
                )
                yield keys // 2, counts * (keys % 2), counts

    def log_likelihood(n_toxic: Column, n_total: Column) -> Column:
        return sum(
            F.when(n > 0, n * F.log(n / n_total)).otherwise(0)
            for n in (n_toxic, n_total - n_toxic)
        )

    n_toxic_docs, n_docs = map(
        F.lit, sample.agg(F.count_if("toxic"), F.count("*")).first()
    )
    toxic_freq = F.sum("toxic")
    doc_freq = F.sum("total")
    split_log_likelihood = log_likelihood(toxic_freq, doc_freq) + log_likelihood(
        n_toxic_docs - toxic_freq, n_docs - doc_freq
    )
    g_statistic = 2 * (split_log_likelihood - log_likelihood(n_toxic_docs, n_docs))
    ranked = (
        map_batches(
            sample, count_doc_frequencies, "subword long, toxic long, total long"
        )
        .groupBy("subword")
        .agg(
            F.when(toxic_freq * n_docs > doc_freq * n_toxic_docs, g_statistic).alias(
                "evidence"
            )
        )
        .where(F.col("evidence") > _G_TEST_CRITICAL_VALUE)
        .orderBy(F.desc("evidence"), "subword")
    )
    return np.array(
        sorted(row.subword for row in ranked.limit(limit).collect()), np.int64
    )


def _count_subwords(batches: Batches, subwords: np.ndarray) -> Iterator[Columns]:
    for docs in iter_text_blocks(batches, _BLOCK_BYTES):
        bag = _SubwordBag(docs["text"])
        text_indices, subword_indices, counts = bag.in_texts(*bag.known(subwords))
        lengths = np.bincount(text_indices, minlength=len(docs))
        columns = subword_indices.astype(np.int32), (
            counts * bag.shares[text_indices]
        ).astype(np.float32)
        yield docs["doc_id"], docs["toxic"], *(
            arrays.pack_lists(column, lengths) for column in columns
        )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Compute the two-class softmax from the difference between the logits."""
    return 0.5 * (1 + np.tanh(log_odds / 2))


def _fit(
    features: pa.Table, subwords: np.ndarray, dimensions: int, steps: int, seed: int
) -> ToxicityModel:
    """Minimise cross-entropy jointly over the embeddings, weights and bias."""
    labels = features["toxic"].to_numpy()
    text_indices = arrays.lengths_to_segment_ids(
        pc.list_value_length(features["rows"]).to_numpy()
    )
    subword_indices = pc.list_flatten(features["rows"]).to_numpy().astype(np.int64)
    feature_values = pc.list_flatten(features["shares"]).to_numpy()
    rng = np.random.default_rng(seed)
    class_signs = np.array([-1.0, 1.0])
    embeddings = rng.normal(0, 0.01, (len(subwords), dimensions))
    weights = rng.normal(0, 0.1, (dimensions, 2))
    bias = np.log([len(labels) - labels.sum() + 2, labels.sum() + 1])

    def compute_gradients() -> list[np.ndarray]:
        weight_diff = weights @ class_signs
        log_odds = np.bincount(
            text_indices,
            feature_values * (embeddings @ weight_diff)[subword_indices],
            len(labels),
        )
        errors = (_sigmoid(log_odds + bias @ class_signs) - labels) / max(
            len(labels), 1
        )
        subword_grads = np.bincount(
            subword_indices, feature_values * errors[text_indices], len(subwords)
        )
        return [
            np.outer(subword_grads, weight_diff)
            + _REGULARIZATION_STRENGTH * embeddings,
            np.outer(subword_grads @ embeddings, class_signs)
            + _REGULARIZATION_STRENGTH * weights,
            errors.sum() * class_signs,
        ]

    minimise_with_adam([embeddings, weights, bias], compute_gradients, steps, rate=0.2)
    return ToxicityModel(subwords, embeddings, weights, bias)
