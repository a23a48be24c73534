"""Brute-force reference implementations of the operators."""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache
from itertools import combinations

import sentencepiece
import tokenizers

BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def lowercase_ascii(text):
    return (text or "").encode().lower().decode()


def split_on_whitespace(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def extract_normalised_words(text):
    return re.findall("[0-9a-z\x80-\U0010ffff]+", lowercase_ascii(text))


def sliding_windows(words, width):
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def jaccard_components(rows, width, threshold):
    shingle_sets = []
    for doc_id, text in rows:
        words = split_on_whitespace(lowercase_ascii(text))
        shingle_sets.append(
            (
                doc_id,
                set(sliding_windows(words, min(width, len(words)))) if words else set(),
            )
        )
    candidates = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if shingles and doc_id is not None
    ]
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(candidates, 2)
        if denominator * min(len(left), len(right))
        >= numerator * max(len(left), len(right))
        and denominator * len(left & right) >= numerator * len(left | right)
    ]
    roots = find_connected_components(
        {doc_id for doc_id, _ in shingle_sets} - {None}, edges
    )
    return [
        (doc_id, len(shingles), roots.get(doc_id)) for doc_id, shingles in shingle_sets
    ]


def levenshtein(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


@cache
def encoder(name):
    """Return a function that encodes a full text to token IDs directly with the tokenizer library."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda text: model.encode(text or "")
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def token_digests(rows, name, end_id):
    digests, offset = [], 0
    for doc_id, text in rows:
        ids = [*encoder(name)(text), end_id]
        digests.append(
            (doc_id, offset, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        offset += len(ids)
    return digests


def token_count(text, name):
    return len((text or "").encode()), len(encoder(name)(text))


def base_licenses(text):
    words = extract_normalised_words(text)
    matches = [
        (start, label)
        for phrase, label in BASE_PHRASES.items()
        for start, window in enumerate(sliding_windows(words, len(phrase.split())))
        if " ".join(window) == phrase
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def contamination(rows, benchmark_items, width):
    ngram_index = defaultdict(set)
    for item_id, text in benchmark_items:
        words = extract_normalised_words(text)
        for ngram in sliding_windows(words, min(width, len(words))) if words else []:
            ngram_index[ngram].add(item_id)
    lengths, results = set(map(len, ngram_index)), []
    for doc_id, text in rows:
        words = extract_normalised_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start, ngram in enumerate(sliding_windows(words, length)):
                if ngram in ngram_index:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= ngram_index[ngram]
        results.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                ",".join(sorted(map(str, matched_ids - {None}))),
            )
        )
    return results


def base_quality(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngram_counts = Counter(sliding_windows(words, 8))
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(sliding_windows(words, 8))
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def compute_mixture_targets(sizes, weights, scale, max_epochs):
    """Cap sources at their epoch limit and redistribute the budget until none exceeds its cap."""
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        budget = scale * sum(sizes.values()) - sum(capped.values())
        shares = {
            source: budget * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        newly_capped = {
            name: max_epochs * sizes[name]
            for name in uncapped
            if shares[name] > max_epochs * sizes[name]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped
