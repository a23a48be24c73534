"""End-to-end tests for the built-in LLM jobs and the corpus pipeline."""

from __future__ import annotations

import html
import re
from collections import Counter
from itertools import cycle

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tablewright.jobs.index import equivalent_sql
from tablewright.llm import jobs
from tablewright.scratch import materialize
from tests.llm import brute_force
from tests.llm.corpus import (
    INSULTS,
    EDGE_CASE_ROWS,
    replace_random_words,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_rows_equal, losing_shuffle_output

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def small(data_root) -> str:
    return str(data_root / "sf0.001")


def load(folder, table, *columns):
    rows = pq.read_table(f"{folder}/{table}.parquet", columns=list(columns)).to_pylist()
    return [tuple(row.values()) for row in rows]


def texts(folder):
    return sorted(load(folder, "documents", "doc_id", "text"))


def test_similar_documents_recovers_from_shuffle_output_loss(spark, small):
    with losing_shuffle_output(spark):
        result = jobs.similar_documents(spark, small)
    assert_rows_equal(result, brute_force.jaccard_components(texts(small), 3, 0.9))


def test_token_ids_recovers_from_shuffle_output_loss(spark, small):
    with losing_shuffle_output(spark):
        result = jobs.token_ids(spark, small)
    assert_rows_equal(
        result, brute_force.token_digests(texts(small), "byte_bpe_50k.json", 2)
    )


def test_token_counts(spark, small):
    counts = [
        (n, *brute_force.token_count(t, "piece_bpe_32k.model")) for n, t in texts(small)
    ]
    assert_rows_equal(
        jobs.token_counts(spark, small), [(*row, row[2] > 4096) for row in counts]
    )


def test_toxicity_on_held_out_documents(spark, data_root):
    folder = str(data_root / "sf0.1")
    labels = dict(load(folder, "labels", "doc_id", "toxic"))
    scores = jobs.toxicity_scores(spark, folder).where("held_out").collect()
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted) for row in scores if row.doc_id in labels
    )
    assert confusion_matrix[1, 1] > 9 * max(
        confusion_matrix[1, 0], confusion_matrix[0, 1], 1
    )


def test_license_labels(spark, small):
    actual = jobs.license_labels(spark, small).collect()
    assert_rows_equal(
        [row[:6] for row in actual],
        [(n, *brute_force.base_licenses(t)) for n, t in texts(small)],
    )


def test_page_texts(spark, small):
    def extract_article(page):
        blocks = re.split(
            "<p>|</h1>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        words = (html.unescape(re.sub("<.*?>", "", block)).split() for block in blocks)
        return "\n".join(map(" ".join, filter(None, words)))

    pages = load(small, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert_rows_equal(jobs.page_texts(spark, small), expected)


@pytest.mark.parametrize("job", [jobs.similar_documents, jobs.benchmark_overlap])
def test_job_matches_equivalent_sql(spark, small, job):
    assert_matches_sql(job(spark, small), small, equivalent_sql(job))


def test_source_mix(spark, small):
    sources = dict(load(small, "documents", "doc_id", "source"))
    source_sizes = Counter()
    for doc_id, text in texts(small):
        source_sizes[sources[doc_id]] += len(brute_force.split_on_whitespace(text))
    targets = brute_force.compute_mixture_targets(
        source_sizes, dict(zip(sorted(source_sizes), cycle((5, 2, 1)))), 1.5, 2
    )
    actual = {row.doc_id: row.target for row in jobs.source_mix(spark, small).collect()}
    assert actual == pytest.approx(
        {doc_id: targets[source] for doc_id, source in sources.items()}
    )


def test_quality_verdicts(spark, small):
    verdicts = {
        row.doc_id: row for row in jobs.quality_verdicts(spark, small).collect()
    }
    for doc_id, text in texts(small):
        n_words, *_, n_repeats = counts = brute_force.base_quality(text)
        assert verdicts[doc_id][1:7] == (
            *counts,
            n_words < 20 or 100 * n_repeats > 30 * n_words,
        )
    for doc_id, is_high_quality in load(small, "labels", "doc_id", "quality"):
        assert verdicts[doc_id].kept == (
            is_high_quality and not verdicts[doc_id].base_failed
        )


def write_tables(frame, folder, documents, labels, benchmark_items):
    with_conflicting_columns(frame(DOCUMENTS_SCHEMA, *documents)).write.parquet(
        f"{folder}/documents.parquet"
    )
    frame("doc_id long, toxic int", *labels).write.parquet(f"{folder}/labels.parquet")
    frame("item_id long, text string", *benchmark_items).write.parquet(
        f"{folder}/benchmark.parquet"
    )


def test_each_pipeline_stage_produces_expected_output(spark, frame, tmp_path):
    clean = [(n, prose(n, 120)) for n in range(200)]
    toxic = [(n, f"{prose(n, 80)} {' '.join(INSULTS)}") for n in range(200, 240)]
    duplicates = [(300, clean[0][1]), (301, replace_random_words(clean[1][1], 0, 1))]
    contaminated = [(400, f"{prose(400, 90)} {prose('item', 12)}")]
    rows = [*clean, *toxic, *duplicates, *contaminated, *EDGE_CASE_ROWS]
    documents = [(*row, source) for row, source in zip(rows, cycle(["a", "b", None]))]
    labels = [(n, int(n >= 200)) for n in range(100, 230)]
    write_tables(frame, tmp_path, documents, labels, [(1, prose("item", 30))])

    stage_dfs = [spark.read.parquet(f"{tmp_path}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        assert stage_dfs[-1].dtypes == stage_dfs[0].dtypes
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], str(tmp_path))))
    id_counts = [Counter(row.doc_id for row in df.collect()) for df in stage_dfs]
    assert id_counts[0] - id_counts[1] == Counter(dict(toxic).keys())
    assert id_counts[1] - id_counts[2] == Counter([300, 301, 9100])
    assert id_counts[2] - id_counts[3] == Counter([400])
    assert (
        id_counts[4].keys() <= id_counts[3].keys()
        and id_counts[4].total() > id_counts[3].total()
    )
    mixed_rows = stage_dfs[4].select("doc_id", "text").collect()
    assert_rows_equal(
        stage_dfs[5], brute_force.token_digests(mixed_rows, "byte_bpe_50k.json", 2)
    )


def test_pipeline_handles_empty_tables(spark, frame, tmp_path):
    write_tables(frame, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
