"""Pipeline that converts raw documents into tokenized training files.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the previous stage's output. Each result is materialized before the next stage starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.llm import jobs
from tablewright.llm.decontamination import drop_contaminated
from tablewright.llm.jaccard import drop_near_duplicates
from tablewright.llm.toxicity import drop_toxic
from tablewright.scratch import materialize
from tablewright.sources.tables import read_parquet


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the toxicity model on the labelled data in ``sf_dir`` and drop flagged documents."""
    return drop_toxic(docs, jobs.toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate group (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item."""
    return drop_contaminated(docs, read_parquet(spark, sf_dir, "benchmark"), window=10)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample shuffled shards at the target weights. Oversampled documents yield duplicate rows."""
    return jobs.build_training_mix(docs).documents()


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents in mix order, then read the output back and summarize each document."""
    return jobs.encode_for_training(docs, sort=False)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output.

    Null and empty texts pass the three filters but are never sampled into the mix. Duplicate input
    rows are deduplicated. Extra columns are passed through to the last stage, long texts are never
    truncated, and empty input produces an empty result.
    """
    docs = read_parquet(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
