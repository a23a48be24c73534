"""Jobs that run each operator with production settings on the tables in a folder.

The input tables are ``documents``, ``labels``, ``benchmark`` and ``pages`` (raw web pages).
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm import quality
from tablewright.llm.decontamination import find_contamination
from tablewright.llm.html_extraction import extract_main_text, train_extractor
from tablewright.llm.jaccard import jaccard_components
from tablewright.llm.licenses import scan_licenses
from tablewright.llm.line_dedup import deduplicate_lines
from tablewright.llm.mixing import Mix
from tablewright.llm.page_layouts import generate_labelled_pages
from tablewright.llm.token_counts import count_tokens
from tablewright.llm.token_files import write_token_files
from tablewright.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from tablewright.scratch import generate_temp_path
from tablewright.sources.tables import read_parquet

TRAINING_TOKENIZER = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2
COUNTING_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_LENGTH = 4096
SOURCE_WEIGHTS = (5, 2, 1)


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out from model training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents, excluding the holdout set."""
    docs, labels = (
        read_parquet(spark, folder, name) for name in ("documents", "labels")
    )
    return train_toxicity(docs, labels.where(~is_held_out()))


def build_training_mix(docs: DataFrame) -> Mix:
    """Build a mix 1.5x the corpus size, with round-robin source weights and at most two epochs."""
    return Mix(
        docs,
        lambda sources: dict(zip(sources, cycle(SOURCE_WEIGHTS))),
        1.5,
        max_epochs=2,
    )


def encode_for_training(docs: DataFrame, sort: bool) -> DataFrame:
    """Write token files to a new shared directory and read back per-document metadata."""
    output_path = generate_temp_path(docs.sparkSession, "tokens")
    return write_token_files(
        docs, output_path, TRAINING_TOKENIZER, EOS_TOKEN_ID, sort
    ).documents()


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents whose three-word shingle sets have Jaccard similarity of at least 0.9."""
    return jaccard_components(
        read_parquet(spark, folder, "documents"), width=3, threshold=0.9
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity and flag the holdout set for unbiased evaluation."""
    docs = read_parquet(spark, folder, "documents")
    predicted = (F.col("score") >= 0.5).cast("int")
    return score_toxicity(docs, toxicity_model(spark, folder)).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write token ids in ascending ``doc_id`` order; return document locations and checksums."""
    return encode_for_training(read_parquet(spark, folder, "documents"), sort=True)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context length."""
    counts = count_tokens(read_parquet(spark, folder, "documents"), COUNTING_TOKENIZER)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_LENGTH)


def distinct_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove exact and near-duplicate lines across documents, keeping the first occurrence."""
    return deduplicate_lines(read_parquet(spark, folder, "documents"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Label each document with the licences it names or quotes."""
    return scan_licenses(read_parquet(spark, folder, "documents")).drop("matches")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_parquet(spark, folder, "pages")
    texts = extract_main_text(pages, train_extractor(generate_labelled_pages(pages)))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that overlap the benchmark and hash the matched item ids."""
    docs, benchmark = (
        read_parquet(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's sampled word count and shard assignments in the training mix."""
    ledger = build_training_mix(read_parquet(spark, folder, "documents")).ledger()
    return ledger.withColumn(
        "shards", F.concat_ws(",", F.col("shards").cast("array<string>"))
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Write the quality ledger and evaluate documents against the base and standard policies."""
    docs = read_parquet(spark, folder, "documents")
    ledger = quality.write_ledger(docs, generate_temp_path(spark, "quality_ledger"))
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    base_failed = quality.BASE.rejects().alias("base_failed")
    evaluated = quality.apply_policy(ledger, quality.STANDARD)
    return evaluated.select(
        "doc_id", *metric_cols, base_failed, "kept", "failures", "reasons"
    )
