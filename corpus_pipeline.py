"""Cleans a document table for language-model training, stage by stage.

Each stage takes (spark, documents, folder) and returns a table that is written
and read again before the next one. All but the last keep the columns of
``documents``. The folder also holds the tables ``labels`` and ``benchmark``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremarket.llm import toxicity
from caremarket.llm.byte_bpe import encode_documents
from caremarket.llm.columns import free_name
from caremarket.llm.credentials import redact_credentials
from caremarket.llm.decontamination import remove_benchmark_text
from caremarket.llm.simhash import drop_near_duplicates
from caremarket.session import scratch_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the toxicity classifier rejects; it learns from the labelled ones.

    NULL and empty texts score like any text without words, and stay.
    """
    model = toxicity.fit_on_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    score = free_name(docs, "score")
    scored = docs.withColumn(score, toxicity.toxicity_score(F.col("text"), model, spark))
    return scored.where(F.col(score) < toxicity.CUT).select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each SimHash group."""
    return drop_near_duplicates(docs, shingle=3, distance=2)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages out, and drop documents that are mostly such passages."""
    return remove_benchmark_text(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials by a mark."""
    return redact_credentials(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add token ids and their number."""
    return encode_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_copies),
    ("benchmark decontamination", remove_benchmarks),
    ("secret scan", redact_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is a Parquet table under the shared checkpoint folder."""
    folder = scratch_dir(spark, f"corpus-{uuid.uuid4().hex}")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
