"""Token totals of a corpus that changes, kept by adding signed batches."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caremarket.llm.byte_bpe import ByteBpe, token_count
from caremarket.session import list_dirs, path_exists

KEYS = ["source", "lang", "tokenizer"]
TOTALS = "source string, lang string, tokenizer string, n_docs bigint, n_tokens bigint"


def count_tokens(documents: DataFrame, tokenizer: str, ranks_path: str | None = None) -> DataFrame:
    """Each row's doc_id, source, lang, tokenizer version and token count of its whole text."""
    ids = ByteBpe(documents.sparkSession, ranks_path).encode(F.col("text"))
    return documents.select("doc_id", "source", "lang", F.lit(tokenizer).alias("tokenizer"),
                            token_count(ids).alias("n_tokens"))


def inserts(counts: DataFrame) -> DataFrame:
    """Counts of new documents, as signed changes."""
    return _signed(counts, F.lit(1))


def deletes(counts: DataFrame) -> DataFrame:
    """Counts of documents that left, as they were when they came in."""
    return _signed(counts, F.lit(-1))


def revisions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Documents counted anew: the old count goes and the new one comes, under whatever keys each has."""
    return deletes(before).unionByName(inserts(after))


def _signed(counts: DataFrame, sign: Column) -> DataFrame:
    return counts.select(*KEYS, sign.cast("long").alias("n_docs"),
                         (sign * F.coalesce("n_tokens", F.lit(0))).cast("long").alias("n_tokens"))


class TokenTotals:
    """A store of committed batches whose sum is the current total of each key.

    Every batch is one small table of sums by source, language and tokenizer
    version; a hot source is summed inside each task before anything moves.
    Each try at a batch writes a folder of its own, and readers take one
    finished try per batch id. So a batch sent again, by a retry or a second
    writer, changes nothing, and one that broke off doesn't count.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _finished(self, batch: str) -> str | None:
        folder = f"{self.folder}/{batch}"
        tries = (f"{folder}/{name}" for name in list_dirs(self.spark, folder))
        return next((t for t in tries if path_exists(self.spark, f"{t}/_SUCCESS")), None)

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Add a batch of signed changes; False if one of this id is already in.

        ``batch`` must be fit for a folder name. NULL keys form groups of their
        own, and a batch without rows is remembered like any other.
        """
        if self._finished(batch):
            return False
        sums = changes.groupBy(*KEYS).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
        sums.write.parquet(f"{self.folder}/{batch}/{uuid.uuid4().hex}")
        return True

    def totals(self) -> DataFrame:
        """Documents and tokens of each source, language and tokenizer version now in the corpus."""
        paths = [p for batch in list_dirs(self.spark, self.folder) if (p := self._finished(batch))]
        if not paths:
            return self.spark.createDataFrame([], TOTALS)
        return (self.spark.read.schema(TOTALS).parquet(*paths).groupBy(*KEYS)
                .agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
                .where("n_docs != 0 or n_tokens != 0"))
