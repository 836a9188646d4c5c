"""Corpus reports over a folder of tables: each applies one operator to a whole table.

Every function takes (spark, folder) and reads ``<folder>/<table>.parquet``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caremarket.llm import language, toxicity
from caremarket.llm.byte_bpe import ByteBpe, token_count
from caremarket.llm.credentials import KINDS, find_credentials, span_list
from caremarket.llm.decontamination import find_benchmark_text
from caremarket.llm.graph_search import nearest_neighbours
from caremarket.llm.html_text import extract_main_text
from caremarket.llm.language_model import score_texts
from caremarket.llm.simhash import simhash_groups
from caremarket.llm.token_counts import TokenTotals, count_tokens, inserts
from caremarket.llm.vector_codes import compress_vectors
from caremarket.session import scratch_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _remainder(of: str, n: int) -> Column:
    """crc32 of an id's text modulo ``n``: splits rows into folds that never change."""
    return F.crc32(F.col(of).cast("string").cast("binary")) % n


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version, after loading every document."""
    totals = TokenTotals(spark, scratch_dir(spark, f"token-totals-{uuid.uuid4().hex}"))
    totals.commit("load", inserts(count_tokens(_table(spark, folder, "documents"), "byte_bpe_multi_50k")))
    return totals.totals()


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in ten-word windows of benchmark items, and of which items."""
    found = find_benchmark_text(_table(spark, folder, "documents").select("doc_id", "text"),
                                _table(spark, folder, "benchmark"), window=10, into="found")
    items = F.array_join(F.array_sort(F.transform("found.items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
                        F.sha2(items, 256).alias("items_sha256"), (F.col("found.n_hit") > 0).alias("contaminated"))


def credential_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: counts by kind, every span, and a digest of those that stand alone."""
    found = find_credentials(_table(spark, folder, "documents").select("doc_id", "text"), into="found")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s.kind == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    base = F.filter("found", lambda s: s.kind <= KINDS.index("hex"))
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(span_list(base), 256).alias("base_sha256"), span_list(F.col("found")).alias("spans"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    return nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of each document with digests of its ids and of the text decoded from them."""
    bpe = ByteBpe(spark)
    ids = _table(spark, folder, "documents").select("doc_id", bpe.encode(F.col("text")).alias("ids"))
    return ids.select("doc_id", token_count(F.col("ids")).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                      F.sha2(bpe.decode(F.col("ids")), 256).alias("decoded_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of each document and the smallest id of its near-duplicate group."""
    groups = simhash_groups(_table(spark, folder, "documents"), shingle=3, distance=2)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document, by a model that never saw the labels of the held-out third."""
    documents, held_out = _table(spark, folder, "documents"), _remainder("doc_id", 3) == 1
    model = toxicity.fit_on_documents(documents, _table(spark, folder, "labels").where(~held_out))
    scored = documents.select("doc_id", toxicity.toxicity_score(F.col("text"), model, spark).alias("score"))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= toxicity.CUT).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, by a model that never saw the held-out fourth."""
    documents, held_out = _table(spark, folder, "documents"), _remainder("doc_id", 4) == 2
    model = language.fit_on_documents(documents.where(~held_out))
    found = documents.select("doc_id", language.detect_language(F.col("text"), model, spark).alias("found"))
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                        F.col("found.lang").alias("lang_pred"), "found.score")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = _table(spark, folder, "pages").select("page_id", "url", extract_main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Code and error of every vector, the error of its whole label, and a digest of the codebooks."""
    coded, books = compress_vectors(_table(spark, folder, "embeddings"), keep=["label"])
    coded = coded.checkpoint()
    # Written first, so that a label with a large share of the rows can be split when they meet.
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")).checkpoint()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.sha2(F.lit(",".join(map(str, books.ravel().tolist()))), 256).alias("codebooks_sha256"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of each document under n-grams of the corpus without the held-out fifth."""
    held_out = F.coalesce(_remainder("doc_id", 5) == 1, F.lit(False))
    scored = score_texts(_table(spark, folder, "documents"), counted=~held_out)
    return scored.select("doc_id", (~F.col("counted")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
