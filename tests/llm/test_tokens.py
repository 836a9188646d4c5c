"""Byte-level BPE against another library, and totals that follow changes."""

import os
import random

import numpy as np
import tiktoken
from pyspark.sql import functions as F

from caremarket.llm.byte_bpe import SPLIT, ByteBpe, Encoder, default_ranks, encode_documents, read_ranks
from caremarket.llm.token_counts import TokenTotals, count_tokens, deletes, inserts, revisions


def ranks():
    with open(default_ranks(), "rb") as file:
        return read_ranks(file.read())


def test_ids_equal_the_rank_based_library():
    other = tiktoken.Encoding("check", pat_str=SPLIT, mergeable_ranks=ranks(), special_tokens={})
    encoder, rng = Encoder(ranks()), random.Random(2)
    parts = ["a", "aa", " ", "  ", "\n", "=", "é", "ß", "the", "中", "😀", "1", "'s", " ", "\x1c", "<|endoftext|>"]
    texts = ["", "x" * 5000, " " * 999] + ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(2000)]
    for text in texts:
        assert np.frombuffer(encoder.ids(text), "<u4").tolist() == other.encode_ordinary(text)


def test_round_trip_and_offsets_of_split_characters(spark):
    texts = ["日本語 and 😀😀", "", None, "plain words", "\U00013000 rare"]
    bpe = ByteBpe(spark)
    rows = (spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id int, text string, token_ids string")
            .select("text", bpe.encode(F.col("text")).alias("ids"), bpe.offsets(F.col("text")).alias("at")).collect())
    for row in rows:
        assert row.ids is not None and len(row.ids) == 4 * len(row.at.start)
        covered = {i for a, b in zip(row.at.start, row.at.end) for i in range(a, b)}
        assert covered == set(range(len(row.text or "")))
    decoded = spark.createDataFrame(rows).select("text", bpe.decode(F.col("ids")).alias("back")).collect()
    assert [bytes(r.back).decode() for r in decoded] == [t or "" for t in texts]


def test_documents_keep_their_rows(spark):
    docs = spark.createDataFrame([(1, "two words", 7), (1, "two words", 7), (2, None, 7)], "doc_id int, text string, n_tokens int")
    assert sorted(r.n_tokens for r in encode_documents(docs).collect()) == [0, 2, 2]
    assert encode_documents(docs.limit(0)).count() == 0


COUNTS = "doc_id long, source string, lang string, tokenizer string, n_tokens long"


def test_totals_follow_inserts_deletes_and_revisions(spark, scratch):
    totals = TokenTotals(spark, os.path.join(scratch, "totals"))
    assert totals.totals().count() == 0
    first = spark.createDataFrame([(1, "a", "en", "v1", 10), (2, "a", "en", "v1", 5), (3, None, "de", "v1", None),
                                   (3, None, "de", "v1", 2)], COUNTS)
    assert totals.commit("load", inserts(first))
    assert not totals.commit("load", inserts(first))  # sent again
    one, two = first.where("doc_id = 1"), first.where("doc_id = 2")
    totals.commit("leave", deletes(two))
    totals.commit("recount", revisions(one, one.withColumn("tokenizer", F.lit("v2")).withColumn("n_tokens", F.lit(8))))
    totals.commit("nothing", inserts(first.limit(0)))
    assert sorted(map(tuple, totals.totals().collect()), key=str) == [("a", "en", "v2", 1, 8), (None, "de", "v1", 2, 2)]


def test_a_broken_try_does_not_count(spark, scratch):
    totals = TokenTotals(spark, scratch)
    os.makedirs(os.path.join(scratch, "load", "0-broken"))
    docs = spark.createDataFrame([(1, "s", "en", "some words")], "doc_id long, source string, lang string, text string")
    assert totals.commit("load", inserts(count_tokens(docs, "v1")))
    assert [r.n_tokens for r in totals.totals().collect()] == [2]
