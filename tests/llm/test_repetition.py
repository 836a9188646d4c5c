"""Periodic runs against a plain search of every period."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from caremarket.llm.repetition import find_repetition, periodic_runs


def plain_runs(words, shortest):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at + period - start >= max(shortest, 2 * period):
                found.setdefault((start, at + period), period)
            at += 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def samples(rng):
    yield [0] * 50
    a, b = "a", "ab"
    for _ in range(7):
        a, b = b, b + a
    yield list(map(ord, b))  # a Fibonacci word holds as many runs as words get
    for _ in range(400):
        words = []
        while len(words) < rng.randrange(70):
            words += [rng.randrange(3) for _ in range(rng.randint(1, 9))] * rng.randint(1, 5)
        yield words


@pytest.mark.parametrize("shortest", [2, 7, 12, 20])
def test_runs_equal_a_plain_search(shortest):
    for words in samples(random.Random(shortest)):
        got = zip(*(x.tolist() for x in periodic_runs(np.array(words, np.int64), shortest)))
        assert list(got) == plain_runs(words, shortest), words


def test_whole_texts_and_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(250_000))
    texts = [None, "", " \n ", "no repeats here", "x " * 12, "a  b\tc " * 4 + "d", "é à " * 6 + "é", long + " z" * 30, "x " * 12]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").withColumn("found", F.lit("mine"))
    got = [r.f for r in rows.select("id", find_repetition(F.col("text")).alias("f")).orderBy("id").collect()]
    assert [g.n_words for g in got] == [0, 0, 0, 3, 12, 13, 13, 250_030, 12]
    assert [[tuple(r) for r in g.runs] for g in got] == [
        [], [], [], [], [(0, 12, 1)], [(0, 12, 3)], [(0, 13, 2)], [(250_000, 30, 1)], [(0, 12, 1)]]
    assert [g.collapsed for g in got] == ["", "", "", "no repeats here", "x", "a b c d", "é à", long + " z", "x"]
    assert rows.limit(0).select(find_repetition(F.col("text"))).count() == 0
