"""Text probabilities against a plain model that looks every n-gram up."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from caremarket.llm import language_model
from caremarket.llm.language_model import PRIOR, score_texts


def tokens(text):
    return [*(text or "").encode().lower().split(), b" "]


def plain_scores(rows, order):
    """(tokens, known ones, score of words alone, score) of each text, and the number of counted tokens."""
    counts = Counter(tuple(t[i:i + n]) for _, text, counted in rows if counted for t in [tokens(text)]
                     for n in range(1, order + 1) for i in range(len(t) - n + 1))
    words = [c for gram, c in counts.items() if len(gram) == 1]
    base = sum(words) + 0.5 * (len(words) + 1)

    def chance(context, word):
        if not context:
            return (counts[word,] + 0.5) / base
        prior, shorter = PRIOR[len(context) - 1], chance(context[1:], word)
        return (counts[context + (word,)] + prior * shorter) / (counts[context] + prior) if counts[context] else shorter
    out = []
    for _, text, _ in rows:
        t = tokens(text)
        out.append((len(t), sum(counts[w,] > 0 for w in t), sum(math.log10(chance((), w)) for w in t),
                    sum(math.log10(chance(tuple(t[max(0, i - order + 1):i]), w)) for i, w in enumerate(t))))
    return out, sum(words)


def made_up_rows():
    rng = random.Random(5)
    texts = [" ".join(rng.choice("abcdefgh") for _ in range(rng.randrange(300))) for _ in range(40)]
    texts += [None, "", " \t", "A b\x0bC", "unheard of words", "é ß a b", texts[0], "a b c " * 500]
    return [(i, t, i % 5 != 1) for i, t in enumerate(texts)]


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_equal_a_plain_model(spark, monkeypatch, order):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 3000)  # many blocks and tasks, also for few rows
    monkeypatch.setattr(language_model, "SHARD_BYTES", 5000)
    rows = made_up_rows()
    table = spark.createDataFrame(rows, "doc_id long, text string, block boolean").withColumn("score", F.lit("mine"))
    got = score_texts(table, F.col("block"), order=order).orderBy("doc_id").collect()
    want, total = plain_scores(rows, order)
    assert len(got) == len(rows) and {r.train_tokens for r in got} == {total}
    for row, (n, known, alone, score) in zip(got, want):
        assert (row.n_tokens, row.n_known) == (n, known)
        assert math.isclose(row.base_score, alone, rel_tol=1e-12) and math.isclose(row.score, score, rel_tol=1e-12)


def test_a_repeated_row_comes_back_and_nothing_counted_is_all_unknown(spark):
    rows = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None)], "doc_id long, text string")
    got = score_texts(rows, F.lit(None).cast("boolean")).collect()
    assert sorted((r.n_tokens, r.n_known, r.train_tokens, r.score) for r in got) == [(1, 0, 0, 0.0)] + [(3, 0, 0, 0.0)] * 2
    assert score_texts(rows.limit(0), F.lit(True)).collect() == []
