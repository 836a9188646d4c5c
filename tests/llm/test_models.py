"""Classifiers on held-out made-up texts, and nearest neighbours against brute force."""

import random

import numpy as np
from pyspark.sql import functions as F

from caremarket.llm import language, toxicity
from caremarket.llm.byte_bpe import default_ranks, read_ranks
from caremarket.llm.graph_search import nearest_neighbours

# Made-up words: each language has syllables of its own, and insults share a stem.
SYLLABLES = {"aa": ["ka", "lo", "mi", "ta"], "bb": ["sch", "ung", "pfe", "ter"]}


def text(rng, lang, toxic=False, size=60):
    out = ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(size)]
    if toxic:
        out[rng.randrange(size)] = "grumpf" + rng.choice(["", "e", "en", "ing"])
    return " ".join(out)


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(text(rng, lang, y), lang, int(y)) for lang in SYLLABLES for y in (True, False) for _ in range(60)]
    model = toxicity.fit_toxicity(rows)
    held = [(text(rng, lang, y, size), int(y)) for lang in SYLLABLES for y in (True, False) for size in (3, 60, 40_000)]
    docs = spark.createDataFrame(held + [(None, 0), ("", 0), ("...", 0)], "text string, score int")
    scored = docs.withColumn("found", toxicity.toxicity_score(F.col("text"), model, spark)).collect()
    assert [int(r.found >= toxicity.CUT) for r in scored] == [r.score for r in scored]
    assert all(0 <= r.found <= 1 for r in scored)


def test_toxicity_without_examples_rejects_nothing(spark):
    docs = spark.createDataFrame([(1, "words", "en"), (2, None, None)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(1, 0), (None, 1), (5, None)], "doc_id long, toxic int")
    model = toxicity.fit_on_documents(docs, labels)
    scores = docs.select(toxicity.toxicity_score(F.col("text"), model, spark)).collect()
    assert len(scores) == 2 and all(s[0] < toxicity.CUT for s in scores)


def test_forward_sum_equals_all_segmentations():
    with open(default_ranks(), "rb") as file:
        pieces = language.vocabulary(read_ranks(file.read()))
    model = language.fit_languages([("kalo mita", "aa"), ("schung pfeter", "bb")], pieces)
    chance = dict(zip(pieces.names, model.chances))
    assert max(map(len, pieces.names)) > 8

    def total(word):
        sums = [np.ones(2)]
        for end in range(1, len(word) + 1):
            sums.append(sum((chance[word[at:end]] * sums[at] for at in range(end) if word[at:end] in chance), np.zeros(2)))
        return sums[-1]
    for word in ("kalo", "schß", "x", "international", "straßenbahn" * 6, "ภาษาไทย" * 4):
        assert np.allclose(model.word_scores([word])[0], np.log(total(b" " + word.encode())))


def test_language_on_held_out_texts(spark):
    rng = random.Random(4)
    train = [(i, text(rng, lang), lang) for i, lang in enumerate(["aa", "bb"] * 20)] + [(99, "kalo", None), (98, None, "aa")]
    docs = spark.createDataFrame(train, "doc_id long, text string, lang string")
    model = language.fit_on_documents(docs)
    rows = [(text(rng, lang, size=size), lang) for lang in SYLLABLES for size in (2, 50)]
    rows += [("ka" * 5000, "aa"), (None, "und"), ("", "und"), ("12 - 34!", "und"), ("½ ² Ⅷ ① \u0301", "und")]
    found = (spark.createDataFrame(rows, "text string, lang string")
             .withColumn("found", language.detect_language(F.col("text"), model, spark)).collect())
    assert [r.found.lang for r in found] == [r.lang for r in found]
    assert all(0 <= r.found.score <= 1 for r in found)
    none = language.fit_on_documents(docs.limit(0))
    assert docs.select(language.detect_language(F.col("text"), none, spark)["lang"]).distinct().count() == 1


def test_rare_languages_are_learnt(spark):
    rng = random.Random(5)
    rows = [(text(rng, "aa"), "aa") for _ in range(600)] + [(text(rng, "bb"), "bb") for _ in range(2)]
    docs = spark.createDataFrame(rows + rows[:9], "text string, lang string")
    chosen = [r.lang for r in language._training_texts(docs, 20).collect()]
    assert 20 <= chosen.count("aa") <= 25 and chosen.count("bb") == 2
    model = language.fit_on_documents(docs, sample=20)
    held = spark.createDataFrame([(text(rng, lang), lang) for lang in SYLLABLES], "text string, lang string")
    found = held.select("lang", language.detect_language(F.col("text"), model, spark)["lang"].alias("found")).collect()
    assert model.names == ["aa", "bb"] and all(r.found == r.lang for r in found)


def exact(rows, query, k):
    scores = [(-float(np.dot(rows[query], v)), i) for i, v in rows.items() if i != query]
    return [i for _, i in sorted(scores)[:k]]


def test_neighbours_reach_brute_force(spark):
    rng = np.random.default_rng(6)
    rows = {i: rng.normal(size=12) * rng.uniform(0.5, 2) for i in range(900)}
    table = spark.createDataFrame([(i, v.tolist()) for i, v in rows.items()], "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=10, shard_rows=300).toPandas()
    groups = found.sort_values("rank").groupby("query_id").vec_id.apply(list)
    assert len(groups) == 45
    assert np.mean([len(set(groups[q]) & set(exact(rows, q, 10))) / 10 for q in groups.index]) >= 0.9


def test_neighbours_with_ties_and_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(i, [1.0, 0.0]) for i in range(60, 0, -1)] + [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (100, [0.5, 0.5])]
    rows += [(200, None), (201, []), (202, [0.0, 0.0]), (203, [nan, 1.0]), (204, [inf, 1.0]), (205, [None, 1.0]),
             (None, [1.0, 1.0]), (300, [1.0, 2.0, 3.0]), (301, [1.0, 0.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, F.col("vec_id").isin(0, 3, 200, 300), k=5).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r["rank"], r.vec_id) for r in found] == [
        (0, 1, 1), (0, 2, 2), (0, 3, 3), (0, 4, 4), (0, 5, 5),
        (3, 1, 0), (3, 2, 1), (3, 3, 2), (3, 4, 4), (3, 5, 5), (300, 1, 301)]
    assert nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_combining_marks_stay_in_their_words():
    assert language.words("हिन्दी भाषा, ภาษาไทย: n\u0303a 3") == ["हिन्दी", "भाषा", "ภาษาไทย", "n\u0303a"]
