"""Toxic text: a small convolutional network over hashed words, trained in numpy."""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caremarket.llm.word_table import WordTable

_WORDS = re.compile(r"[^\W_]+").findall
#: Rows of the embedding table, numbers in a row, filters of each width, and filter widths in words.
BUCKETS, DIM, FILTERS, WIDTHS = 1 << 15, 12, 8, (1, 2, 3)
#: Hashed features of a word: itself and its first 3, 4 and 5 bytes, so that inflected forms meet.
FEATURES = 4
#: The score at which a text counts as toxic, in every language.
CUT = 0.7
#: Fewest rows kept back of either class that give a language a threshold of its own.
CALIBRATING = 10
#: Words of a text scored at once.
BLOCK = 1 << 15


def words(text: str | None) -> list[str]:
    return _WORDS((text or "").lower())


def word_features(word: str) -> tuple[int, ...]:
    code = word.encode("utf-8", "replace")
    return (zlib.crc32(code) % BUCKETS, zlib.crc32(code[:3], 3) % BUCKETS,
            zlib.crc32(code[:4], 4) % BUCKETS, zlib.crc32(code[:5], 5) % BUCKETS)


@dataclass
class ToxicityModel:
    """Weights of the network, the words of each language and its threshold."""

    embedding: np.ndarray  # BUCKETS x DIM
    filters: list[np.ndarray]  # for each width: width x DIM x FILTERS
    bias: np.ndarray  # one for each filter of each width
    out: np.ndarray
    out_bias: float
    languages: np.ndarray  # BUCKETS x languages: log share of a word among each language's words
    thresholds: np.ndarray  # for each language, in log-odds

    def projected(self, features: np.ndarray) -> np.ndarray:
        """What words (n x FEATURES) add to every filter at every place, then to each language."""
        vectors = self.embedding[features].sum(1)
        parts = [vectors @ f[place] for f in self.filters for place in range(len(f))]
        return np.hstack([*parts, self.languages[features[:, 0]]]).astype(np.float32)

    def pooled(self, rows: np.ndarray) -> np.ndarray:
        """Largest response of each filter over the projected words of a text; 0 where none is positive."""
        found, at = [], 0
        for width in WIDTHS:
            if len(rows) >= width:
                total = sum(rows[place:len(rows) - width + 1 + place, at + place * FILTERS:at + (place + 1) * FILTERS]
                            for place in range(width))
                found.append(total.max(0))
            else:
                found.append(np.full(FILTERS, -np.inf, np.float32))
            at += width * FILTERS
        return np.maximum(np.concatenate(found) + self.bias, 0)

    def score(self, pooled: np.ndarray, language: np.ndarray) -> float:
        """0 to 1; the threshold of the text's likeliest language lies at CUT."""
        odds = float(pooled @ self.out) + self.out_bias
        odds += math.log(CUT / (1 - CUT)) - float(self.thresholds[int(language.argmax())])
        return 1 / (1 + math.exp(-max(-60.0, min(60.0, odds))))


class _Scorer:
    def __init__(self, model: ToxicityModel):
        self.model = model
        self.table = WordTable(lambda new: model.projected(np.array([word_features(w) for w in new])),
                               sum(WIDTHS) * FILTERS + len(model.thresholds))

    def score(self, text: str | None) -> float:
        sequence = words(text)
        n = len(self.model.thresholds)
        pooled, language = np.zeros(len(self.model.bias)), np.zeros(n)
        for at in range(0, len(sequence), BLOCK):  # blocks overlap by the widest filter less one word
            block = sequence[max(0, at - max(WIDTHS) + 1):at + BLOCK]
            self.table.learn(block)
            rows = self.table.rows(block)
            pooled = np.maximum(pooled, self.model.pooled(rows))
            language += rows[:, -n:].sum(0, dtype=np.float64)
        return self.model.score(pooled, language)


def toxicity_score(text: Column, model: ToxicityModel, spark) -> Column:
    """Score of each whole text, 0 to 1; from CUT on it is toxic. NULL and empty texts score as no words."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = _Scorer(shared.value)
        for batch in batches:
            yield pa.array([scorer.score(t.as_py()) for t in batch], pa.float64())
    return score.asNondeterministic()(text)


def training_rows(documents: DataFrame, labels: DataFrame, sample: int = 1500) -> DataFrame:
    """At most ``sample`` toxic and ``sample`` other labelled documents: text, lang, toxic.

    Chosen by a hash of the id from all labelled rows, so any run takes the
    same ones. The labels are cut down first: only chosen texts are read on.
    """
    labelled = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic").distinct()
    order = [F.xxhash64("doc_id"), "doc_id"]
    chosen = (labelled.where("toxic = 1").orderBy(*order).limit(sample)
              .unionByName(labelled.where("toxic = 0").orderBy(*order).limit(sample)))
    return documents.select("doc_id", "text", "lang").join(chosen, "doc_id").select("doc_id", "text", "lang", "toxic")


def fit_toxicity(rows: list[tuple[str | None, str | None, int]], epochs: int = 2, seed: int = 7) -> ToxicityModel:
    """Train on (text, language, 0 or 1) rows, a bounded sample.

    A fifth of the rows is kept back to set each language's threshold, halfway
    between the scores that part the two classes with the fewest errors; languages
    with few such rows take the one of all rows together. The
    language only groups training rows: scoring infers it from the words.
    Without rows of both classes, every text scores under CUT.
    """
    rng = np.random.default_rng(seed)
    texts = [np.array([word_features(w) for w in words(t)], np.int32).reshape(-1, FEATURES) for t, _, _ in rows]
    toxic = np.array([y for *_, y in rows], np.float64)
    names = sorted({lang or "" for _, lang, _ in rows}) or [""]
    of = np.array([names.index(lang or "") for _, lang, _ in rows], int)
    counts = np.full((BUCKETS, len(names)), 0.1)
    for features, lang in zip(texts, of):
        np.add.at(counts[:, lang], features[:, 0], 1)
    n = FILTERS * len(WIDTHS)
    if len(set(toxic)) < 2:
        return ToxicityModel(np.zeros((BUCKETS, DIM)), [np.zeros((w, DIM, FILTERS)) for w in WIDTHS], np.zeros(n),
                             np.zeros(n), 0.0, np.log(counts / counts.sum(0)), np.full(len(names), 5.0))
    model = ToxicityModel(
        _first_embedding(texts, toxic, rng), [rng.normal(0, 0.3, (w, DIM, FILTERS)) for w in WIDTHS], np.zeros(n),
        rng.normal(0, 0.3, n), 0.0, np.log(counts / counts.sum(0)), np.zeros(len(names)))
    for filters in model.filters:
        filters[:, 0] = np.abs(filters[:, 0])
    np.abs(model.out, out=model.out)
    order = rng.permutation(len(texts))
    held, learned = order[:len(order) // 5], order[len(order) // 5:]
    weight = np.where(toxic == 1, 0.5 / max(toxic.mean(), 1e-9), 0.5 / max(1 - toxic.mean(), 1e-9))
    _train(model, texts, toxic, weight, learned, epochs, rng)
    model.embedding = model.embedding.astype(np.float32)
    odds = np.array([float(_pool(model, texts[i])[0] @ model.out) + model.out_bias for i in held])
    overall = _threshold(odds, toxic[held], 0.0)
    for lang in range(len(names)):
        own = of[held] == lang
        enough = min(np.sum(toxic[held][own] == y) for y in (0, 1)) >= CALIBRATING
        model.thresholds[lang] = _threshold(odds[own], toxic[held][own], overall) if enough else overall
    return model


def _first_embedding(texts: list[np.ndarray], toxic: np.ndarray, rng) -> np.ndarray:
    """Small random vectors whose first number says how much likelier toxic texts have the feature."""
    seen = np.zeros((2, BUCKETS))
    for features, y in zip(texts, toxic):
        seen[int(y), np.unique(features)] += 1
    share, doubt = toxic.mean(), 4  # a feature starts as if seen in so many texts of the usual mix
    of = (seen[1] + doubt * share) / (seen.sum(0) + doubt)
    vectors = rng.normal(0, 0.05, (BUCKETS, DIM))
    vectors[:, 0] = (np.log(of / (1 - of)) - math.log(share / (1 - share))) / FEATURES
    return vectors


def _threshold(odds: np.ndarray, toxic: np.ndarray, default: float) -> float:
    """The middle of the widest gap among cuts with the fewest errors."""
    if len(set(toxic)) < 2:
        return default
    order = np.argsort(odds)
    odds, toxic = odds[order], toxic[order]
    errors = np.cumsum(toxic)[:-1] + np.cumsum((1 - toxic)[::-1])[::-1][1:]
    gaps = np.where(errors == errors.min(), np.diff(odds), -1)
    best = int(gaps.argmax())
    return float(odds[best] + odds[best + 1]) / 2


def _pool(model: ToxicityModel, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pooled responses, the place where each filter responds most, and the word vectors."""
    vectors = model.embedding[features].sum(1)
    found, places = [], []
    for filters in model.filters:
        width = len(filters)
        padded = vectors if len(vectors) >= width else np.vstack([vectors, np.zeros((width - len(vectors), DIM))])
        total = sum(padded[k:len(padded) - width + 1 + k] @ filters[k] for k in range(width))
        places.append(total.argmax(0))
        found.append(total.max(0))
    return np.maximum(np.concatenate(found) + model.bias, 0), np.concatenate(places), vectors


def _train(model, texts, toxic, weight, learned, epochs, rng) -> None:
    """Adagrad, one text at a time; only the words where a filter peaks get a gradient."""
    sums = {name: np.full_like(getattr(model, name), 1e-2) for name in ("embedding", "bias", "out")}
    filter_sums = [np.full_like(f, 1e-2) for f in model.filters]

    def update(values, squares, at, gradient, rate=0.05):
        squares[at] += gradient ** 2
        values[at] -= rate * gradient / np.sqrt(squares[at])

    for _ in range(epochs):
        for i in rng.permutation(learned):
            features = texts[i]
            if not len(features):
                continue
            pooled, places, vectors = _pool(model, features)
            odds = max(-30.0, min(30.0, float(pooled @ model.out) + model.out_bias))
            error = weight[i] * (1 / (1 + math.exp(-odds)) - toxic[i])
            back = np.where(pooled > 0, error * model.out, 0)
            update(model.out, sums["out"], slice(None), error * pooled)
            model.out_bias -= 0.02 * error
            update(model.bias, sums["bias"], slice(None), back)
            for k, filters in enumerate(model.filters):
                own = slice(k * FILTERS, (k + 1) * FILTERS)
                for place in range(len(filters)):
                    at = places[own] + place
                    inside = (at < len(features)) & (back[own] != 0)
                    if not inside.any():
                        continue
                    columns, at = np.flatnonzero(inside), at[inside]
                    grown = back[own][inside]
                    change = grown[:, None] * filters[place][:, columns].T
                    step = np.zeros_like(filters[place])
                    step[:, columns] = (vectors[at] * grown[:, None]).T
                    update(filters, filter_sums[k], place, step)
                    for feature in range(FEATURES):
                        update(model.embedding, sums["embedding"], features[at, feature], change)


def fit_on_documents(documents: DataFrame, labels: DataFrame, sample: int = 1500) -> ToxicityModel:
    """Fit on at most twice ``sample`` labelled documents, a bounded set that the driver can hold."""
    rows = training_rows(documents, labels, sample).toPandas().sort_values(["doc_id", "text"], na_position="first")
    return fit_toxicity([(t, lang, int(y)) for t, lang, y in zip(rows.text, rows.lang, rows.toxic)])
