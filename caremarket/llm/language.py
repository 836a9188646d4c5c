"""Language of a text by unigram pieces, summed over every way to cut its words."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caremarket.llm.byte_bpe import default_ranks, read_ranks
from caremarket.llm.word_table import WordTable

#: A word is a letter and the letters and combining marks behind it; other characters say nothing about the language.
_WORDS = regex.compile(r"\p{L}[\p{L}\p{M}]*").findall
UNKNOWN = "und"
#: Words remembered by a worker, and bytes of a word up to which chances can't get too small for a plain number.
CACHED, WORD = 400_000, 48


def words(text: str | None) -> list[str]:
    return _WORDS((text or "").lower())


def spell(word: str) -> bytes:
    """A word's bytes behind a space."""
    return b" " + word.encode("utf-8", "replace")


@dataclass
class Pieces:
    """Pieces and a tree of their beginnings; beginning k + 1 follows the edge k, and 0 is empty."""

    names: list[bytes]
    edges: np.ndarray  # the beginning before the last byte, times 256, and that byte; ascending
    at: np.ndarray  # the piece that is this beginning, or -1

    @classmethod
    def of(cls, names: Iterable[bytes]) -> Pieces:
        names = sorted(set(names))
        starts = sorted({p[:n] for p in names for n in range(1, len(p) + 1)}, key=lambda s: (len(s), s))
        node = {b"": 0} | {s: k for k, s in enumerate(starts, 1)}
        place = {p: k for k, p in enumerate(names)}
        return cls(names, np.array([node[s[:-1]] * 256 + s[-1] for s in starts]), np.array([place.get(s, -1) for s in starts]))


def vocabulary(ranks: Iterable[bytes]) -> Pieces:
    """The public tokens a lower-cased word can hold, and every single byte."""
    usable = {t for t in ranks if t == t.lower() and b" " not in t[1:] and b"\0" not in t}
    return Pieces.of(usable | {bytes([b]) for b in range(1, 256)})


def _lattice(group: list[bytes], pieces: Pieces) -> dict[tuple[int, int], tuple[np.ndarray, np.ndarray]]:
    """For words of one length: the words with a piece from byte i to j, and the pieces."""
    size, found = len(group[0]), {}
    codes = np.frombuffer(b"".join(group), np.uint8).reshape(-1, size).T.astype(np.int64)
    for i in range(size):
        word, node = np.arange(len(group)), np.zeros(len(group), np.int64)
        for j in range(i + 1, size + 1):
            key = node * 256 + codes[j - 1][word]
            edge = np.minimum(np.searchsorted(pieces.edges, key), len(pieces.edges) - 1)
            known = pieces.edges[edge] == key
            word, edge = word[known], edge[known]
            if not len(word):
                break
            node, piece = edge + 1, pieces.at[edge]
            whole = piece >= 0
            if whole.any():
                found[i, j] = word[whole], piece[whole]
    return found


def _by_length(group: Iterable[bytes]) -> dict[int, list[bytes]]:
    out = defaultdict(list)
    for word in group:
        out[len(word)].append(word)
    return out


@dataclass
class LanguageModel:
    """Probability of every piece in every language."""

    names: list[str]
    pieces: Pieces
    chances: np.ndarray  # pieces x languages

    def forward(self, group: list[bytes], lattice: dict) -> list[np.ndarray]:
        """Chance of each start of the words, summed over all ways to cut it: place, word, language.

        For words of more than WORD bytes, these are logarithms.
        """
        size = len(group[0])
        times, plus, read, none, one = _numbers(size)
        total = [np.full((len(group), len(self.names)), none) for _ in range(size + 1)]
        total[0][:] = one
        for i, j in sorted(lattice, key=lambda place: place[1]):
            at, piece = lattice[i, j]
            total[j][at] = plus(total[j][at], times(total[i][at], read(self.chances[piece])))
        return total

    def word_scores(self, new: list[str]) -> np.ndarray:
        """Log chance of each word in each language."""
        spelt, chance = [spell(w) for w in new], {}
        for size, own in _by_length(set(spelt)).items():
            last = self.forward(own, _lattice(own, self.pieces))[-1]
            chance.update(zip(own, last if size > WORD else np.log(last)))
        return np.array([chance[w] for w in spelt])


def _numbers(size: int) -> tuple:
    """How to multiply, add and read chances of words of this size, with nought and one: as logarithms for long words."""
    if size > WORD:
        return np.add, np.logaddexp, np.log, -np.inf, 0.0
    return np.multiply, np.add, np.asarray, 0.0, 1.0


def _piece_chances(seen: Counter, pieces: Pieces, start: np.ndarray, rounds: int) -> np.ndarray:
    """Piece chances of one language from how often its words were seen."""
    model = LanguageModel([UNKNOWN], pieces, start[:, None])
    groups = [(own, _lattice(own, pieces), np.array([[seen[word]] for word in own], float))
              for own in _by_length(seen).values()]
    for _ in range(rounds):
        expected = np.full(len(pieces.names), 0.01)
        for own, lattice, often in groups:
            ahead = model.forward(own, lattice)
            times, plus, read, none, _ = _numbers(len(own[0]))
            logs = len(own[0]) > WORD
            behind = [np.full_like(a, none) for a in ahead]
            behind[-1][:] = np.log(often) - ahead[-1] if logs else often / ahead[-1]
            for i, j in sorted(lattice, key=lambda place: -place[0]):
                at, piece = lattice[i, j]
                rest = times(behind[j][at], read(model.chances[piece]))
                often_here = times(ahead[i][at], rest)[:, 0]
                np.add.at(expected, piece, np.exp(often_here) if logs else often_here)
                behind[i][at] = plus(behind[i][at], rest)
        model.chances = (expected / expected.sum())[:, None]
    return model.chances[:, 0]


def fit_languages(rows: Iterable[tuple[str | None, str]], pieces: Pieces, rounds: int = 3) -> LanguageModel:
    """Learn piece chances from (text, language) rows by expectation maximisation.

    Each round counts how often every piece is expected over all ways to cut
    the words of a language, by a forward and a backward sum. Every piece keeps
    a small chance in every language, so no word is impossible. Languages are
    learnt one after another, so memory doesn't grow with words times languages.
    """
    counts: dict[str, Counter] = defaultdict(Counter)
    for text, lang in rows:
        counts[lang].update(map(spell, words(text)))
    names = sorted(counts) or [UNKNOWN]
    size = np.array([len(p) for p in pieces.names], float)
    start = 16.0 ** -size  # longer pieces stand for more letters
    start /= start.sum()
    return LanguageModel(names, pieces, np.stack([_piece_chances(counts[lang], pieces, start, rounds) for lang in names], 1))


class _Reader:
    def __init__(self, model: LanguageModel):
        self.names = model.names
        self.table = WordTable(model.word_scores, len(model.names), CACHED)

    def predict(self, texts: list[list[str]]) -> Iterator[tuple[str, float]]:
        """Language and share of the chance for each text of a small batch."""
        self.table.learn(list(chain.from_iterable(texts)))
        for text in texts:
            if not text:
                yield UNKNOWN, 0.0
                continue
            score = self.table.rows(text).sum(0, dtype=np.float64)
            chance = np.exp(score - score.max())
            best = int(chance.argmax())
            yield self.names[best], float(chance[best] / chance.sum())


def detect_language(text: Column, model: LanguageModel, spark: SparkSession, together: int = 200) -> Column:
    """The likeliest language of each whole text and its share of the chance: struct<lang, score>.

    Texts that are NULL or hold no letter are ``und`` with score 0.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang:string,score:double>")
    def detect(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        reader = _Reader(shared.value)
        for batch in batches:
            found = []
            for at in range(0, len(batch), together):
                found += reader.predict([words(t.as_py()) for t in batch[at:at + together]])
            yield pa.StructArray.from_arrays([pa.array([lang for lang, _ in found], pa.string()),
                                              pa.array([score for _, score in found], pa.float64())], ["lang", "score"])
    return detect.asNondeterministic()(text)


def _training_texts(documents: DataFrame, sample: int) -> DataFrame:
    """The different texts of each language with the lowest hashes: all of them up to ``sample``, else some 5 % more at most.

    Hashes are counted in narrow steps by language, so that no task has to
    sort a whole language; texts are read again and only chosen ones move.
    """
    known = (documents.where("lang is not null and text is not null")
             .select("text", "lang", F.xxhash64("text").alias("code")))
    step = F.ceil(16 * F.log2(F.col("code") / 2.0 ** 64 + (0.5 + 2.0 ** -50)))  # each step ends 4.4 % above the one before
    steps = (known.select("lang", "code").distinct().groupBy("lang", step.alias("step"))
             .agg(F.count("*").alias("texts"), F.max("code").alias("last")))
    before = F.sum("texts").over(Window.partitionBy("lang").orderBy("step")) - F.col("texts")
    last = steps.withColumn("before", before).where(F.col("before") < sample).groupBy("lang").agg(F.max("last").alias("last"))
    return (known.join(F.broadcast(last), "lang").where("code <= last")
            .groupBy("lang", "code").agg(F.min("text").alias("text")).orderBy("lang", "code").select("text", "lang"))


def fit_on_documents(documents: DataFrame, sample: int = 2000, ranks_path: str | None = None) -> LanguageModel:
    """Fit on about ``sample`` different texts of every language, or on all where it has fewer.

    Every language with a labelled text is learnt, however rare it is. Texts
    are chosen by a hash, and copies count once.
    """
    with open(ranks_path or default_ranks(), "rb") as file:
        pieces = vocabulary(read_ranks(file.read()))
    return fit_languages(map(tuple, _training_texts(documents, sample).toLocalIterator()), pieces)
