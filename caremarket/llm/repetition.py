"""Stretches of text that repeat with a period, found with a dictionary of basic factors."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words of short texts looked at together; a longer text is looked at alone.
TOGETHER = 200_000

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
RESULT = pa.struct([("n_words", pa.int64()), ("runs", pa.list_(RUN)), ("collapsed", pa.string())])


class Factors:
    """Names for all stretches of 1, 2, 4, 8, ... words that occur more than once.

    ``names[k][i]`` is the name of the 2**k words from word i: equal for equal
    stretches, and -1 for one that occurs only there. A longer stretch can only
    repeat where both its halves do, so ordinary text has few names beyond the
    first levels. Takes 4 bytes a word and level.
    """

    def __init__(self, words: np.ndarray):
        self.size = len(words)
        self.names = [self._named(np.arange(self.size), words)]
        while (last := self.names[-1]).max(initial=-1) >= 0:
            half = 1 << (len(self.names) - 1)
            at = np.flatnonzero((last[:-1] >= 0)[:max(0, self.size - half)] & (last[half:-1] >= 0))
            self.names.append(self._named(at, last[at].astype(np.int64) * self.size + last[at + half]))
        self.names.pop()

    def _named(self, at: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Names of the stretches that start at the words ``at``; the place behind the last word has none."""
        out = np.full(self.size + 1, -1, np.int32)
        if len(at):
            _, name, count = np.unique(keys, return_inverse=True, return_counts=True)
            out[at] = np.where(count[name] > 1, name, -1)
        return out

    def extend(self, at: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The longest stretches around words ``at`` that keep a period: first word, and the word behind the last."""
        first, last = at.copy(), at.copy()
        for level in range(len(self.names) - 1, -1, -1):
            names, step = self.names[level], 1 << level
            here = names[last]
            last += step * ((here >= 0) & (here == names[np.minimum(last + period, self.size)]))
            here = names[np.maximum(first - step, 0)]
            first -= step * ((first >= step) & (here >= 0) & (here == names[np.maximum(first - step, 0) + period]))
        return first, last + period


def _proposals(names: np.ndarray, size: int, least: bool) -> tuple[np.ndarray, np.ndarray]:
    """(word, period) wherever a stretch of ``size`` words comes again within twice its length.

    Occurrences at most half the length apart form an arithmetic progression,
    whose step is a period that shorter stretches have proposed already (the
    ``least`` length has to propose it too). Between two progressions, the
    distances from any member of one to the near end of the other are all there are.
    """
    at = np.flatnonzero(names >= 0)
    at = at[np.argsort(names[at], kind="stable")]
    name, gap = names[at], np.diff(at)
    near = (name[1:] == name[:-1]) & (gap <= size // 2)
    group = np.concatenate([[0], np.cumsum(~near)])
    first = np.flatnonzero(np.concatenate([[True], ~near]))
    last = np.concatenate([first[1:], [len(at)]]) - 1
    found = [(at[:-1][near], gap[near])] if least else []
    for ahead in range(1, 5):  # progressions start over half the length apart
        mine = np.flatnonzero(group + ahead < len(first))
        other = first[group[mine] + ahead]
        mine, other = mine[name[mine] == name[other]], other[name[mine] == name[other]]
        found.append((at[mine], at[other] - at[mine]))
        mine = np.flatnonzero(group >= ahead)
        other = last[group[mine] - ahead]
        mine, other = mine[name[mine] == name[other]], other[name[mine] == name[other]]
        found.append((at[other], at[mine] - at[other]))
    word, period = (np.concatenate(c) for c in zip(*found))
    fits = (period < 2 * size) & ((period >= size) | least)
    return word[fits], period[fits]


def periodic_runs(words: np.ndarray, shortest: int = 12) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All maximal stretches with a period that fits in twice: start, length and smallest period.

    ``words`` are numbers that stand for words. Only stretches of ``shortest``
    words or more count. Sorted by start, then period. Takes time in proportion
    to the number of words times its logarithm, however often they repeat.
    """
    factors = Factors(words)
    least = ((shortest + 1) // 2).bit_length() - 1
    keys = [np.empty(0, np.int64)]
    for level in range(max(least, 0), len(factors.names)):
        word, period = _proposals(factors.names[level], 1 << level, level == max(least, 0))
        keys.append(np.unique(period * len(words) + word))
    key = np.unique(np.concatenate(keys))
    key = key[np.diff(key, prepend=-2) != 1]  # neighbouring words with one period lie in one stretch
    period, at = np.divmod(key, max(len(words), 1))
    start, end = factors.extend(at, period)
    long = end - start >= np.maximum(shortest, 2 * period)
    start, end, period = start[long], end[long], period[long]
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    smallest = (np.diff(start, prepend=-1) != 0) | (np.diff(end, prepend=-1) != 0)
    start, end, period = start[smallest], end[smallest], period[smallest]
    order = np.lexsort((period, start))
    return start[order], (end - start)[order], period[order]


def _examine(texts: list[list[bytes]], shortest: int) -> Iterator[dict]:
    """Runs and collapsed text of a few texts, given as words."""
    known: dict[bytes, int] = {}
    ends = np.cumsum([len(t) + 1 for t in texts])
    codes = np.empty(ends[-1], np.int64)
    for number, (text, end) in enumerate(zip(texts, ends)):  # the place behind a text holds a word of its own
        codes[end - len(text) - 1:end - 1] = [known.setdefault(w, len(known)) for w in text]
        codes[end - 1] = -1 - number
    place = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))
    start, length, period = periodic_runs(np.where(codes < 0, codes, codes * len(texts) + place), shortest)
    again = np.zeros(len(codes) + 1, np.int64)
    np.add.at(again, start + period, 1)
    np.add.at(again, start + length, -1)
    kept = np.cumsum(again) == 0
    bounds = np.searchsorted(start, np.concatenate([[0], ends]))
    for number, text in enumerate(texts):
        first, own = ends[number] - len(text) - 1, slice(bounds[number], bounds[number + 1])
        runs = [{"start": s, "length": n, "period": p} for s, n, p in
                zip((start[own] - first).tolist(), length[own].tolist(), period[own].tolist())]
        words = compress(text, kept[first:first + len(text)].tolist()) if runs else text
        yield {"n_words": len(text), "runs": runs, "collapsed": b" ".join(words).decode("utf-8", "replace")}


def _together(texts: Iterator[list[bytes]]) -> Iterator[list[list[bytes]]]:
    held, size = [], 0
    for text in texts:
        if held and size + len(text) > TOGETHER:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text) + 1
    if held:
        yield held


def find_repetition(text: Column, shortest: int = 12) -> Column:
    """Periodic stretches of each whole text: struct<n_words, runs, collapsed>.

    Words are what white space parts, compared exactly. A run is a stretch of at
    least ``shortest`` words that some period fits into twice and that neither
    neighbour continues; each has ``start`` (word number from 0), ``length`` and
    the smallest ``period``, sorted by start, then period. ``collapsed`` is the
    text with the first period of each run only, words joined by one space.
    NULL, empty and blank texts have no words, no runs and collapse to "".
    """
    @F.arrow_udf("struct<n_words:bigint,runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            words = ((t.as_py() or "").encode("utf-8", "replace").split() for t in batch)
            yield pa.array(chain.from_iterable(_examine(few, shortest) for few in _together(words)), RESULT)
    return find.asNondeterministic()(text)  # so that each text is examined once, however often the result is read
