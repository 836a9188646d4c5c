"""Benchmark passages in training text, found with a suffix automaton of the test items."""

from __future__ import annotations

import math
import pickle
import re
import uuid
from functools import lru_cache

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caremarket.llm.columns import free_name
from caremarket.session import scratch_dir

#: Words are runs of digits, letters and non-ASCII characters, A-Z lower-cased.
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
                    for c in range(256))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Words of test items in one automaton, about: some 60 MB in each Python worker.
BLOCK_WORDS = 100_000
#: Windows of a test item in one piece; longer items are cut into pieces that overlap by a window less a word.
PIECE_WINDOWS = 1_000

RESULT = ("struct<n_words:bigint,n_hit:bigint,items:array<bigint>,"
          "runs:array<struct<first:int,last:int>>,kept_text:string>")


def words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_WORD_BYTES).split()


class ItemAutomaton:
    """Generalised suffix automaton of word sequences, for matching a stream of words.

    A window is ``window`` consecutive words of an item, or the whole item when
    it has fewer. At each word of a text the automaton gives the longest run
    ending there that occurs in some item, and so the windows ending there.
    """

    def __init__(self, items: list[tuple[int | None, list[bytes]]], window: int):
        self.window = window
        self.step: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, item in items:
            state = 0
            for word in item:
                state = self._extend(state, word)
        self._mark(items)

    def _add(self, length: int, step: dict[bytes, int], link: int) -> int:
        self.step.append(step)
        self.length.append(length)
        self.link.append(link)
        return len(self.link) - 1

    def _redirect(self, state: int, word: bytes, old: int | None, new: int) -> int:
        """Point ``word`` from a state and its suffixes to ``new`` while it leads to ``old``."""
        while state >= 0 and self.step[state].get(word) == old:
            self.step[state][word] = new
            state = self.link[state]
        return state

    def _suffix_state(self, state: int, word: bytes) -> int:
        """The state of exactly the run that ends in ``state`` plus ``word``, split off if need be."""
        target = self.step[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        split = self._add(self.length[state] + 1, dict(self.step[target]), self.link[target])
        self.link[target] = split
        self._redirect(state, word, target, split)
        return split

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.step[last]:
            return self._suffix_state(last, word)
        new = self._add(self.length[last] + 1, {}, 0)
        state = self._redirect(last, word, None, new)
        if state >= 0:
            self.link[new] = self._suffix_state(state, word)
        return new

    def _mark(self, items: list[tuple[int | None, list[bytes]]]) -> None:
        """Note for each state which items its window and its short items belong to."""
        n, size = len(self.link), self.window
        order = sorted(range(1, n), key=self.length.__getitem__)
        self.home = [0] * n  # the suffix state that holds runs of exactly one window
        for s in order:
            if self.length[s] >= size:
                self.home[s] = s if self.length[self.link[s]] < size else self.home[self.link[s]]
        self.items: dict[int, set] = {}
        self.short: list[tuple] = [()] * n  # (words, item) of whole items shorter than a window
        for item, sequence in items:
            state = 0
            for count, word in enumerate(sequence, 1):
                state = self.step[state][word]
                if count >= size:
                    self.items.setdefault(self.home[state], set()).add(item)
            if 0 < len(sequence) < size:
                self.short[state] += ((len(sequence), item),)
        for s in order:
            self.short[s] += self.short[self.link[s]]

    def match(self, text: list[bytes]) -> tuple[set, list[list[int]]]:
        """Items with windows in a text, and the runs [first word, last word] that windows cover."""
        step, link, length, short, size = self.step, self.link, self.length, self.short, self.window
        found, runs, state, run = set(), [], 0, 0
        for at, word in enumerate(text):
            following = step[state].get(word)
            while following is None and state:
                state = link[state]
                run = length[state]
                following = step[state].get(word)
            if following is None:
                continue
            state, run = following, run + 1
            if run >= size:
                found |= self.items[self.home[state]]
                _cover(runs, at - size + 1, at)
            for count, item in short[state]:
                if count <= run:
                    found.add(item)
                    _cover(runs, at - count + 1, at)
        return found, runs


def _cover(runs: list[list[int]], first: int, last: int) -> None:
    """Add a run of words that ends at or behind all others, merged with those it touches."""
    while runs and runs[-1][1] >= first - 1:
        first = min(first, runs.pop()[0])
    runs.append([first, last])


def _merged(runs: list[list[int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for first, last in sorted(runs, key=lambda r: r[1]):
        _cover(out, first, last)
    return out


def _without(text: str, runs: list[list[int]]) -> str:
    """The text less the characters from each run's first word to its last."""
    spans = [m.span() for m in _WORD.finditer(text)]
    parts, at = [], 0
    for first, last in runs:
        parts.append(text[at:spans[first][0]])
        at = spans[last][1]
    return "".join([*parts, text[at:]])


def _pieces(window: int):
    """A column function that cuts a text's words into pieces, each with the next ``PIECE_WINDOWS`` windows."""
    kind = pa.list_(pa.struct([("n", pa.int64()), ("words", pa.binary())]))

    @F.arrow_udf("array<struct<n:bigint,words:binary>>")
    def cut(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            sequence = words(text.as_py())
            starts = range(0, max(1, len(sequence) - window + 1), PIECE_WINDOWS) if sequence else ()
            parts = [sequence[at:at + PIECE_WINDOWS + window - 1] for at in starts]
            rows.append([{"n": len(part), "words": b" ".join(part)} for part in parts])
        return pa.array(rows, kind)
    return cut


def _write_automata(items: DataFrame, window: int, folder: str) -> list[str]:
    """Build the automata of (item, text) rows in tasks, one for each block of about ``BLOCK_WORDS`` words.

    Returns the files written, each with one automaton.
    """
    pieces = items.select("item", F.inline(_pieces(window)("text"))).distinct()
    total = pieces.agg(F.sum("n")).first()[0]
    if not total:
        return []

    def build(block: pa.Table) -> pa.Table:
        same: dict[bytes, bytes] = {}  # one object for each different word
        sequences = [[same.setdefault(word, word) for word in piece.split()] for piece in block["words"].to_pylist()]
        automaton = ItemAutomaton(list(zip(block["item"].to_pylist(), sequences)), window)
        return pa.table({"automaton": pa.array([pickle.dumps(automaton)], pa.binary())})

    block = F.pmod(F.xxhash64("item", "words"), F.lit(math.ceil(total / BLOCK_WORDS)))
    automata = pieces.withColumn("block", block).groupBy("block").applyInArrow(build, "automaton binary")
    automata.write.option("maxRecordsPerFile", 1).parquet(folder)
    return [f"{folder}/{name.rsplit('/', 1)[1]}" for name in items.sparkSession.read.parquet(folder).inputFiles()]


@lru_cache(maxsize=1)
def _load(name: str) -> list[ItemAutomaton]:
    """The automaton in a file sent to the executors; a worker keeps the last one. A file may be empty."""
    return [pickle.loads(a) for a in pq.ParquetFile(SparkFiles.get(name)).read()["automaton"].to_pylist()]


def _scanner(files: list[str], max_run: int, max_share: float):
    """A column function that matches texts with the automata in ``files``, one after another."""
    def report(text: str | None, items: set, runs: list[list[int]]) -> dict:
        n_words, hit = len(words(text)), sum(last - first + 1 for first, last in runs)
        over = runs if hit > max_share * n_words else [r for r in runs if r[1] - r[0] + 1 > max_run]
        return {"n_words": n_words, "n_hit": hit, "items": sorted(items - {None}),
                "runs": [{"first": a, "last": b} for a, b in runs],
                "kept_text": _without(text, over) if over else None}

    @F.arrow_udf(RESULT)
    def scan(texts: pa.Array) -> pa.Array:
        matches: list[tuple[set, list]] = [(set(), [])] * len(texts)
        for name in files:
            for automaton in _load(name):
                for at, text in enumerate(texts):
                    found, runs = automaton.match(words(text.as_py()))
                    if runs:
                        matches[at] = matches[at][0] | found, _merged(matches[at][1] + runs)
        kind = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.int64())),
                          ("runs", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
                          ("kept_text", pa.string())])
        return pa.array([report(text.as_py(), *match) for text, match in zip(texts, matches)], kind)
    return scan.asNondeterministic()  # so that a filter on the result doesn't scan the text again


def find_benchmark_text(documents: DataFrame, benchmark: DataFrame, text_col: str = "text",
                        item_id: str = "item_id", item_text: str = "text", window: int = 10,
                        max_run: int = 0, max_share: float = 1.0, into: str = "benchmark") -> DataFrame:
    """Add a struct column ``into`` that says where each text repeats test items.

    A word is hit when it lies in an occurrence of a window: ``window``
    consecutive words of an item, or all words of a shorter one. The struct has
    ``n_words``, ``n_hit``, ``items`` (ids of items with windows here), ``runs``
    (first and last word of each hit stretch) and ``kept_text``: the text less
    hit runs of more than ``max_run`` words, or less all of them when they make
    up more than ``max_share`` of its words; NULL when nothing is removed.

    NULL and empty texts have no words. Items without words have no windows,
    repeated items count once, and words of an item without an id are hit but
    it isn't listed. An existing column named ``into`` is replaced.

    The automata are built in tasks when this is called, each of about
    ``BLOCK_WORDS`` words, and written under the checkpoint folder. Every
    executor fetches the files once and keeps them while the application runs.
    The documents are read once, and a worker holds at most two automata.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col(item_id).cast("long").alias("item"), F.col(item_text).alias("text"))
    files = _write_automata(items, window, scratch_dir(spark, f"benchmark-{uuid.uuid4().hex}"))
    for file in files:
        spark.sparkContext.addFile(file)
    scan = _scanner([file.rsplit("/", 1)[1] for file in files], max_run, max_share)
    return documents.withColumn(into, scan(F.col(text_col)))


def remove_benchmark_text(documents: DataFrame, benchmark: DataFrame, text_col: str = "text",
                          window: int = 10, max_run: int = 0, max_share: float = 0.5) -> DataFrame:
    """The documents without benchmark passages; columns stay as they are.

    Hit runs longer than ``max_run`` words are cut from the text, and a document
    goes when hits make up more than ``max_share`` of its words. Other documents
    keep every character, and NULL and empty texts stay as they are. ``n_chars`` follows the text where the column exists.
    """
    into = free_name(documents, "found")
    found = find_benchmark_text(documents, benchmark, text_col, window=window, max_run=max_run, into=into)
    clean = found.where(F.col(f"{into}.n_hit") <= max_share * F.col(f"{into}.n_words"))
    changed: dict[str, Column] = {text_col: F.coalesce(f"{into}.kept_text", text_col)}
    if "n_chars" in documents.columns:
        changed["n_chars"] = F.when(F.col(f"{into}.kept_text").isNull(), F.col("n_chars")).otherwise(
            F.char_length(f"{into}.kept_text").cast(documents.schema["n_chars"].dataType))
    return clean.withColumns(changed).select(documents.columns)
