"""Log-probability of texts under an n-gram model of a corpus, whatever the model's size.

The model is never in one place. Texts are dealt into blocks; each block asks for
the counts of its own n-grams, gets them from the tasks that add them up over the
corpus, and compiles just those into a backoff automaton that reads its texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

#: Bytes of text in a block, and of text whose n-grams one task adds up, on average.
BLOCK_BYTES, SHARD_BYTES = 4_000_000, 8_000_000
#: How many tokens the shorter context's opinion weighs, for n-grams of 2 words, 3 words and so on.
PRIOR = (500.0, 30.0, 10.0, 5.0)
#: The token behind the last word; no word holds a space.
END = " "

REQUEST = "shard int, block int, keys binary, counts binary"
ANSWER = "block int, shard int, counts binary"


def token_keys(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all tokens of some texts, and how many each text has.

    Tokens are the words between white space with A-Z lower-cased, then one end.
    """
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    words = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    lengths, words = pc.list_value_length(words).to_numpy(), words.flatten().dictionary_encode()
    different = words.dictionary.to_pylist()
    keys = np.fromiter(map(xxhash.xxh64_intdigest, different), np.uint64, len(different))
    codes = words.indices.to_numpy()
    if "" in different:  # white space at the ends of a text
        real = codes != different.index("")
        lengths = np.bincount(np.repeat(np.arange(len(lengths)), lengths)[real], minlength=len(lengths))
        codes = codes[real]
    sizes = lengths.astype(np.int64) + 1
    out, word = np.full(sizes.sum(), xxhash.xxh64_intdigest(END), np.uint64), np.ones(sizes.sum(), bool)
    word[np.cumsum(sizes) - 1] = False
    out[word] = keys[codes]
    return out, sizes


def _longer(context: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Keys of n-grams from those of all words but the last and of the last word."""
    mixed = (context ^ (context >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + last
    return (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


class Grams:
    """The n-grams of some texts, up to ``order`` words.

    ``keys[n - 1]`` has the key of the n-gram that ends at each token; 0 where the text has fewer tokens so far.
    Words have the lowest eighth of all keys to themselves, with 61 bits; longer n-grams have ``bits`` bits.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray, order: int, bits: int = 64):
        words, self.sizes = token_keys(texts)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.keys, last = [words >> np.uint64(3)], words
        for n in range(2, order + 1):
            longer = np.zeros_like(words)
            longer[1:] = _longer(last[:-1], words[1:])
            key = longer - (longer >> np.uint64(3)) + np.uint64(1 << 61) >> np.uint64(64 - bits) << np.uint64(64 - bits)
            for place in range(n - 1):
                key[(self.starts + place)[self.sizes > place]] = 0
            self.keys.append(key)
            last = longer

    def numbered(self) -> tuple[np.ndarray, np.ndarray]:
        """All different keys, ascending, and the place among them of each of ``keys``: n - 1 x token."""
        keys, number = np.unique(np.concatenate(self.keys), return_inverse=True)
        return keys, number.reshape(len(self.keys), -1)

    def counts(self, counted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All different keys, ascending, and how often each occurs in the texts marked in ``counted``."""
        keys, number = self.numbered()
        return keys, np.bincount(number[:, np.repeat(counted, self.sizes)].ravel(), minlength=len(keys))


def _pack(numbers: np.ndarray) -> bytes:
    """64-bit numbers, compressed with their first bytes together, then the second ones and so on."""
    return zstandard.compress(np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T), 1)


def _unpack(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1).T).view("<u8").ravel()


@dataclass
class Automaton:
    """A backoff model of some texts' n-grams; state 0 is the empty context.

    Every known n-gram is an arc, from the state of all its words but the last
    to the longest context that it ends with. Where a state has no arc for a
    word, its failure arc leads to the next shorter context at the price of a
    backoff weight. The empty context has an arc for every word.
    """

    arcs: np.ndarray  # n - 1 x token: the arc of the n-gram that ends there, or -1
    chance: np.ndarray  # of each arc, log10
    target: np.ndarray  # of each arc: a state
    words: np.ndarray  # of each state: how many words its context has
    shorter: np.ndarray  # of each state: where its failure arc leads
    weight: np.ndarray  # of each state: the price of that, log10

    def read(self, sizes: np.ndarray, piece: int = 64) -> np.ndarray:
        """Log10 probability of each text, read from left to right; ``sizes`` has their tokens.

        All texts move on together, a token at a time. Long ones are cut into
        pieces; a piece starts a few tokens early, which gives it its state but
        no chance, for a state never holds more than the last words.
        """
        starts = np.cumsum(sizes) - sizes
        pieces = -(-sizes // piece)
        text = np.repeat(np.arange(len(sizes)), pieces)
        first = starts[text] + piece * (np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
        end = np.minimum(first + piece, (starts + sizes)[text])
        at = np.maximum(first - len(self.arcs) + 1, starts[text])
        state, total = np.zeros(len(text), np.int64), np.zeros(len(text))
        while len(going := np.flatnonzero(at < end)):
            now, here = state[going], at[going]
            cost = np.zeros(len(going))
            while len(failed := np.flatnonzero(self.arcs[self.words[now], here] < 0)):
                cost[failed] += self.weight[now[failed]]
                now[failed] = self.shorter[now[failed]]
            arc = self.arcs[self.words[now], here]
            total[going] += np.where(here >= first[going], cost + self.chance[arc], 0)
            state[going] = self.target[arc]
            at[going] += 1
        return np.bincount(text, total, len(sizes))


def compile_automaton(grams: Grams, counts: np.ndarray, total: int, distinct: int,
                      prior: tuple[float, ...] = PRIOR) -> Automaton:
    """The automaton of those n-grams of some texts that the corpus holds.

    ``counts`` are the corpus counts of all different keys that the texts have, in a corpus of
    ``total`` tokens with ``distinct`` different ones. A word alone has the chance
    (count + 0.5) / (total + 0.5 x (distinct + 1)); behind a context, the chance behind
    the shorter context counts like ``prior`` further tokens: (count + prior x shorter) /
    (context's count + prior).
    """
    base = total + 0.5 * (distinct + 1)
    chance, target, state = np.zeros(len(counts)), np.zeros(len(counts), np.int64), np.zeros(len(counts), np.int64)
    words, shorter, weight, arcs = [np.zeros(1, np.int64)], [np.zeros(1, np.int64)], [np.zeros(1)], []
    states = 1
    for n, (key, number) in enumerate(zip(grams.keys, grams.numbered()[1]), 1):
        if n > 1:
            number[(counts[number] == 0) | (key == 0)] = -1
        arcs.append(number)
        end = np.full(len(counts) + 1, -1)  # a token where each n-gram ends; the last place takes those without
        end[number] = np.arange(len(number))
        own = np.flatnonzero(end[:-1] >= 0)
        if n == 1:
            chance[own] = (counts[own] + 0.5) / base
            suffix = np.zeros(len(own), np.int64)
        else:
            before, after = arcs[-2][end[own] - 1], arcs[-2][end[own]]
            chance[own] = (counts[own] + prior[n - 2] * chance[after]) / (counts[before] + prior[n - 2])
            suffix = state[after]
        target[own] = suffix
        if n < len(grams.keys):
            seen = counts[own] > 0
            state[own[seen]] = target[own[seen]] = states + np.arange(seen.sum())
            words.append(np.full(seen.sum(), n))
            shorter.append(suffix[seen])
            weight.append(np.log10(prior[n - 1] / (counts[own[seen]] + prior[n - 1])))
            states += seen.sum()
    return Automaton(np.stack(arcs), np.log10(np.maximum(chance, 1e-300)), target,
                     *(np.concatenate(c) for c in (words, shorter, weight)))


def _dealt(keys: np.ndarray, counts: np.ndarray, shards: int) -> dict[str, pa.Array]:
    """Ascending keys and their counts, cut by the task that adds them up."""
    bounds = np.searchsorted((keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32), np.arange(shards + 1))
    used = np.flatnonzero(np.diff(bounds))
    parts = [slice(bounds[s], bounds[s + 1]) for s in used]
    return {"shard": pa.array(used, pa.int32()),
            "keys": pa.array([_pack(np.diff(keys[p], prepend=np.uint64(0))) for p in parts], pa.binary()),
            "counts": pa.array([_pack(counts[p]) for p in parts], pa.binary())}


def _added_up(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The counts of all different keys of one task, the place among them of every key, and where each row ends."""
    keys = [np.cumsum(_unpack(k), dtype=np.uint64) for k in table["keys"].to_pylist()]
    _, number = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.zeros(number.max() + 1, np.int64)
    np.add.at(total, number, np.concatenate([_unpack(c) for c in table["counts"].to_pylist()]).astype(np.int64))
    return total, number, np.cumsum([len(k) for k in keys])


def _asker(order: int, bits: int, shards: int):
    """Each block's n-grams with their counts in its own counted texts."""
    def ask(table: pa.Table) -> pa.Table:
        asked = _dealt(*Grams(table["text"], order, bits).counts(table["counted"].to_numpy()), shards)
        return pa.table(asked | {"block": pa.repeat(table["block"][0], len(asked["shard"]))}).select(
            ["shard", "block", "keys", "counts"])
    return ask


def _answer(table: pa.Table) -> pa.Table:
    """Corpus counts of the n-grams that each block asked one task for, in the same order."""
    total, number, ends = _added_up(table)
    return pa.table({"block": table["block"], "shard": table["shard"],
                     "counts": pa.array(map(_pack, np.split(total[number], ends[:-1])), pa.binary())})


def _scorer(order: int, bits: int, total: int, distinct: int, kind: pa.DataType):
    """Scores a block's texts with the corpus counts of their n-grams."""
    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        grams = Grams(texts["text"], order, bits)
        counts = np.concatenate([_unpack(c) for c in answers.sort_by("shard")["counts"].to_pylist()]).astype(np.int64)
        automaton = compile_automaton(grams, counts, total, distinct)
        words = automaton.arcs[0]
        return pa.table({
            "id": texts["id"].cast(kind), "counted": texts["counted"], "n_tokens": grams.sizes,
            "n_known": np.add.reduceat((counts[words] > 0).astype(np.int64), grams.starts),
            "base_score": np.add.reduceat(automaton.chance[words], grams.starts), "score": automaton.read(grams.sizes)})
    return score


def vocabulary_size(texts: DataFrame, shards: int) -> tuple[int, int]:
    """Tokens in a column of texts, and different tokens."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, often = np.unique(token_keys(batch.column(0))[0] >> np.uint64(3), return_counts=True)
            yield pa.RecordBatch.from_pydict(_dealt(words << np.uint64(3), often, shards))

    def add(table: pa.Table) -> pa.Table:
        total, _, _ = _added_up(table)
        return pa.table({"tokens": [total.sum()], "words": [len(total)]})
    found = (texts.mapInArrow(count, "shard int, keys binary, counts binary").groupBy("shard")
             .applyInArrow(add, "tokens long, words long"))
    return tuple(found.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first())


def score_texts(documents: DataFrame, counted: Column, id_col: str = "doc_id", text_col: str = "text",
                order: int = 3) -> DataFrame:
    """Log10 probability of every whole text under a model of the texts where ``counted`` holds.

    Returns the id, ``counted``, ``n_tokens`` (words and one end), ``n_known``
    (tokens that the counted texts hold), ``train_tokens`` (tokens of all counted
    texts), ``base_score`` (words alone, see :func:`compile_automaton`) and
    ``score`` (n-grams of up to ``order`` words).

    NULL and empty texts are just the end token. Repeated rows each count and come
    back; where ``counted`` is NULL it is false. Without counted texts every token
    is unknown. N-grams meet by hashes of their words: words by 61 bits, longer ones
    by so many that fewer than one in a million shares its hash. Each one moves once
    for each block of texts that holds it, so a frequent one is no load, and one
    task never holds more than a block, a share of the counts or a single text.
    """
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                            F.coalesce(counted, F.lit(False)).alias("counted"))
    held = int(rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)) + F.count("*")).first()[0])
    blocks, shards = math.ceil((held + 1) / BLOCK_BYTES), math.ceil((held + 1) / SHARD_BYTES)
    bits = min(64, held.bit_length() + 18)
    total, distinct = vocabulary_size(rows.where("counted").select("text"), shards)
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks)).cast("int"))
    answers = (dealt.groupBy("block").applyInArrow(_asker(order, bits, shards), REQUEST)
               .groupBy("shard").applyInArrow(_answer, ANSWER))
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, counted boolean, n_tokens long, n_known long, base_score double, score double"
    scored = dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _scorer(order, bits, total, distinct, to_arrow_type(rows.schema["id"].dataType)), schema)
    return scored.select(F.col("id").alias(id_col), "counted", "n_tokens", "n_known",
                         F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
