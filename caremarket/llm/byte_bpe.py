"""Byte-level BPE: texts to token ids and back, by a public rank file."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

#: Splits a text into the pieces that are encoded one by one.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces remembered by a worker, and the longest that is worth it.
CACHED, CACHED_CHARS = 200_000, 40


def default_ranks() -> str:
    """The multilingual rank file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@cache
def byte_characters() -> list[str]:
    """The printable character that stands for each byte in the library's vocabulary."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def _spelled(token: bytes) -> str:
    return "".join(byte_characters()[b] for b in token)


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Tokens and their ranks from lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


def piece_tokenizer(ranks: dict[bytes, int]) -> Tokenizer:
    """A tokenizers-library BPE model that merges in the order of the ranks.

    A rank file has no merge list: two neighbours merge when their joined bytes
    are a token, lowest rank first. So every split of a token into two tokens
    becomes a merge, in rank order. A piece that is a token is taken whole.
    """
    merges = []
    for token, _ in sorted(ranks.items(), key=lambda x: x[1]):
        pairs = [(token[:i], token[i:]) for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
        merges += [(_spelled(a), _spelled(b)) for a, b in sorted(pairs, key=lambda p: (ranks[p[0]], ranks[p[1]]))]
    vocabulary = {_spelled(token): rank for token, rank in ranks.items()}
    tokenizer = Tokenizer(models.BPE(vocab=vocabulary, merges=merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    return tokenizer


class Encoder:
    """Encodes whole texts piece by piece, remembering short pieces."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokenizer = piece_tokenizer(ranks)
        self.pieces = regex.compile(SPLIT).findall
        self.known: dict[str, bytes] = {}

    def _encode(self, piece: str) -> bytes:
        ids = np.array(self.tokenizer.encode(piece, add_special_tokens=False).ids, "<u4").tobytes()
        if len(piece) <= CACHED_CHARS:
            if len(self.known) >= CACHED:
                self.known.clear()
            self.known[piece] = ids
        return ids

    def ids(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        known = self.known
        return b"".join([known.get(p) or self._encode(p) for p in self.pieces(text)])

    def offsets(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Start and end character of each token; the parts of a split character share its place."""
        starts, ends, at = [], [], 0
        for piece in self.pieces(text):
            for first, last in self.tokenizer.encode(piece, add_special_tokens=False).offsets:
                starts.append(at + first)
                ends.append(at + last)
            at += len(piece)
        return np.array(starts, np.int32), np.array(ends, np.int32)


@cache
def _encoder(content: bytes) -> Encoder:
    """One encoder for each worker process and rank file."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(read_ranks(content))


@cache
def _token_bytes(content: bytes) -> list[bytes]:
    ranks = read_ranks(content)
    table = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return table


class ByteBpe:
    """Column functions for one rank file, whose fixed content goes to the executors once."""

    def __init__(self, spark: SparkSession, ranks_path: str | None = None):
        with open(ranks_path or default_ranks(), "rb") as file:
            self.content = spark.sparkContext.broadcast(file.read())

    def encode(self, text: Column) -> Column:
        """Whole texts to binary ids, four little-endian bytes a token; NULL encodes as empty."""
        content = self.content

        @F.arrow_udf("binary")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            ids = _encoder(content.value).ids
            for batch in batches:
                yield pa.array([ids(t.as_py() or "") for t in batch], pa.binary())
        return encode.asNondeterministic()(text)

    def decode(self, ids: Column) -> Column:
        """Binary ids to the bytes of their text.

        Bytes are joined before anything reads them as UTF-8, so characters
        split over several tokens come back whole.
        """
        content = self.content

        @F.arrow_udf("binary")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            token = _token_bytes(content.value).__getitem__
            for batch in batches:
                yield pa.array([b"".join(map(token, np.frombuffer(i.as_py() or b"", "<u4").tolist()))
                                for i in batch], pa.binary())
        return decode(ids)

    def offsets(self, text: Column) -> Column:
        """Start and end character of every token: struct<start:array<int>,end:array<int>>."""
        content = self.content

        @F.arrow_udf("struct<start:array<int>,end:array<int>>")
        def locate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            kind = pa.struct([("start", pa.list_(pa.int32())), ("end", pa.list_(pa.int32()))])
            encoder = _encoder(content.value)
            for batch in batches:
                places = [encoder.offsets(t.as_py() or "") for t in batch]
                yield pa.array([{"start": a, "end": b} for a, b in places], kind)
        return locate(text)


def token_count(ids: Column) -> Column:
    """Number of tokens in binary ids."""
    return (F.octet_length(ids) / 4).cast("long")


def encode_documents(documents: DataFrame, text_col: str = "text", ranks_path: str | None = None) -> DataFrame:
    """Add ``token_ids`` (binary, four bytes a token) and ``n_tokens`` to every row.

    NULL and empty texts have no tokens; columns of these names are replaced.
    """
    bpe = ByteBpe(documents.sparkSession, ranks_path)
    return (documents.withColumn("token_ids", bpe.encode(F.col(text_col)))
            .withColumn("n_tokens", token_count(F.col("token_ids"))))
