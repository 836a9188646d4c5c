"""Near-duplicate documents by SimHash fingerprints a few bits apart."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caremarket.llm.columns import free_name
from caremarket.llm.components import connected_components
from caremarket.session import checkpoint_dir

BITS = 64
SEED = 42
#: Shingle hashes held at once while a fingerprint is counted.
BLOCK = 1 << 16


def text_fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of a text as a signed 64-bit integer.

    Words are runs of non-white-space with A-Z lower-cased; a bit is set when
    over half of the word shingles' XXH64 hashes have it. A text shorter than
    one shingle is one shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(size))))
    total, ones = 0, np.zeros(BITS, np.int64)
    while block := [xxhash.xxh64_intdigest(s, SEED) for s in islice(shingles, BLOCK)]:
        bits = np.array(block, "<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(bits, axis=1, bitorder="little").sum(0, dtype=np.int64)
        total += len(block)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """:func:`text_fingerprint` of a string column, over Arrow batches."""
    @F.arrow_udf("long")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([text_fingerprint(t.as_py(), shingle) for t in batch], pa.int64())
    return score(text)


def _segments(bits: list[int], distance: int) -> list[list[int]]:
    """Cut bits into so few segments that, of ``distance`` changed bits, one segment has at most one."""
    n = distance // 2 + 1
    return [bits[len(bits) * i // n: len(bits) * (i + 1) // n] for i in range(n)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _masks(bits: list[int], distance: int) -> list[int]:
    """One mask per segment and wildcard bit: the segment's bits without that one."""
    return [_signed(sum(1 << b for b in segment if b != wild))
            for segment in _segments(bits, distance) for wild in segment]


def _with_variants(rows: DataFrame, masks: Column, mask: str, part: str) -> DataFrame:
    return (rows.select("*", F.explode(masks).alias(mask))
            .withColumn(part, F.col("fp").bitwiseAND(F.col(mask))))


def near_links(fingerprints: DataFrame, distance: int = 2, bucket: int = 500) -> DataFrame:
    """Pairs (a, b), a < b, of distinct fingerprints (column ``fp``) at most ``distance`` bits apart.

    The 64 bits are cut into segments of which one differs by at most one bit,
    and each fingerprint is indexed under every variant of a segment with one
    bit left out. Fingerprints that share a variant are compared in full.
    Variants held by one fingerprint only, nearly all, are dropped by a count
    before the join. A variant shared by more than ``bucket`` fingerprints is
    indexed once more, by the same rule, over the bits it does not fix, so a
    large family of near copies is not compared pair by pair; no link is lost.
    """
    bits = list(range(BITS))
    outer = _masks(bits, distance)
    indexed = _with_variants(fingerprints.select("fp"), F.array(*map(F.lit, outer)), "mask", "part")
    shared = indexed.groupBy("mask", "part").agg(F.count("*").alias("held")).where("held > 1")
    members = indexed.join(shared, ["mask", "part"]).checkpoint()

    inner = F.lit(None).cast("array<bigint>")
    for segment in _segments(bits, distance):
        own = [_signed(sum(1 << b for b in segment if b != wild)) for wild in segment]
        rest = _masks([b for b in bits if b not in segment], distance)
        inner = F.when(F.col("mask").isin(own), F.array(*map(F.lit, rest))).otherwise(inner)
    small = members.where(F.col("held") <= bucket)
    large = _with_variants(members.where(F.col("held") > bucket), inner, "mask2", "part2")
    return (_compared(small, ["mask", "part"], distance)
            .unionByName(_compared(large, ["mask", "part", "mask2", "part2"], distance)).distinct())


def _compared(members: DataFrame, keys: list[str], distance: int) -> DataFrame:
    left = members.select(*keys, F.col("fp").alias("a"))
    right = members.select(*keys, F.col("fp").alias("b"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    return left.join(right, keys).where((F.col("a") < F.col("b")) & near).select("a", "b")


def simhash_groups(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   shingle: int = 3, distance: int = 2) -> DataFrame:
    """Each row's id, ``fingerprint`` (signed long) and ``component_id``, the smallest id of its group.

    Documents link when their fingerprints differ in at most ``distance``
    bits, and groups are the connected components of those links. Equal
    fingerprints are merged before any comparison, so copies cost one row.
    NULL and empty texts share fingerprint 0 and group like any other; repeated
    rows each come back; a group whose ids are all NULL has a NULL component.
    """
    checkpoint_dir(documents.sparkSession)
    prints = documents.select(F.col(id_col), fingerprint(F.col(text_col), shingle).alias("fingerprint")).checkpoint()
    return prints.join(_components(prints, id_col, distance), "fingerprint").select(
        id_col, "fingerprint", "component_id")


def _components(prints: DataFrame, id_col: str, distance: int = 2) -> DataFrame:
    """(fingerprint, root, component_id) for each distinct fingerprint; ``root`` is never NULL."""
    distinct = prints.groupBy(F.col("fingerprint").alias("fp")).agg(F.min(id_col).alias("first_id")).checkpoint()
    roots = connected_components(near_links(distinct, distance))
    rooted = (distinct.join(roots, distinct.fp == roots.node, "left")
              .select(F.col("fp").alias("fingerprint"), "first_id", F.coalesce("root", "fp").alias("root")))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rooted.join(smallest, "root").select("fingerprint", "root", "component_id")


def drop_near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle: int = 3, distance: int = 2) -> DataFrame:
    """The documents without near copies: of each SimHash group the row with the smallest id stays.

    NULL and empty texts are copies of each other. Among rows of one id the smallest text hash stays, and of exact repeated
    rows one. Rows with a NULL id stand behind all others. Columns and their
    order are those of ``documents``; only ids and hashes are compared, and
    texts move once, to meet the ids that stay.
    """
    checkpoint_dir(documents.sparkSession)
    named, hashed = free_name(documents, "key"), free_name(documents, "hash")
    key = {named: F.coalesce(F.col(id_col).cast("string"), F.lit("null")), hashed: F.xxhash64(text_col)}
    prints = documents.select(
        F.col(id_col).alias("id"), *(c.alias(k) for k, c in zip(("key", "hash"), key.values())),
        fingerprint(F.col(text_col), shingle).alias("fingerprint")).checkpoint()
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "hash", "key"))
    kept = (prints.join(_components(prints, "id", distance), "fingerprint")
            .groupBy("root").agg(first.alias("kept")).select(F.col("kept.key").alias(named), F.col("kept.hash").alias(hashed)))
    return (documents.withColumns(key).join(kept, [named, hashed], "left_semi")
            .dropDuplicates([named, hashed]).select(documents.columns))
