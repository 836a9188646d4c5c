"""Short codes for vectors: each part of a vector is named by its nearest codebook entry."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caremarket.session import checkpoint_dir

#: Vector components as integers stay under this, so that squared distances fit 64 bits.
LIMIT = 1 << 27
#: Fixed points of each part position to which all distances are measured once.
PIVOTS = 4
#: More than what rounding can add to a distance, as a share of it.
SLACK = 1e-6


def to_integers(vectors: np.ndarray, scale: int) -> np.ndarray:
    """floor(``scale`` times each component)."""
    out = np.floor(np.asarray(vectors, np.float64) * scale)
    if np.abs(out).max(initial=0) >= LIMIT:
        raise ValueError(f"vector components must lie under {LIMIT // scale} in size")
    return out.astype(np.int64)


def far_apart(entries: np.ndarray, count: int) -> np.ndarray:
    """``count`` of the entries, each as far as can be from those chosen before it."""
    chosen = [0]
    while len(chosen) < min(count, len(entries)):
        apart = np.square(entries[:, None] - entries[chosen]).sum(2).min(1)
        chosen.append(int(apart.argmax()))
    return entries[chosen]


def distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(points[:, None] - pivots).sum(2).astype(np.float64)).astype(np.float32)


def nearest_entries(points: np.ndarray, far: np.ndarray, entries: np.ndarray,
                    pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each point its nearest entry, the first of equally near ones, and the squared distance.

    ``far`` holds the points' distances to the pivots. A point and an entry can't
    be nearer than their distances to a pivot differ. Entries are tried in the
    order of these lower bounds, and a point drops out once the next bound is
    above the best exact distance.
    """
    entry_far = distances(entries, pivots)
    apart = np.abs(far[:, None].astype(np.float64) - entry_far) - SLACK * (far[:, None] + entry_far)
    low = np.square(np.maximum(apart.max(2), 0))
    order = np.argsort(low, 1, kind="stable")
    low = np.take_along_axis(low, order, 1)
    best, found = np.full(len(points), np.iinfo(np.int64).max), np.full(len(points), len(entries))
    rows = np.arange(len(points))
    for tried in range(len(entries)):
        rows = rows[low[rows, tried] <= best[rows]]
        if not len(rows):
            break
        entry = order[rows, tried]
        exact = np.square(points[rows] - entries[entry]).sum(1)
        better = (exact < best[rows]) | (exact == best[rows]) & (entry < found[rows])
        best[rows[better]], found[rows[better]] = exact[better], entry[better]
    return found, best


class Codebook:
    """Entries and pivots of every part position: part x entry (or pivot) x place in the part."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.pivots = np.stack([far_apart(own, PIVOTS) for own in entries])

    def parts(self, packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Parts and their pivot distances from rows of :meth:`measured`."""
        count, _, size = self.entries.shape
        numbers = np.frombuffer(b"".join(packed.to_pylist()), np.int32).reshape(len(packed), count, -1)
        return numbers[:, :, :size].astype(np.int64), numbers[:, :, size:].view(np.float32)

    def measured(self, vectors: np.ndarray) -> list[bytes]:
        """Each vector's parts, each with its distances to the pivots, packed."""
        parts = vectors.reshape(len(vectors), len(self.entries), self.entries.shape[2])
        far = np.stack([distances(parts[:, p], pivots) for p, pivots in enumerate(self.pivots)], 1)
        return [row.tobytes() for row in np.concatenate([parts.astype(np.int32), far.view(np.int32)], 2)]

    def assign(self, packed: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The parts (row x part x place), their entries and their squared distances (row x part)."""
        parts, far = self.parts(packed)
        found = [nearest_entries(parts[:, p], far[:, p], own, self.pivots[p]) for p, own in enumerate(self.entries)]
        return parts, np.stack([f for f, _ in found], 1), np.stack([d for _, d in found], 1)

    def moved(self, entries: np.ndarray) -> Codebook:
        """Other entries with the same pivots."""
        new = Codebook.__new__(Codebook)
        new.entries, new.pivots = entries, self.pivots
        return new


def _measure(vector: Column, book: Codebook, scale: int) -> Column:
    @F.arrow_udf("binary")
    def measure(vectors: pa.Array) -> pa.Array:
        flat = vectors.flatten().to_numpy(zero_copy_only=False)
        if len(flat) != len(vectors) * (size := book.entries.shape[0] * book.entries.shape[2]):
            raise ValueError(f"all vectors must have {size} components")
        return pa.array(book.measured(to_integers(flat, scale).reshape(len(vectors), size)), pa.binary())
    return measure(vector)


def _sums(book: Codebook):
    """Adds up the parts of each entry in one task: place -1 has their number."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, k, size = book.entries.shape
        total, part = np.zeros((count * k, size + 1), np.int64), np.arange(count)
        for batch in batches:
            parts, found, _ = book.assign(batch.column(0))
            at = (part * k + found).ravel()
            np.add.at(total, at, np.concatenate([np.ones_like(parts[:, :, :1]), parts], 2).reshape(-1, size + 1))
        at = np.flatnonzero(total[:, 0])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(at, size + 1)), pa.array(np.tile(np.arange(-1, size), len(at))), pa.array(total[at].ravel())],
            ["entry", "place", "total"])
    return add


def _improved(measured: DataFrame, book: Codebook) -> Codebook:
    """Every entry replaced by the floor of the mean of its parts; unused entries stay."""
    sums = (measured.select("measured").mapInArrow(_sums(book), "entry long, place long, total long")
            .groupBy("entry", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")))
    found = {(r.entry, r.place): int(r.total) for r in sums.collect()}  # no more rows than the codebook has numbers
    count, k, size = book.entries.shape
    entries = book.entries.reshape(count * k, size).copy()
    for entry, place in found:
        if place >= 0:
            entries[entry, place] = found[entry, place] // found[entry, -1]
    return book.moved(entries.reshape(count, k, size))


def usable(vector: Column) -> Column:
    """Whether a vector has components and all of them are finite numbers."""
    return (F.size(vector) > 0) & ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))


def _first_entries(rows: DataFrame, parts: int, k: int, scale: int) -> np.ndarray | None:
    """The parts of the ``k`` vectors with the smallest different ids; of an id's several vectors the smallest."""
    ids = [r.id for r in rows.select("id").distinct().orderBy(F.col("id").asc_nulls_last()).limit(k).collect()]
    some = F.col("id").isin([i for i in ids if i is not None]) | F.col("id").isNull() if None in ids else F.col("id").isin(ids)
    first = rows.where(some).groupBy("id").agg(F.min("vector").alias("v")).orderBy(F.col("id").asc_nulls_last()).collect()
    if not first:
        return None
    vectors = to_integers(np.array([r.v for r in first]), scale)
    if vectors.shape[1] % parts:
        raise ValueError(f"vectors of {vectors.shape[1]} components can't be cut into {parts} equal parts")
    return vectors.reshape(len(vectors), parts, -1).transpose(1, 0, 2)


def compress_vectors(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                     keep: Sequence[str] = (), parts: int = 8, entries: int = 16, rounds: int = 6,
                     scale: int = 4096) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors and the codebooks they refer to.

    Returns a table of the id, the columns named in ``keep``, ``code`` (binary:
    one byte for each part) and ``error`` (squared distance from vector to code),
    and the codebooks as integers by part, entry and place.

    Components become floor(``scale`` x component), and all arithmetic is exact.
    The codebooks start from the vectors with the smallest ids and follow the
    means of the parts assigned to them for ``rounds`` rounds, always over all
    rows. Part-to-pivot distances are measured once and stored; each round only
    sums, no more than the codebooks' size, reach the driver.

    Vectors that are NULL, empty or hold a NULL or non-finite component are left
    out. Repeated rows each count and come back; a NULL id comes last. With fewer
    ids than ``entries`` the codebooks are smaller, and without any vector the
    result is empty. Vectors of different lengths, or with components of
    2**27 / ``scale`` and more, are an error.
    """
    checkpoint_dir(embeddings.sparkSession)
    rows = embeddings.where(usable(F.col(vector_col))).select(
        F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), F.struct(F.lit(0), *keep).alias("kept"))
    first = _first_entries(rows, parts, entries, scale)
    if first is None:
        first, rows = np.zeros((parts, 1, 1), np.int64), rows.limit(0)
    book = Codebook(first)
    measured = rows.select("id", "kept", _measure(F.col("vector"), book, scale).alias("measured")).checkpoint()
    for _ in range(rounds):
        book = _improved(measured, book)

    @F.arrow_udf("struct<code:binary,error:bigint>")
    def encode(packed: pa.Array) -> pa.Array:
        _, found, far = book.assign(packed)
        return pa.StructArray.from_arrays(
            [pa.array([f.tobytes() for f in found.astype(np.uint8)], pa.binary()), pa.array(far.sum(1))], ["code", "error"])
    coded = measured.withColumn("found", encode(F.col("measured")))
    return coded.select(F.col("id").alias(id_col), *(F.col("kept").getField(c).alias(c) for c in keep),
                        "found.code", "found.error"), book.entries


def restore_vectors(code: Column, codebooks: np.ndarray, scale: int = 4096) -> Column:
    """The vectors that codes stand for: the middle of each integer step, as doubles."""
    @F.arrow_udf("array<double>")
    def restore(codes: pa.Array) -> pa.Array:
        own = [codebooks[np.arange(len(codebooks)), np.frombuffer(c, np.uint8)].ravel() if c is not None else None
               for c in codes.to_pylist()]
        return pa.array([None if v is None else (v + 0.5) / scale for v in own], pa.list_(pa.float64()))
    return restore(code)
