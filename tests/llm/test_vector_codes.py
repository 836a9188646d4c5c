"""Vector codes against plain integer arithmetic over all entries."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from caremarket.llm.vector_codes import compress_vectors, restore_vectors

KIND = "vec_id long, embedding array<float>, code string, error int"


def plain_codes(rows, parts=2, k=4, rounds=3, scale=4096):
    """(id, code, error) of each usable row and the codebooks, every distance worked out."""
    kept = [r for r in rows if r[1] and all(x is not None and math.isfinite(x) for x in r[1])]
    whole = [np.floor(np.array(r[1], np.float32).astype(float) * scale).astype(int).reshape(parts, -1) for r in kept]
    first = {}
    for i, v in sorted(((r[0], v.tolist()) for r, v in zip(kept, whole)), key=lambda x: (x[0] is None, x[0] or 0, x[1])):
        first.setdefault(i, np.array(v))
    books = np.array(list(first.values())[:k]).transpose(1, 0, 2)

    def nearest():
        apart = np.array([[((book - v[p]) ** 2).sum(1) for p, book in enumerate(books)] for v in whole])
        return apart.argmin(2), apart.min(2).sum(1)
    for _ in range(rounds):
        found, _ = nearest()
        for p in range(parts):
            for entry in set(found[:, p]):
                own = [v[p] for v, f in zip(whole, found) if f[p] == entry]
                books[p, entry] = sum(own) // len(own)
    found, error = nearest()
    return sorted((str(r[0]), bytes(f.tolist()), int(e)) for r, f, e in zip(kept, found, error)), books


def test_codes_equal_plain_arithmetic_with_odd_rows(spark):
    rng = np.random.default_rng(3)
    rows = [(i, (rng.integers(-4, 5, 6) / 7).tolist(), "x", 1) for i in range(60)]  # coarse, so that distances tie
    rows += rows[:5] + [(None, [0.1] * 6, None, None), (70, None, "x", 1), (71, [], "x", 1), (72, [0.5] * 5 + [None], "x", 1),
                        (73, [math.nan] * 6, "x", 1), (74, [math.inf] + [0.0] * 5, "x", 1), (-1, [0.0] * 6, "x", 1)]
    table = spark.createDataFrame(rows, KIND).repartition(5)
    coded, books = compress_vectors(table.withColumnRenamed("code", "measured"), keep=["measured"], parts=2, entries=4, rounds=3)
    want, plain_books = plain_codes(rows)
    got = coded.collect()
    assert sorted((str(r.vec_id), bytes(r.code), r.error) for r in got) == want
    assert (books == plain_books).all() and {r.measured for r in got} == {"x", None}


def test_few_or_no_vectors(spark):
    one = spark.createDataFrame([(5, [0.25, -0.5], "x", 1)], KIND)
    coded, books = compress_vectors(one, parts=2)
    assert [(r.vec_id, bytes(r.code), r.error) for r in coded.collect()] == [(5, b"\0\0", 0)]
    assert books.tolist() == [[[1024]], [[-2048]]]
    back = coded.select(restore_vectors(F.col("code"), books).alias("v")).first().v
    assert np.allclose(back, [0.25, -0.5], atol=1 / 4096)
    assert compress_vectors(one.where("vec_id < 0"), parts=2)[0].collect() == []
    with pytest.raises(ValueError):
        compress_vectors(one, parts=3)
