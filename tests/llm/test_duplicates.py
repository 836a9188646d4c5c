"""SimHash groups and components against brute force."""

import random

import xxhash
from pyspark.sql import functions as F

from caremarket.llm.components import connected_components
from caremarket.llm.simhash import drop_near_duplicates, near_links, simhash_groups, text_fingerprint

SCHEMA = "doc_id long, text string, fingerprint string"


def slow_fingerprint(text):
    words = (text or "").lower().split()
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - (1 << 64) if value >> 63 else value


def test_fingerprint_counts_every_shingle():
    texts = [None, "", " \t", "one", "Two WORDS", "a b c a b c a b c", "ä é ß " * 40, "x y " * 40_000]
    assert [text_fingerprint(t) for t in texts] == [slow_fingerprint(t) for t in texts]


def near(values, distance=2):
    return {(a, b) for a in values for b in values if a < b and ((a ^ b) % (1 << 64)).bit_count() <= distance}


def test_links_lose_nothing_even_in_crowded_buckets(spark):
    rng = random.Random(3)
    values = {0, -1, 1}
    for _ in range(6):
        centre = rng.getrandbits(64)
        for _ in range(25):
            x = centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3)))
            values.add(x - (1 << 64) if x >> 63 else x)
    rows = spark.createDataFrame([(v,) for v in values], "fp long")
    for bucket in (500, 2):
        assert {tuple(r) for r in near_links(rows, bucket=bucket).collect()} == near(values)


def test_components_of_a_chain_a_star_and_noise(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3), (5, 4), (5, 4)]
    roots = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert roots == {i: 0 for i in range(1, 21)} | {i: 100 for i in range(101, 140)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_groups_of_odd_rows(spark):
    base = " ".join(f"word{i}" for i in range(400))
    rows = [(5, base, "x"), (3, base, "y"), (3, base, "y"), (None, base, "z"), (9, None, ""), (8, "", None),
            (7, "something else entirely here", "")]
    found = simhash_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in found) == [
        (0, 3), (3, 3), (3, 3), (5, 3), (7, 7), (8, 8), (9, 8)]
    assert simhash_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_one_row_of_each_group_stays(spark):
    rows = [(5, "a b c d", "x"), (3, "A b c d", "y"), (3, "A b c d", "y"), (None, "a b c d", "z"),
            (None, "alone in the world", ""), (None, "alone in the world", ""), (6, None, None)]
    kept = drop_near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "fingerprint"]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(
        [(3, "A b c d", "y"), (None, "alone in the world", ""), (6, None, None)], key=str)
    assert drop_near_duplicates(spark.createDataFrame([], SCHEMA).withColumn("extra", F.lit(1))).count() == 0
