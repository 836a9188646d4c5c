"""The reports over whole tables against plain versions, with NULL, empty and repeated texts."""

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
import xxhash

from caremarket.llm import queries

PASSAGE = " ".join(f"exam{k}" for k in range(14))
# Made-up texts; the password and the access identifier are invented.
TEXTS = [None, "", " \n", "one", "A b c d e", "a B c d e", "a b c d e", f"Before. {PASSAGE}, after", PASSAGE[:40], "short ITEM here",
         f"token: abcdef0123 AKIA{'Q' * 18} {'0f' * 13} password=abc", *(" ".join(f"w{i * k % 17}" for k in range(i)) for i in range(3, 30))]
BENCHMARK = [(1, PASSAGE), (2, "Short item"), (3, None), (10, PASSAGE + " more")]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def fold(doc_id, n):
    return zlib.crc32(str(doc_id).encode()) % n


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))

    def store(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(root, f"{name}.parquet"))
    store("documents", [(i, t, "en" if i % 2 else None, "web") for i, t in enumerate(TEXTS)], "doc_id long, text string, lang string, source string")
    store("benchmark", BENCHMARK, "item_id long, text string")
    rng = np.random.default_rng(2)
    store("embeddings", [(i, None if i == 7 else rng.normal(size=16).tolist(), i % 3 or None) for i in range(60)],
          "vec_id long, embedding array<double>, label int")
    return root


def by_id(df):
    rows = df.collect()
    assert len(rows) == len(TEXTS)
    return {r.doc_id: r for r in rows}


def test_benchmark_overlap(spark, folder):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = by_id(queries.benchmark_overlap(spark, folder))
    for i, text in enumerate(TEXTS):
        own, hit, items = words(text), set(), set()
        for item, passage in BENCHMARK:
            wanted = words(passage)
            for window in {tuple(wanted[k:k + 10]) for k in range(max(1, len(wanted) - 9))} - {()}:
                for at in range(len(own) - len(window) + 1):
                    if tuple(own[at:at + len(window)]) == window:
                        hit |= set(range(at, at + len(window)))
                        items.add(str(item))
        assert tuple(found[i])[1:] == (len(own), len(hit), len(items), sha(",".join(sorted(items))), bool(hit))


def test_credential_spans(spark, folder):
    row = by_id(queries.credential_spans(spark, folder))[10]
    text, spans = TEXTS[10], []
    for kind, part in (("assign", "token: abcdef0123"), ("access", f"AKIA{'Q' * 18}"), ("hex", "0f" * 13)):
        spans.append(f"{kind}:{text.index(part)}:{text.index(part) + len(part)}")
    assert (row.n_assign, row.n_access, row.n_hex, row.base_sha256) == (1, 1, 1, sha(",".join(spans)))


def test_near_duplicates(spark, folder):
    prints = {}
    for i, text in enumerate(TEXTS):
        words = (text or "").encode().lower().split()
        n = min(3, len(words))
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[k:k + n]), 42) for k in range(len(words) - n + 1)] if n else []
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2)
    found = by_id(queries.near_duplicates(spark, folder))
    assert {i: (r.fingerprint, r.component_id) for i, r in found.items()} == {i: (f"{p:016x}", group[i]) for i, p in prints.items()}


def test_nearest_vectors_and_vector_codes(spark, folder):
    rows = {r.vec_id: r for r in spark.read.parquet(os.path.join(folder, "embeddings.parquet")).collect() if r.embedding}
    found = queries.nearest_vectors(spark, folder).collect()
    for query in (0, 20, 40):
        near = sorted((-np.dot(rows[query].embedding, r.embedding), i) for i, r in rows.items() if i != query)[:20]
        assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == query] == [i for _, i in near]
    coded = {r.vec_id: r for r in queries.vector_codes(spark, folder).collect()}
    assert set(coded) == set(rows) and len({r.codebooks_sha256 for r in coded.values()}) == 1
    for i, r in coded.items():
        assert re.fullmatch("(0[0-9a-f]){8}", r.code)
        assert r.label_error == sum(o.error for k, o in coded.items() if rows[k].label == rows[i].label)


def test_text_probabilities_hold_a_fifth_back(spark, folder):
    found = by_id(queries.text_probabilities(spark, folder))
    assert all(r.held_out == (fold(i, 5) == 1) for i, r in found.items())
    tokens = {i: [*(t or "").lower().split(), ""] for i, t in enumerate(TEXTS)}
    known = {w for i, t in tokens.items() if fold(i, 5) != 1 for w in t}
    assert all((r.n_tokens, r.n_known) == (len(tokens[i]), sum(w in known for w in tokens[i])) for i, r in found.items())
    assert {r.train_tokens for r in found.values()} == {sum(len(t) for i, t in tokens.items() if fold(i, 5) != 1)}
    assert all(r.score <= 0 and r.base_score <= 0 for r in found.values())
