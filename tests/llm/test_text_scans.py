"""Benchmark passages and credentials against plain searches."""

import random
import re

from caremarket.llm import decontamination
from caremarket.llm.credentials import KINDS, find_credentials, redact_credentials
from caremarket.llm.decontamination import ItemAutomaton, find_benchmark_text, remove_benchmark_text, words

DOCS = "doc_id long, text string, n_chars long, found string"


def slow_match(items, text, window):
    hit, found = set(), set()
    for item, sequence in items:
        size = min(window, len(sequence))
        windows = {tuple(sequence[i:i + size]) for i in range(len(sequence) - size + 1)} if size else set()
        for i in range(len(text) - size + 1 if size else 0):
            if tuple(text[i:i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(item)
    return hit, found


def test_automaton_finds_every_window():
    rng = random.Random(5)
    for _ in range(300):
        letters = [b"a", b"b", b"c"][:rng.randint(1, 3)]
        items = [(i, [rng.choice(letters) for _ in range(rng.randint(0, 9))]) for i in range(rng.randint(0, 6))]
        text = [rng.choice([*letters, b"z"]) for _ in range(40)]
        found, runs = ItemAutomaton(items, 4).match(text)
        assert ({w for a, b in runs for w in range(a, b + 1)}, found) == slow_match(items, text, 4)


ITEM = "one two three four five six seven eight nine ten eleven twelve"


def test_overlap_and_removal_of_odd_rows(spark, monkeypatch):
    rows = [(1, f"Before it. {ITEM.upper()}! And a good deal of text that is nobody's but its own, for now.", 3, ""),
            (2, ITEM, 4, ""), (3, None, None, None), (4, "", 0, ""), (5, "  Clean,  with  odd   spaces ", 9, ""),
            (6, "tiny item", 9, "")]
    docs = spark.createDataFrame(rows, DOCS)
    items = spark.createDataFrame([(1, ITEM), (1, ITEM), (2, None), (3, "..."), (4, "Tiny item"), (None, "nobody's")],
                                  "item_id long, text string")
    for block, piece in ((100_000, 1_000), (5, 1_000), (5, 1)):  # one automaton, several, and a long item in pieces
        monkeypatch.setattr(decontamination, "BLOCK_WORDS", block)
        monkeypatch.setattr(decontamination, "PIECE_WINDOWS", piece)
        found = {r.doc_id: r.found for r in find_benchmark_text(docs, items, into="found").collect()}
        assert {k: (v.n_words, v.n_hit, v.items) for k, v in found.items()} == {
            1: (len(words(rows[0][1])), 14, [1]), 2: (12, 12, [1]), 3: (0, 0, []), 4: (0, 0, []),
            5: (4, 0, []), 6: (2, 2, [4])}
    kept = remove_benchmark_text(docs, items)
    assert kept.columns == docs.columns
    texts = {r.doc_id: (r.text, r.n_chars) for r in kept.collect()}
    cut = "Before it. ! And a good deal of text that is  but its own, for now."
    assert texts == {1: (cut, len(cut)), 3: (None, None), 4: ("", 0), 5: (rows[4][1], 9)}
    none = find_benchmark_text(docs, items.limit(0), into="found")
    assert none.where("found.n_hit > 0").count() == 0 and none.count() == 6


# Made-up credentials for the tests below.
ACCESS_ID = "AKIA" + "ABCDEFGH12345678"
MIXED_KEY = "abcdEFGH1234" * 3


def slow_base(text):
    assign = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), 0, m.end()) for m in re.finditer(assign, text, re.A) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24])


def test_base_spans_equal_a_plain_search(spark):
    texts = ["", "é😀 Password: hunter22", "token=secret=abcdef password: token:abcdefgh", "api_key='abc' apikey = 'abcdef",
             f"{ACCESS_ID}{ACCESS_ID} AKIA123", "0123456789abcdef01234567" * 3 + "g" + "a" * 23, "secret: " * 50,
             " ".join(f"token={i:06d}" for i in range(500)), "word " * 100_000 + "passwd=abcdefg"]
    rows = [(i, t, 0, "") for i, t in enumerate(texts)] + [(99, None, None, None)]
    found = find_credentials(spark.createDataFrame(rows, DOCS), into="found").collect()
    for row in found:
        assert [(s.start, s.kind, s.end) for s in row.found if s.kind < 3] == slow_base(row.text or "")
    assert find_credentials(spark.createDataFrame([], DOCS)).count() == 0


def test_weak_parts_count_only_together(spark):
    texts = {
        "lone address": "see https://example.org/a", "lone account": "username: somebody",
        "lone key": f"value {MIXED_KEY} here", "far apart": f"username: somebody {'word ' * 100} {MIXED_KEY}",
        "pair": f"username: somebody, {MIXED_KEY}", "address and key": f"https://example.org/a {MIXED_KEY}",
        "all": f"https://example.org/a {ACCESS_ID} {MIXED_KEY}"}
    docs = spark.createDataFrame([(i, t, 0, "") for i, t in enumerate(texts.values())], DOCS)
    found = [[KINDS[s.kind] for s in r.credentials] for r in find_credentials(docs).orderBy("doc_id").collect()]
    assert dict(zip(texts, found)) == {
        "lone address": [], "lone account": [], "lone key": [], "far apart": [], "pair": ["account", "key"],
        "address and key": ["key"], "all": ["endpoint", "access", "key"]}


def test_redaction_changes_only_spans(spark):
    rows = [(1, f"a😀 password={'f' * 30}; {ACCESS_ID}.", 1, "x"), (2, "clean  text", 11, "y"), (3, None, None, None)]
    kept = redact_credentials(spark.createDataFrame(rows, DOCS), mark="*")
    assert sorted(map(tuple, kept.collect())) == [(1, "a😀 *; *.", 8, "x"), (2, "clean  text", 11, "y"),
                                                  (3, None, None, None)]
