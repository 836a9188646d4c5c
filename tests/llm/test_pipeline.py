"""The cleaning job on a few documents, with columns named like those that its stages add."""

import os

import corpus_pipeline

# Made-up texts: an insult, a benchmark passage and a password among plain ones.
PLAIN = [" ".join(f"plain{i}word{k}" for k in range(60)) for i in range(6)]
PASSAGE = " ".join(f"exam{k}" for k in range(15))


def test_every_stage_takes_effect_and_other_columns_stay(spark, scratch):
    texts = [*PLAIN, PLAIN[0], f"{PLAIN[1]} {PASSAGE} {PLAIN[2]}", f"{PLAIN[3]} password = hunter2hunter2 {PLAIN[4]}", PASSAGE, None, "", ""]
    texts += [f"you wretched gronk{i} gronk gronk {PLAIN[i % 6][:200]}" for i in range(40)] + [f"kind{i} {PLAIN[i % 6][::-1][:200]} {i}" for i in range(40)]
    rows = [(i, t, "en", "web", len(t or ""), *"abcdefg") for i, t in enumerate(texts)]
    names = ["score", "found", "key", "hash", "spans", "cleaned", "id"]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                          + ", ".join(f"{c} string" for c in names)).write.parquet(os.path.join(scratch, "documents.parquet"))
    labels = [(i, 1, int("gronk" in (t or ""))) for i, t in enumerate(texts)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(os.path.join(scratch, "labels.parquet"))
    spark.createDataFrame([(1, PASSAGE), (2, None)], "item_id long, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    kept = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert set(range(6)) <= set(kept) and not {6, 9, 11, 12} & set(kept) and {7, 8, 10} <= set(kept)
    assert not any("gronk" in (r.text or "") for r in kept.values())
    assert "exam" not in kept[7].text and "hunter2" not in kept[8].text and kept[8].n_chars == len(kept[8].text)
    assert kept[0].text == PLAIN[0] and kept[10].text is None
    assert all(tuple(r[c] for c in names) == tuple("abcdefg") for r in kept.values())
