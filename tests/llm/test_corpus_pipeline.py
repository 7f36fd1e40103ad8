"""All stages of the corpus pipeline over small made-up tables: nulls, copies, benchmark passages, junk, no rows at all."""

from __future__ import annotations

from collections import Counter

import numpy as np

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def tables() -> tuple[list, list, list]:
    """Good texts are plain words, bad ones shout; some good ones are copies or hold the benchmark's passage."""
    draw, words = np.random.default_rng(2), [f"word{i}" for i in range(900)]
    good = [" ".join(draw.choice(words, 60)) for _ in range(150)]
    passage = " ".join(draw.choice(words, 20))
    texts = [*good, *["BUY!! NOW!! " * 30 + str(i) for i in range(60)], good[0], good[0], good[1] + " end", f"{good[2]} {passage}", None, ""]
    docs = [(i, t, "en" if i % 7 else None, f"s{i % 3}" if i % 11 else None, len(t or "") if i % 13 else None) for i, t in enumerate(texts)]
    labels = [(i, int(i < 150), 0) for i in range(0, 210, 2)]
    return [*docs, docs[5]], labels, [(1, passage), (2, None)]


def stored(spark, folder, docs, labels, benchmark) -> str:
    spark.createDataFrame(docs, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_keeps_what_it_should(spark, tmp_path):
    docs, *others = tables()
    root, by_id = stored(spark, tmp_path, docs, *others), {d[0]: d for d in docs}
    now, kept = spark.read.parquet(f"{root}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        now = stage(spark, now, root).cache()
        rows = now.collect()
        kept[name] = Counter(r["doc_id"] for r in rows)
        assert all(tuple(r)[:5] == by_id[r["doc_id"]] for r in rows)
        assert now.columns[:5] == ["doc_id", "text", "lang", "source", "n_chars"]
    good = set(range(150)) | {210, 211, 212, 213}
    assert good <= set(kept["quality classifier"]) and not set(range(150, 210)) & set(kept["quality classifier"])
    left = kept["near duplicates"]
    assert max(left.values()) == 1 and len({0, 210, 211} & set(left)) == 1 and len({1, 212} & set(left)) == 1
    assert set(range(2, 150)) <= set(left)
    assert set(left) - set(kept["benchmark decontamination"]) == {213}
    assert set(kept["source mix"]) <= set(left) and max(kept["source mix"].values()) == 2
    assert kept["sharding"] == kept["source mix"]
    assert {r["shard"] for r in rows} == set(range(corpus_pipeline.SHARDS))


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, stored(spark, tmp_path, [], [], [])).count() == 0
