"""Ranked search against scoring every document, on made-up texts with copies, ties and odd rows."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from leasehold.llm import ranked_search

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, score string, rank int"


def terms(text: str | None) -> list[str]:
    return TERMS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def every_score(docs: list[tuple], queries: dict, size: int) -> set[tuple]:
    counted = [(d[0], Counter(terms(d[1]))) for d in docs]
    n, words = sum(bool(c) for _, c in counted), sum(sum(c.values()) for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    out = set()
    for q, text in queries.items():
        scores = []
        for key, c in counted:
            m = 75 + 25 * sum(c.values()) * n // words
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 12 * m))
                        for t in terms(text) if c[t])
            if score > 0:
                scores.append((-score, key is None, key))
        out |= {(q, i + 1, k, -s) for i, (s, _, k) in enumerate(sorted(scores, key=lambda x: x[:2] + (x[2] or 0,))[:size])}
    return out


def texts() -> list[tuple]:
    """Words of very unequal frequency; a third of all documents are copies of one."""
    draw = np.random.default_rng(8)
    words = [f"w{i}" for i in range(300)] + ["Ünder", "x1y"]
    odds = 1 / np.arange(1, len(words) + 1)
    rows = [" ".join(draw.choice(words, draw.integers(1, 90), p=odds / odds.sum())) for _ in range(260)]
    rows += [rows[7]] * 130 + [None, "", "...", rows[9].upper() + "!", " ".join(words) * 40]
    out = [(i * 7 % 1009, t, "s", 1) for i, t in enumerate(rows)]
    return [*out, out[5], (None, rows[7], None, None)]


@pytest.mark.parametrize("cells", [ranked_search.SEGMENT_CELLS, 6_000])
def test_results_equal_those_of_scoring_everything(spark, monkeypatch, cells):
    monkeypatch.setattr(ranked_search, "SEGMENT_CELLS", cells)
    docs = texts()
    queries = {1: docs[7][1], 2: docs[11][1] + " w1 w1 w299", 3: "W250, w299; ünder Ünder x1y", 4: "w0", None: docs[20][1]}
    rows = [*queries.items(), (1, docs[7][1]), (5, None), (6, "..."), (7, "unknown")]
    asked = spark.createDataFrame(rows, "item_id long, text string")
    found = ranked_search.ranked_matches(spark.createDataFrame(docs, DOCS).repartition(3), asked, size=8)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert {tuple(r) for r in found.collect()} == every_score(docs, queries, 8) and found.count() == 40


def test_queries_in_blocks_and_empty_tables(spark):
    docs, queries = texts(), {i: f"w{i} w{i + 1} w2" for i in range(12)}
    df, asked = spark.createDataFrame(docs, DOCS), spark.createDataFrame(list(queries.items()), "item_id long, text string")
    found = ranked_search.ranked_matches(df, asked, size=3, block_bytes=50)
    assert {tuple(r) for r in found.collect()} == every_score(docs, queries, 3)
    assert ranked_search.ranked_matches(df.limit(0), asked).count() == 0
    assert ranked_search.ranked_matches(df, asked.limit(0)).count() == 0


def test_blocks_without_a_chance_are_skipped():
    """All of these made-up documents hold the first term; half of them add a weak second one, half a strong third one."""
    impacts = np.zeros((400, 3))
    impacts[:, 0], impacts[:200, 1], impacts[200:, 2] = 1, 5, 50
    segment = ranked_search.Segment(impacts, [np.array([0, 1, 2])] * 3, np.eye(3, ranked_search.SKETCH))
    query, scored = ranked_search.Query(np.array([0, 1, 2]), np.array([500, 10, 10]), 1), []
    query.add(np.array([1000]), np.array([700.0]))
    add = query.add
    query.add = lambda keys, scores: (scored.extend(keys), add(keys, scores))
    query.search(segment, np.arange(400))
    assert sorted(scored) == list(range(200, 400)) and list(query.keys) == [200]
