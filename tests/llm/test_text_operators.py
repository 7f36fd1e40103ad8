"""Text-corpus operators against brute force on small made-up rows, among them
nulls, empty texts, repeated rows, empty tables and clashing column names."""

from __future__ import annotations

import os
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from leasehold.llm import (
    decontamination,
    html_text,
    mixing,
    near_duplicates,
    order_minhash,
    personal_data,
    quality,
    repeated_passages,
    sharding,
    token_counts,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, score string"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def corpus() -> list[tuple]:
    """Made-up documents: random words with copies, near copies and shared passages."""
    draw = np.random.default_rng(3)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(draw.choice(words, draw.integers(30, 120))) for _ in range(40)]
    texts += [texts[0], texts[0].upper(), texts[1] + " tail", "x " + texts[1], texts[2] + "  " + texts[3]]
    texts += [None, "", " ", "one", "one", "two words", "ü" * 50, "a b " * 3000]
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, len(t or "") or None, "r", "s")
            for i, t in enumerate(texts)]
    return [*rows, rows[4], rows[4]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shards_are_even_and_gapless(spark, docs, empty):
    rows = sharding.hilbert_shards(docs, ["source", "lang", "n_chars"], 4, ties=["doc_id"]).collect()
    sizes = Counter(r["shard"] for r in rows)
    assert len(rows) == len(corpus()) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, n in sizes.items():
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(n))
    assert sharding.hilbert_shards(empty, ["source", "n_chars"], 4).count() == 0


def test_neighbours_on_the_curve_are_neighbours_in_the_grid(spark):
    grid = sharding.curve_places(spark, 3, 3).orderBy("curve").collect()
    points = [(r["cell"] & 7, r["cell"] >> 3 & 7, r["cell"] >> 6) for r in grid]
    assert [r["curve"] for r in grid] == list(range(512))
    assert all(sum(abs(a - b) for a, b in zip(p, q)) == 1 for p, q in zip(points, points[1:]))


def test_personal_data(spark, empty):
    """Made-up addresses and numbers; the card and the IBAN are well-known test values."""
    text = ("é a.b@c.example.org, host 10.0.0.256 or 10.0.0.25; card 4111 1111 1111 1111 not 4111111111111112; "
            "+1 (555) 555-0100; IBAN GB82 WEST 1234 5698 7654 32; tel 0555 123 4567")
    rows = personal_data.personal_spans(spark.createDataFrame([(1, text), (2, None), (3, "")], "id int, text string"))
    found = {r["id"]: [(s["kind"], text[s["start"]:s["stop"]]) for s in r["certain_spans"] + r["likely_spans"]]
             for r in rows.collect()}
    assert found[1] == [("email", "a.b@c.example.org"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"),
                        ("phone", "+1 (555) 555-0100"), ("iban", "GB82 WEST 1234 5698 7654 32"),
                        ("local_phone", "0555 123 4567")]
    assert found[2] == found[3] == []
    assert personal_data.personal_spans(empty).count() == 0


@pytest.mark.parametrize("block_words", [1_000_000, 20])
def test_benchmark_hits(spark, docs, empty, block_words):
    texts = [r[1] for r in corpus()]
    items = [("a", " ".join(texts[5].split()[3:20])), ("b", "two, WORDS"), (None, texts[6]), ("c", None), ("d", "")]
    bench = spark.createDataFrame([*items, items[0]], "item_id string, text string")
    rows = decontamination.benchmark_hits(docs, bench, block_words=block_words).collect()
    plain = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows: dict[tuple, set] = {}
    for name, text in items:
        words = plain.findall((text or "").lower())
        n = min(10, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            windows.setdefault(tuple(words[i:i + n]), set()).add(name)
    for r in rows:
        words, hit, found = plain.findall((r["text"] or "").lower()), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(words) - n + 1):
                names = windows.get(tuple(words[i:i + n]))
                if names:
                    hit |= set(range(i, i + n))
                    found |= names - {None}
        assert (r["n_words"], r["n_hit"], r["items"]) == (len(words), len(hit), sorted(found))
    kept = decontamination.without_benchmark(docs, bench)
    assert kept.columns == docs.columns and kept.count() == sum(r["n_hit"] == 0 for r in rows)
    assert decontamination.benchmark_hits(docs, bench.limit(0)).where("n_hit > 0").count() == 0
    assert decontamination.without_benchmark(empty, bench).count() == 0


def test_mix_meets_its_targets(spark, docs, empty):
    options = (F.size(F.split("text", " ")), F.array("source"), [F.col("doc_id")])
    rows = mixing.mixed_copies(docs, *options).collect()
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        taken = sum(r["size"] * r["copies"] for r in own)
        assert abs(taken - own[0]["target"]) <= max(r["size"] for r in own)
        assert own[0]["source_size"] == sum(r["size"] for r in own) and max(r["copies"] for r in own) <= 2
    assert mixing.mixture(docs, *options).count() == sum(r["copies"] for r in rows)
    assert mixing.mixture(empty, *options).count() == 0


def test_flow_serves_every_source_with_few_repeats():
    assert mixing.routed([(10, [0]), (10, [0, 1]), (10, [1])], [15, 15], 2) == pytest.approx([10, 10, 10])
    assert sum(mixing.routed([(10, [0, 1]), (5, [1])], [20, 10], 2)) == pytest.approx(30)


def fair(sizes: list[int], weights: list[float], total: float, limit: float) -> list[float]:
    """Shares by weight with the excess of full sources shared again."""
    out, free = [0.0] * len(sizes), set(range(len(sizes)))
    while free:
        left, weight = total - sum(out), sum(weights[i] for i in free)
        full = {i for i in free if left * weights[i] / weight >= limit * sizes[i]}
        for i in full or free:
            out[i] = float(limit * sizes[i]) if full else left * weights[i] / weight
        free -= full or free
    return out


def test_mix_of_very_many_sources(spark):
    """Made-up documents of 60,000 sources, a few of which share documents."""
    n = 60_000
    rows = spark.range(n * 2).select("id", F.format_string("s%05d", F.col("id") % n).alias("source"), (F.col("id") % 7).alias("size"))
    both = spark.range(40).select("id", F.lit("s00003").alias("source"), F.lit(5).alias("size"))
    sources = F.when(F.col("id") < 0, F.array(F.lit("s00004"), F.col("source"))).otherwise(F.array("source"))
    docs = rows.union(both.withColumn("id", -F.col("id") - 1))
    mix = mixing.mixed_copies(docs, F.col("size"), sources, [F.col("id")]).collect()
    assert len(mix) == 2 * n + 40
    sizes, wanted, taken = Counter(), {}, Counter()
    for r in mix:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["copies"]
        wanted[r["source"]] = r["target"] if r["id"] >= 0 else wanted.get(r["source"])
    sizes["s00004"] += 200
    names = sorted(wanted)
    want = fair([sizes[s] for s in names], [(5, 2, 1)[i % 3] for i in range(n)], 1.5 * sum(r["size"] for r in mix), 2)
    assert [wanted[s] for s in names] == pytest.approx(want)
    assert all(abs(taken[s] - wanted[s]) <= 6 for s in names[5:])


def test_repeated_passages(spark, docs, empty):
    rows = repeated_passages.without_repeated_passages(docs, window=20).collect()
    every = Counter(tuple(w[i:i + 20]) for r in rows for w in [WORDS.findall(r["text"] or "")] for i in range(len(w) - 19))
    for r in rows:
        words = WORDS.findall(r["text"] or "")
        gone = {i + k for i in range(len(words) - 19) if every[tuple(words[i:i + 20])] > 1 for k in range(20)}
        assert (r["n_words"], r["n_removed"]) == (len(words), len(gone))
        assert r["kept_text"] == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert repeated_passages.without_repeated_passages(empty).count() == 0


def test_fingerprints_follow_edits(spark):
    words = [f"word{i}" for i in range(400)]
    texts = [" ".join(words), " ".join(words[:200] + words[:0:-1][:200]), " ".join(words[::-1]), "", None, "one two"]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string").select(
        "id", order_minhash.order_minhash(F.col("text")).alias("codes"))
    both = df.alias("a").join(df.alias("b")).select("a.id", F.col("b.id").alias("other"), order_minhash.likeness(
        F.col("a.codes"), F.col("b.codes")).alias("like"))
    like = {(r["id"], r["other"]): r["like"] for r in both.collect()}
    assert all(like[i, i] == 1 for i in range(6)) and like[3, 4] == 1 and like[0, 3] == 0
    assert 0.3 < like[0, 1] < 0.8 and like[0, 2] < 0.1


def test_fingerprints_of_short_texts_see_the_order(spark):
    """Made-up texts of 60 to 200 words against themselves with their 20-word blocks reversed."""
    rows = []
    for n in (60, 100, 140, 200):
        for k in range(50):
            words = [f"w{n}x{k}x{i}" for i in range(n)]
            turned = [w for i in range(n - 20, -1, -20) for w in words[i:i + 20]]
            rows.append((n, " ".join(words), " ".join(turned)))
    like = order_minhash.likeness(*[order_minhash.order_minhash(F.col(c)) for c in ("text", "turned")])
    found = spark.createDataFrame(rows, "n int, text string, turned string").groupBy("n").agg(F.avg(like).alias("like"))
    means = {r["n"]: r["like"] for r in found.collect()}
    assert means[60] < 0.7 and means[100] < 0.6 and means[140] < 0.5 and means[200] < 0.45, means


def test_token_counts_use_the_cache(spark, docs, empty, tmp_path):
    import sentencepiece

    model, cache = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), str(tmp_path / "cache")
    pieces = sentencepiece.SentencePieceProcessor(model_file=model)
    assert token_counts.token_counts(docs.limit(5), model, cache).count() == 5
    rows = token_counts.token_counts(docs, model, cache).collect()
    assert len(rows) == len(corpus())
    assert all(r["n_tokens"] == len(pieces.encode(r["text"] or "")) for r in rows)
    stored = spark.read.parquet(cache)
    assert stored.count() == stored.select("digest").distinct().count() == len({r["text"] or "" for r in rows})
    assert token_counts.token_counts(empty, model, cache).count() == 0
    counter = token_counts.Counter(Path(model).read_bytes())
    for text in ("a  b", " a", "a ", "\n", "a\n b", "▁", "<s> x </s>", "日本 語"):
        assert counter.count(text) == len(pieces.encode(text))


def linked_groups(rows: list[tuple]) -> dict[int, tuple[int, int]]:
    """Each key's number of four-word shingles and the smallest key that links lead to, by comparing all pairs."""
    sets = {}
    for r in rows:
        words = WORDS.findall((r[1] or "").lower())
        sets[r[0]] = {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    links = [(a, b) for a in sets for b in sets
             if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0]
    group, before = {k: k for k in sets}, None
    while group != before:
        before = dict(group)
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return {k: (len(s), group[k]) for k, s in sets.items()}


def test_near_duplicates(spark, docs, empty):
    rows = near_duplicates.near_duplicate_groups(docs, shingle=4).collect()
    groups = linked_groups(corpus())
    assert len(rows) == len(corpus())
    for r in rows:
        assert (r["n_shingles"], r["component_id"]) == groups[r["doc_id"]]
        assert r["kept"] == (r["doc_id"] == r["component_id"])
    left = near_duplicates.without_near_duplicates(docs)
    assert left.columns == docs.columns and left.where("doc_id in (40, 41)").count() == 0
    assert near_duplicates.without_near_duplicates(empty).count() == 0


@pytest.mark.parametrize("crowd", [0, 5, 1000])
def test_pages_of_one_template(spark, crowd):
    """Made-up pages that share most words: few are alike, chains of small edits link some."""
    draw = np.random.default_rng(8)
    template = [f"t{i}" for i in range(100)]
    rows = [template + [f"p{k}x{i}" for i in range(draw.integers(8, 40))] for k in range(150)]
    for k in range(60):
        rows.append(rows[int(draw.integers(len(rows)))][draw.integers(0, 9):] + [f"e{k}x{i}" for i in range(draw.integers(0, 9))])
    rows = [(i, " ".join(r)) for i, r in enumerate(rows)]
    groups = linked_groups(rows)
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), shingle=4, crowd=crowd)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found.collect()} == groups
    assert 20 < len({g for _, g in groups.values()}) < 190


def test_one_row_of_each_group_stays_whatever_its_key(spark):
    """Made-up rows with repeated, null and reused keys."""
    a, b, c, d = (" ".join(f"{k}{i}" for i in range(60)) for k in "abcd")
    rows = [(5, a), (5, a), (3, a + " tail"), (None, b), (None, b), (7, b), (3, c), (None, d), (None, d), (8, None), (8, None)]
    left = near_duplicates.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert Counter(map(tuple, left.collect())) == Counter(
        [(3, a + " tail"), (7, b), (3, c), (None, d), (8, None), (8, None)])


def test_quality_on_held_out_documents(spark, empty):
    """Made-up documents: good ones are plain words, bad ones shout one word."""
    draw = np.random.default_rng(1)
    rows = [(i, " ".join(draw.choice(["some", "plain", "words", "here"], 40)) if i % 2 else "BUY!! " * 40, i % 2)
            for i in range(200)]
    df = spark.createDataFrame([*rows, (200, None, None), (201, "", None)], "doc_id long, text string, quality int")
    model = quality.quality_model(df, df.where("doc_id < 100"))
    scores = {r["doc_id"]: r["score"] for r in quality.quality_scores(df, model).collect()}
    assert all((scores[i] > 0.5) == bool(i % 2) for i in range(100, 200)) and scores[200] == scores[201]
    assert quality.quality_model(empty, df) is None and quality.quality_scores(empty, None).count() == 0


def test_attention_gradients_match_differences():
    draw = np.random.default_rng(0)
    x, bag, y = draw.normal(size=(7, 5)), np.array([0, 0, 0, 1, 1, 2, 2]), np.array([1.0, 0, 1])
    n = quality.HIDDEN
    shape = {"encode": (5, n), "look": (n, n), "gate": (n, n), "attend": (n,), "score": (n,), "bias": (1,)}
    model = quality.AttentionModel({k: draw.normal(0, 0.3, s) for k, s in shape.items()})

    def loss() -> float:
        s = model.forward(x, bag, 3)["score"]
        return -np.mean(y * np.log(s) + (1 - y) * np.log(1 - s))

    for name, g in model.gradients(x, bag, y).items():
        w = model.weights[name]
        at, g = tuple(d // 2 for d in w.shape), np.reshape(g, w.shape)
        w[at] += 1e-5
        up = loss()
        w[at] -= 2e-5
        assert g[at] == pytest.approx((up - loss()) / 2e-5, abs=1e-6)
        w[at] += 1e-5


def test_page_text(spark):
    """A made-up page in a layout of its own, and broken ones."""
    model = html_text.fitted(["Some words of a text.", "More", "Another sentence, a little longer than that."], 600, 5)
    page = ("<html><head><title>T</title></head><body><nav><ul><li><a href='/'>Home</a></li><li><a>News</a></li></ul></nav>"
            "<article><h1>Title</h1><p>First &amp;\n second.<p>Third <b>bold</b><br>line.</p><script>x('<p>')</script>"
            "</article><div class='ad'>Buy now</div><footer>Imprint</footer>")
    df = spark.createDataFrame([(1, page, "old"), (2, None, "old"), (3, "", "old"), (4, "<p", "old")],
                               "page_id int, html string, text string")
    found = {r["page_id"]: r["text"] for r in html_text.main_text(df, model).collect()}
    assert found[1] == "Title\nFirst & second.\nThird bold line."
    assert found[2] == found[3] == found[4] == ""


def test_practice_texts_do_not_depend_on_the_layout(spark, monkeypatch):
    """Made-up pages in two orders, one of them too long to practise on."""
    monkeypatch.setattr(html_text, "fitted", lambda texts: texts)
    rows = [(i, f"<p>Text {i}</p>") for i in range(50)] + [(50, "<p>" + "long " * 100)]
    texts = [html_text.page_labeller(spark.createDataFrame(r, "page_id int, html string").coalesce(1), most=n, most_bytes=99)
             for r in (rows, rows[::-1]) for n in (10, 60)]
    assert texts[0] == texts[2] and len(texts[0]) == 10
    assert sorted(texts[1]) == sorted(texts[3]) == sorted(f"Text {i}" for i in range(50))


@pytest.mark.parametrize("page, texts", [
    ("<html><head><title>T</title><meta charset=utf-8><style>p {}</style><body><p>Article", ["Article"]),
    ("<head><title>T</title><link href=x><p>Article</p>", ["Article"]),
    ("<head><title>The <p> tag</title></head><p>Article", ["Article"]),
    ("<head><title>T</head><body><p>Article", ["Article"]),
    ("<p>One <svg viewBox='0 0 1 1' aria-label='a > b'/>two</p><p>Three</p><svg><text>No</text></svg>", ["One two", "Three"]),
    ("<template-card><p>One</p></template-card><object-view>Two</object-view><template>No</template>", ["One", "Two"]),
])
def test_silent_elements_end_where_they_should(page, texts):
    """Made-up pages with left-out end tags, self-closed drawings and custom elements."""
    found = html_text.blocks(page)
    assert [b.text for b in found] == texts and not any("head" in b.path for b in found)
