"""Address parts and rules against plain Python, and the classifier on made-up sites it never saw."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from leasehold.llm import url_filter

URLS = ["https://WWW.Example.NET/en/1?x=/#a", "http://example.net", "ftp://example.net?q=/en/", "https://notexample.net/en/",
        "http://a.example.com/de/x#y", "http://a.example.com/DE/x", "http://b.org/fr/", "http://org/fr/1", "no address",
        "", None, "x://y://z/p", "http://ÄB.example.org/é/" + "long/" * 20_000, "http://b.example.com\n/de/"]


@pytest.fixture(scope="module")
def model(spark):
    return url_filter.url_model(url_filter.example_urls(spark))


def parts(url: str | None) -> tuple[str, str]:
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, rest = rest[:cut], rest[cut:]
    cut = min([rest.find(c) for c in "?#" if c in rest], default=len(rest))
    return "".join(c.lower() if c.isascii() else c for c in host), rest[:cut]


def test_rules_and_parts(spark, model):
    df = spark.createDataFrame([(i, u, "r", "h") for i, u in enumerate(URLS + URLS[:1])],
                               "page_id int, url string, row string, host string")
    rows = url_filter.url_verdicts(df, model).orderBy("page_id").collect()
    assert len(rows) == len(URLS) + 1
    for r in rows:
        host, path = parts(r["url"])
        fits = [(len(rule), rule, verdict) for verdict, rule in url_filter.RULES for name in [rule.split("/")[0]]
                if (host == name or host.endswith("." + name)) and path.startswith(rule[len(name):])]
        assert (r["host"], r["path"], r["rule"]) == (host, path, max(fits)[1] if fits else None)
        assert r["verdict"] == max(fits)[2] if fits else r["verdict"] in ("allow", "block")
    assert url_filter.url_verdicts(df.limit(0), model).count() == 0


def test_unseen_sites(spark, model):
    """Made-up addresses; none of the hosts is among the examples."""
    junk = ["mega-casino.example.com/en/1", "casino777.example.org/spin", "herbal-pills.example.com/de/5", "bet-now.example.org/odds",
            "m.adult-films.example.com/en/9", "spam-network.example.org/en/4", "ads.media.example.com/click/8", "tracking-ads.example.org/px"]
    good = ["www.oldmaps.example.com/en/12", "blog.therivers.example.org/de/5", "thtionre.example.com/en/774", "painting.example.org/fr-art",
            "m.countryside.example.com/es/90", "orchestra.example.org/concerts", "theshand.example.com/en/3.html", "bridges.example.org/steel"]
    df = spark.createDataFrame([(f"http://{u}", mark) for mark, urls in (("block", junk), ("allow", good)) for u in urls],
                               "url string, mark string")
    rows = url_filter.url_verdicts(df, model, rules=()).where(F.col("mark") == F.col("verdict"))
    assert rows.where("mark = 'allow'").count() == len(good) and rows.where("mark = 'block'").count() >= len(junk) - 1
