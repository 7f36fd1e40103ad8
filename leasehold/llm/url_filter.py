"""Allowing and blocking web pages by their addresses.

Rules decide about the hosts they name. All other addresses are judged by a
logistic regression over the character n-grams of host and path, hashed into a
fixed number of features. It learns from a small table of labelled addresses,
so it knows the vocabulary of junk sites rather than single hosts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leasehold.llm.rows import packed, unpacked
from leasehold.operators.models import fitted

GRAMS = (3, 4, 5)
FEATURES = 1 << 13

#: What a page's rule says: the verdict, then the host and the beginning of the path.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))

#: Made-up addresses of sites that no corpus wants: gambling, pills, adult pages, advertising and link farms.
BLOCKED = """
casinoroyal.example.com/slots best-casino.example.org/bonus/12 online-casino.example.net/en/jackpot
www.casino-bonus.example.com/roulette lucky-slots.example.org/spin/7 www.freeslots.example.com/play
sportsbet.example.net/odds/33 live-bets.example.com/en/today www.betting-tips.example.org/free
free-bet.example.com/welcome bets24.example.net/football poker-win.example.org/table/5
win-big.example.com/jackpot www.winner-lotto.example.net/draw pills-online.example.com/order/4
www.buy-pills.example.org/discount cheap-meds.example.net/no-prescription diet-pills.example.com/slim
cheap-viagra.example.org/buy www.cheapwatches.example.com/replica cheap-loans.example.net/apply
adult-chat.example.com/cams www.adultvideos.example.org/free adult-dating.example.net/join/9
xxx-videos.example.com/hot www.sexcams.example.org/live porn-tube.example.net/watch/8
hot-x.example.com/gallery ads.example.com/click ads-server.example.net/banner/3
www.adserver.example.org/pixel track-click.example.com/redirect tracker.example.net/pixel.gif
www.ad-tracking.example.org/c/77 click-track.example.net/out popup-ads.example.com/show
spam-links.example.com/page/2 www.link-farm.example.org/directory seo-farm.example.net/backlinks
content-farm.example.com/article/5 spammer.example.org/list bulk-spam.example.net/mail
"""

#: Made-up addresses of ordinary sites.
ALLOWED = """
www.cityherald.example.com/news/local/12 blog.gardenpath.example.org/en/roses history.example.net/articles/rome
www.mathnotes.example.org/algebra/groups recipes.example.com/soup/34 www.riverside-school.example.org/calendar
library.example.net/catalogue/77 m.weather.example.com/en/tomorrow blog.thetraveller.example.com/fr/paris
www.physicsforum.example.org/thread/901 museum.example.net/de/ausstellung health.example.org/advice/sleep
www.opentextbooks.example.com/biology/3 blog.codingdiary.example.net/python/5 parliament.example.org/debates/2019
www.birdwatch.example.com/species/owl astronomy.example.net/planets.html m.localpaper.example.org/en/621
www.theatre.example.com/reviews/44 farmers-market.example.org/opening-hours stories.example.net/es/cuento/8
www.winterhiking.example.com/trails/6 trackandfield.example.org/results/100m blog.woodwork.example.net/joints
www.university.example.org/courses/law encyclopedia.example.com/en/Thorium archive.example.net/letters/1843
www.railways.example.com/timetable/9 knitting.example.org/patterns/12 blog.sailing.example.net/en/knots
music.example.com/theory/scales www.chess-club.example.org/openings languages.example.net/fr/verbes
www.better-writing.example.com/grammar ships.example.org/models/2 philosophy.example.net/en/ethics/41
www.gazette.example.com/de/politik/3 geology.example.org/rocks/basalt blog.thinker.example.net/2020/essay
www.translations.example.com/en/poems nutrition.example.org/vegetables townhall.example.net/minutes/55
www.reading-room.example.com/en/novels/18 blog.mountains.example.org/es/andes science.example.net/papers/8812
www.other-voices.example.com/interviews/7 nation.example.org/en/history/14 stones-and-trees.example.net/fr/245
www.thesaurus.example.org/entries/tree motion.example.com/en/mechanics/3 www.edition.example.net/de/buch/66
"""


def _part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)([^?#]*)", group), F.lit(""))


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case; else empty."""
    return F.translate(_part(url, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return _part(url, 2)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The verdict and text of the longest rule that fits, else null.

    A rule fits its host and all subdomains, if the path begins with the rule's.
    """
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def _grams(text: Column) -> Column:
    """All runs of 3, 4 and 5 characters of a text between two spaces."""
    whole = F.concat(F.lit(" "), text, F.lit(" "))
    return F.concat(*[F.regexp_extract_all(whole, F.lit(f"(?s)(?=(.{{{n}}}))"), F.lit(1)) for n in GRAMS])


def _described(urls: DataFrame) -> DataFrame:
    return urls.withColumns({"host_grams": _grams(F.col("host")), "path_grams": _grams(F.col("path"))})


def url_model(labelled: DataFrame, url: str = "url", label: str = "blocked") -> PipelineModel:
    """A classifier from addresses marked 1 (to block) or 0. Rows with nulls are skipped; both marks must occur."""
    rows = labelled.select(labelled[url].alias("url"), labelled[label].cast("double").alias("label")).dropna()
    steps = [HashingTF(numFeatures=FEATURES, binary=True, inputCol=f"{part}_grams", outputCol=f"{part}_features")
             for part in ("host", "path")]
    both = VectorAssembler(inputCols=["host_features", "path_features"], outputCol="features")
    learner = LogisticRegression(regParam=0.02, standardization=False, maxIter=100)
    return fitted(
        Pipeline(stages=[*steps, both, learner]),
        _described(rows.select("label", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))))


def example_urls(spark: SparkSession) -> DataFrame:
    """The labelled addresses of this module (url, blocked)."""
    rows = [(f"https://{u}", mark) for mark, urls in ((1, BLOCKED), (0, ALLOWED)) for u in urls.split()]
    return spark.createDataFrame(rows, "url string, blocked int").coalesce(1)


def url_verdicts(pages: DataFrame, model: PipelineModel, rules: Sequence[tuple[str, str]] = RULES,
                 url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (the one that decided, else null) and ``verdict``.

    ``verdict`` is allow or block. An address that is null or has no ``://``
    has an empty host and path, and the model judges those.
    """
    rows = packed(pages, host=host_of(pages[url]), path=path_of(pages[url]))
    judged = model.transform(_described(rows)).withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    learned = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return unpacked(judged.select("row", "host", "path", F.col("found.rule").alias("rule"),
                                  F.coalesce("found.verdict", learned).alias("verdict")),
                    "host", "path", "rule", "verdict")


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each web page may enter the corpus by its address."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url")
    return url_verdicts(pages, url_model(example_urls(spark))).select("page_id", "host", "path", "rule", "verdict")
