"""Mixing overlapping sources to target weights by minimum-cost flow.

Documents are grouped by the set of sources they belong to. Every group can be
routed to any of its sources, once for free and again at a growing cost, so a
flow of least cost fills the sources' quotas with as few repeats as possible.
Only the groups of sources that share documents reach the planner, a row each;
other sources simply fill their quotas. The plan tells how many words each group gives; a seeded order of the documents then decides
which of them are taken once more than the others.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leasehold.llm.rows import numbered, packed, unpacked, written

BUCKET_BITS = 10


def with_targets(sources: DataFrame, total: float, limit: float) -> DataFrame:
    """``sources`` (size, weight) with ``target``: ``total`` shared by weight, but no share above ``limit`` times its size.

    What is cut off is shared again by weight among the others. Each round adds
    up the sources that are full so far, so no more than two sums reach the driver.
    """
    level, most = 0.0, F.col("size") * F.lit(float(limit))
    while True:
        full = most <= F.lit(level) * F.col("weight")
        sums = sources.agg(F.sum(F.when(full, most).otherwise(0)).alias("full"),
                           F.sum(F.when(full, 0).otherwise(F.col("weight"))).alias("weight")).first()
        if not sums["weight"] or (total - sums["full"]) / sums["weight"] <= level:
            return sources.withColumn("target", F.least(most, F.lit(level) * F.col("weight")))
        level = (total - sums["full"]) / sums["weight"]


def routed(groups: Sequence[tuple[float, Sequence[int]]], wanted: Sequence[float], repeats: int) -> list[float]:
    """How much each group gives in a minimum-cost flow.

    ``groups`` are (size, sources). The n-th pass over a group costs n - 1 per
    word and a group is passed at most ``repeats`` times. Flow is augmented
    along cheapest paths until no quota can be filled further.
    """
    start, end = 0, 1 + len(groups) + len(wanted)
    room: list[float] = []
    heads: list[int] = []
    costs: list[int] = []
    out: list[list[int]] = [[] for _ in range(end + 1)]

    def edge(a: int, b: int, capacity: float, cost: int) -> None:
        for x, y, r, c in ((a, b, capacity, cost), (b, a, 0.0, -cost)):
            out[x].append(len(heads))
            heads.append(y)
            room.append(r)
            costs.append(c)

    for g, (size, members) in enumerate(groups):
        for n in range(repeats):
            edge(start, 1 + g, size, n)
        for s in members:
            edge(1 + g, 1 + len(groups) + s, size * repeats, 0)
    for s, w in enumerate(wanted):
        edge(1 + len(groups) + s, end, w, 0)
    least = 1e-9 * (1 + sum(wanted))
    while True:
        far, by, queue, queued = [float("inf")] * (end + 1), [-1] * (end + 1), deque([start]), {start}
        far[start] = 0
        while queue:
            a = queue.popleft()
            queued.discard(a)
            for e in out[a]:
                if room[e] > least and far[a] + costs[e] < far[heads[e]]:
                    far[heads[e]], by[heads[e]] = far[a] + costs[e], e
                    if heads[e] not in queued:
                        queue.append(heads[e])
                        queued.add(heads[e])
        if by[end] < 0:
            break
        path, at = [], end
        while at != start:
            path.append(by[at])
            at = heads[by[at] ^ 1]
        flow = min(room[e] for e in path)
        for e in path:
            room[e] -= flow
            room[e ^ 1] += flow
    return [sum(room[e ^ 1] for e in out[start] if heads[e] == 1 + g) for g in range(len(groups))]


def _planned(groups: DataFrame, sources: DataFrame, repeats: int) -> DataFrame:
    """How many words each group gives, as (group, given).

    A group whose source is in no group of several sources gives what its
    source is to have. The others are routed together.
    """
    single = groups.where(F.size("sources") == 1).select("group", "size", F.col("sources")[0].alias("source"))
    several = groups.where(F.size("sources") > 1).select("group", "size", F.explode("sources").alias("source"))
    shared = several.select("source").distinct()
    alike = F.col("source").eqNullSafe(F.col("of"))
    alone = single.join(shared.withColumnRenamed("source", "of"), alike, "left_anti").join(
        sources.select(F.col("source").alias("of"), "target"), alike).select("group", F.col("target").alias("given"))
    routes = several.unionByName(single.join(shared.withColumnRenamed("source", "of"), alike, "left_semi")).join(
        sources.select(F.col("source").alias("of"), "target", "place"), alike).select("group", "size", "place", "target").collect()
    if not routes:
        return alone
    wanted = {r["place"]: r["target"] for r in routes}
    number = {place: i for i, place in enumerate(sorted(wanted))}
    members: dict[str, tuple[int, list[int]]] = {}
    for r in routes:
        members.setdefault(r["group"], (r["size"], []))[1].append(number[r["place"]])
    names = sorted(members)
    given = routed([(members[g][0], sorted(members[g][1])) for g in names], [wanted[p] for p in sorted(wanted)], repeats)
    return alone.unionByName(groups.sparkSession.createDataFrame(
        [(g, float(x)) for g, x in zip(names, given)], "group string, given double"))


def mixed_copies(docs: DataFrame, size: Column, sources: Column, order: Sequence[Column],
                 weights: Sequence[float] = (5, 2, 1), share: float = 1.5, repeats: int = 2, seed: int = 0) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``, how often the mix takes each row.

    ``sources`` is an array of source names, of which null is one; a row
    without any is not taken. Sources in order of their code points, null last,
    take the weights in turn and share ``share`` times all sizes (see
    :func:`with_targets`). ``source_size`` and ``target`` are those of the
    row's first source. The rows of a group are ordered by a hash of ``order``
    and ``seed``, so runs agree; rows equal in ``order`` are taken together. A
    null size counts as 0. There may be any number of sources. Only those that
    share documents with others reach the flow planner, with a row for each of
    their sets.
    """
    rows = packed(docs, size=F.coalesce(size.cast("long"), F.lit(0).cast("long")),
                  sources=F.array_sort(F.array_distinct(sources)), spot=F.xxhash64(F.lit(seed), *order))
    rows = rows.withColumn("group", F.to_json("sources")).withColumn("bucket", F.shiftright("spot", 64 - BUCKET_BITS))
    sized = written(rows.select("group", "sources", "bucket", "spot", "size"), "mix")
    groups = written(sized.groupBy("group").agg(F.first("sources").alias("sources"), F.sum("size").alias("size")), "groups")
    totals = groups.select(F.explode("sources").alias("source"), "size").groupBy("source").agg(F.sum("size").alias("size"))
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    named = numbered(totals, [F.asc_nulls_last("source")], "place").withColumn("weight", turn)
    total = share * (groups.agg(F.sum("size")).first()[0] or 0)
    named = written(with_targets(named, total, repeats), "targets")
    first = named.select(F.col("source").alias("of"), F.col("size").alias("source_size"), "target")
    whole = F.when(F.col("size") > 0, F.least(F.lit(repeats), F.floor(F.col("given") / F.col("size")))).otherwise(0).cast("int")
    plan = groups.join(_planned(groups, named, repeats), "group", "left").join(
        first, F.get("sources", F.lit(0)).eqNullSafe(F.col("of")) & (F.size("sources") > 0), "left").select(
        "group", F.coalesce(whole, F.lit(0)).alias("whole"), "given", F.coalesce("source_size", F.lit(0)).alias("source_size"),
        F.coalesce("target", F.lit(0.0)).alias("target"), F.col("size").alias("own"))
    plan = written(plan.select("group", "whole", "source_size", "target", F.when(
        F.col("whole") < repeats, F.col("given") - F.col("whole") * F.col("own")).otherwise(0.0).alias("rest")), "plan")
    chosen = written(plan.join(_last_spots(sized, plan), "group", "left").select(
        "group", "whole", "source_size", "target", "last"), "chosen")
    taken = rows.join(chosen, "group").withColumn(
        "copies", F.col("whole") + F.when(F.col("spot") <= F.col("last"), 1).otherwise(0))
    return unpacked(taken, "size", "source_size", "target", "copies")


def mixture(docs: DataFrame, size: Column, sources: Column, order: Sequence[Column], **options) -> DataFrame:
    """The rows the mix takes, each as often as it takes it, with the columns they came with."""
    mix = mixed_copies(packed(docs, size=size, sources=sources, order=F.struct(*order)),
                       F.col("size"), F.col("sources"), [F.col("order")], **options)
    return mix.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def _last_spots(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Per group, the last place in seeded order up to which its documents fill ``rest``.

    Sums per bucket of places find the bucket in which ``rest`` is reached;
    only that bucket's rows are put in order.
    """
    sums = rows.groupBy("group", "bucket").agg(F.sum("size").alias("n"))
    before = Window.partitionBy("group").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    edge = sums.join(groups.select("group", "rest"), "group").where(
        (F.col("rest") > 0) & (F.col("before") < F.col("rest")) & (F.col("before") + F.col("n") >= F.col("rest")))
    inside = Window.partitionBy("group").orderBy("spot")
    near = rows.select("group", "bucket", "spot", "size").join(edge, ["group", "bucket"])
    near = near.withColumn("upto", F.col("before") + F.sum("size").over(inside))
    fits = near.where(F.col("upto") - F.col("size") / 2 <= F.col("rest")).groupBy("group").agg(
        F.max("spot").alias("inside"))
    start = F.shiftleft(F.col("bucket").cast("long"), 64 - BUCKET_BITS) - 1
    return edge.join(fits, "group", "left").select(
        "group", F.coalesce("inside", F.when(F.col("bucket") > -(1 << BUCKET_BITS - 1), start)).alias("last"))


def word_count(text: Column) -> Column:
    """Words separated by ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix of the sources at weights 5 : 2 : 1 takes."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("words"))
    mix = mixed_copies(sized, F.col("words"), F.array("source"), [F.col("doc_id")])
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                      "copies", "source")
