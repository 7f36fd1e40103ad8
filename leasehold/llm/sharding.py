"""Hilbert-curve ordering of documents into shards of equal row counts.

Several metadata columns are quantised into a grid, the grid cells are
numbered along a Hilbert curve, and the documents, sorted by that number, are
cut into runs. Each run is a small region of the grid, so every file of a
shard has narrow minimum and maximum values in *all* of the columns and a
filter on any of them skips most files.

The global order comes from one range-partitioned shuffle whose result is
written once to the session's shared folder; a document's rank is its place in
its partition plus the row counts of the partitions before it. No task sees
more than one partition, however uneven the columns are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from leasehold.llm.rows import packed, unpacked, written

PLACE_BITS = 33


def _common_prefix(a: str | None, b: str | None) -> int:
    """Bytes that every value between ``a`` and ``b`` begins with."""
    x, y = (a or "").encode(), (b or "").encode()
    n = next((i for i, (p, q) in enumerate(zip(x, y)) if p != q), min(len(x), len(y)))
    return n


def _numbers(docs: DataFrame, dimensions: Sequence[str]) -> list[Column]:
    """Each dimension as a number that keeps its order: numbers as they are,
    other values by the six bytes after the prefix that all values share."""
    text = [d for d in dimensions if not isinstance(docs.schema[d].dataType, NumericType)]
    ends = {}
    if text:
        row = docs.agg(*[f(docs[d].cast("string")).alias(f"{n}{i}") for i, d in enumerate(text)
                         for n, f in (("lo", F.min), ("hi", F.max))]).first()
        ends = {d: _common_prefix(row[f"lo{i}"], row[f"hi{i}"]) for i, d in enumerate(text)}

    def number(d: str) -> Column:
        if d not in ends:
            return docs[d].cast("double")
        six = F.substring(docs[d].cast("string").cast("binary"), ends[d] + 1, 6)
        return F.conv(F.rpad(F.hex(six), 12, "0"), 16, 10).cast("double")

    return [number(d) for d in dimensions]


def _cells(docs: DataFrame, dimensions: Sequence[str], bits: int) -> list[Column]:
    """Each dimension's grid coordinate: 0 for null, then 1 to 2**bits - 1 by
    quantiles over all rows."""
    numbers = _numbers(docs, dimensions)
    steps = 2 ** bits - 1
    at = [i / steps for i in range(1, steps)]
    cuts = docs.agg(*[F.percentile_approx(n, at, 10_000).alias(f"q{i}") for i, n in enumerate(numbers)]).first()
    out = []
    for i, n in enumerate(numbers):
        above = [F.when(n > c, 1).otherwise(0) for c in sorted(set(cuts[i] or []))]
        out.append(F.when(n.isNull(), 0).otherwise(sum(above, F.lit(1))).cast("long"))
    return out


def hilbert_index(grid: DataFrame, coordinates: Sequence[str], bits: int) -> DataFrame:
    """``grid`` with ``curve``, the place along the Hilbert curve of every point.

    Coordinates have ``bits`` bits and are replaced on the way: low bits are
    exchanged or inverted from the top bit down, then read as a Gray code.
    """
    names, rest = list(coordinates), [c for c in grid.columns if c not in coordinates]
    first, last = names[0], names[-1]

    def step(df: DataFrame, **changed: str) -> DataFrame:
        return df.select(*rest, *[F.expr(changed.get(c, f"`{c}`")).alias(c) for c in names])

    for b in range(bits - 1, 0, -1):
        power, low = 1 << b, (1 << b) - 1
        grid = step(grid, **{first: f"if(`{first}` & {power} != 0, `{first}` ^ {low}, `{first}`)"})
        for c in names[1:]:
            swap = f"((`{first}` ^ `{c}`) & {low})"
            grid = step(grid, **{first: f"if(`{c}` & {power} != 0, `{first}` ^ {low}, `{first}` ^ {swap})",
                                 c: f"if(`{c}` & {power} != 0, `{c}`, `{c}` ^ {swap})"})
    for a, c in zip(names, names[1:]):
        grid = step(grid, **{c: f"`{c}` ^ `{a}`"})
    flip = " ^ ".join(f"if(`{last}` & {1 << b} != 0, {(1 << b) - 1}, 0)" for b in range(bits - 1, 0, -1)) or "0"
    grid = step(grid, **{c: f"`{c}` ^ ({flip})" for c in names})
    bit = [F.expr(f"shiftleft((shiftright(`{c}`, {b}) & 1), {b * len(names) + len(names) - 1 - i})")
           for b in range(bits) for i, c in enumerate(names)]
    return grid.select(*rest, sum(bit, F.lit(0)).cast("long").alias("curve"))


def curve_places(spark: SparkSession, dimensions: int, bits: int) -> DataFrame:
    """The whole grid, a row for each ``cell`` with its place ``curve`` on the Hilbert curve."""
    names = [f"x{i}" for i in range(dimensions)]
    cells = spark.range(1 << dimensions * bits).select(F.col("id").alias("cell"), *[
        F.expr(f"shiftright(id, {i * bits}) & {(1 << bits) - 1}").alias(c) for i, c in enumerate(names)])
    return hilbert_index(cells, names, bits)


def hilbert_shards(docs: DataFrame, dimensions: Sequence[str], shards: int, ties: Sequence[str] = (),
                   bits: int = 4) -> DataFrame:
    """``docs`` with ``curve`` (long), ``shard`` (0 to ``shards`` - 1) and
    ``slot`` (0, 1, ... within the shard).

    Shards hold the same number of rows, give or take one. Rows with equal
    curve places are ordered by ``ties``; rows that agree in all of these are
    interchangeable. A null is a grid coordinate of its own, before all
    values. An empty table gives an empty result, and a table smaller than
    ``shards`` leaves some shards empty. The grid has 2**(``bits`` times the
    number of dimensions) cells, which may be 65,536 at most.
    """
    if bits * len(dimensions) > 16:
        raise ValueError("the grid has more than 65,536 cells")
    cells = _cells(docs, dimensions, bits)
    cell = sum((F.shiftleft(c, i * bits) for i, c in enumerate(cells)), F.lit(0).cast("long"))
    places = curve_places(docs.sparkSession, len(cells), bits)
    keyed = packed(docs, cell=cell, **{f"tie{i}": docs[c] for i, c in enumerate(ties)}).join(F.broadcast(places), "cell")
    order = ["curve", *[f"tie{i}" for i in range(len(ties))]]
    placed = keyed.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "row", "curve", F.monotonically_increasing_id().alias("place"))
    return _ranked(docs.sparkSession, written(placed, "curve-order"), shards)


def _ranked(spark: SparkSession, placed: DataFrame, shards: int) -> DataFrame:
    """Shards and slots from each row's place: partition number above ``PLACE_BITS``, row number below."""
    run = F.shiftright("place", PLACE_BITS)
    counts = sorted((r["run"], r["n"]) for r in placed.groupBy(run.alias("run")).agg(F.count("*").alias("n")).collect())
    before, total = [], 0
    for k, n in counts:
        before.append((k, total))
        total += n
    offsets = F.broadcast(spark.createDataFrame(before, "run long, before long"))
    rank = F.col("before") + F.col("place").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    ranked = placed.withColumn("run", run).join(offsets, "run").withColumn("rank", rank)
    shard = F.expr(f"rank * {shards} div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return unpacked(ranked.withColumn("shard", shard.cast("int")).withColumn("slot", F.col("rank") - first),
                    "curve", "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder of Parquet files per shard, in curve order within each file."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in eight shards of equal row counts, placed by source,
    language and size. Copies of a text that agree in these lie side by side."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{root}/documents.parquet").select(
        "doc_id", "source", "lang", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = hilbert_shards(docs, ["source", "lang", "size"], 8, ties=["text_crc32", "doc_id"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "curve", "source", "lang")
