"""Carrying a caller's columns through an operator without name clashes.

Operators pack every input column into one struct, work beside it under their
own names, and unpack it at the end. A result column replaces an input column
of the same name (names compare without case, as Spark's do).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leasehold.session import scratch_path

ROW = "row"


def packed(df: DataFrame, **columns: Column) -> DataFrame:
    """``row`` (all columns of ``df``) followed by the named expressions."""
    return df.select(F.struct(*[df[c] for c in df.columns]).alias(ROW), *[e.alias(n) for n, e in columns.items()])


def unpacked(df: DataFrame, *results: str) -> DataFrame:
    """The packed columns again, then the named result columns."""
    taken = {r.lower() for r in results}
    fields = [f for f in df.schema[ROW].dataType.fieldNames() if f.lower() not in taken]
    return df.select(*[F.col(ROW).getField(f).alias(f) for f in fields], *results)


def bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` stored once in the session's shared folder and read back from there."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``df`` with its rows numbered from 0 in ``order`` as ``name``, without bringing them into one task.

    The rows are stored once in that order; a row's number is its place in its
    partition plus the counts of the partitions before.
    """
    placed = written(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        name, F.monotonically_increasing_id()), "numbered")
    part, total, before = F.shiftright(name, 33), 0, []
    for r in placed.groupBy(part.alias("part")).count().orderBy("part").collect():
        before.append((r["part"], total))
        total += r["count"]
    starts = df.sparkSession.createDataFrame(before, "part long, before long")
    return placed.withColumn("part", part).join(F.broadcast(starts), "part").withColumn(
        name, F.col("before") + F.col(name).bitwiseAND(F.lit((1 << 33) - 1))).drop("part", "before")
