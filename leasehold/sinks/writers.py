"""Writing warehouse tables.

A :class:`Target` names where tables go: a folder with one sub-folder per
table in a file format (Parquet by default), or a JDBC database. Four write
disciplines are offered:

* :func:`write_overwrite` -- replace the table (full refresh);
* :func:`write_append` -- add rows, no de-duplication (daily append);
* :func:`write_truncate` -- empty the table and load; over JDBC the table's
  definition is kept (``truncate=true``), for files the folder is rewritten;
* :func:`replace_slice` -- replace only the rows of a range of days,
  partitioned by a date column. Spark's dynamic partition overwrite
  stages the new files and swaps whole partitions at commit, so a write that
  stops midway leaves the previous slice in place and a rerun replaces it.

The table writes report the rows written. They are counted while they are
written, so loads that run side by side do not count each other's rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Target:
    """Where warehouse tables are written. Options are passed to the writer
    unchanged (for JDBC: ``user``, ``password``, ``driver``, ``batchsize``,
    ``numPartitions`` ...) and never logged."""
    root: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    jdbc_url: str | None = None

    @property
    def is_jdbc(self) -> bool:
        return self.jdbc_url is not None

    def location(self, table: str) -> str:
        if self.is_jdbc:
            return table
        return f"{self.root.rstrip('/')}/{table}"

    def _writer(self, df: DataFrame, mode: str):
        w = df.write.mode(mode)
        if self.is_jdbc:
            w = w.format("jdbc").option("url", self.jdbc_url)
        else:
            w = w.format(self.format)
        return w.options(**dict(self.options))

    def save(self, df: DataFrame, table: str, mode: str, **extra) -> None:
        w = self._writer(df, mode)
        partition_by = extra.pop("partition_by", None)
        if partition_by:
            w = w.partitionBy(*partition_by)
        w = w.options(**{k: str(v) for k, v in extra.items()})
        if self.is_jdbc:
            w.option("dbtable", table).save()
        else:
            w.save(self.location(table))

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        if self.is_jdbc:
            return (spark.read.format("jdbc").option("url", self.jdbc_url).option("dbtable", table)
                    .options(**dict(self.options)).load())
        return spark.read.format(self.format).options(**dict(self.options)).load(self.location(table))


def _written(df: DataFrame, target: Target, table: str, mode: str, **extra) -> int:
    """Save ``df`` and return how many rows that wrote, counted on the way."""
    rows = Observation()
    target.save(df.observe(rows, F.count(F.lit(1)).alias("rows")), table, mode, **extra)
    return rows.get["rows"]


def write_overwrite(df: DataFrame, target: Target, table: str) -> int:
    """Replace ``table`` with ``df``; returns the rows written."""
    return _written(df, target, table, "overwrite")


def write_append(df: DataFrame, target: Target, table: str) -> int:
    """Append ``df`` to ``table`` without de-duplication; returns the rows written."""
    return _written(df, target, table, "append")


def write_truncate(df: DataFrame, target: Target, table: str) -> int:
    """Empty ``table`` and load ``df``, keeping a JDBC table's definition."""
    return _written(df, target, table, "overwrite", **({"truncate": "true"} if target.is_jdbc else {}))


def replace_slice(df: DataFrame, target: Target, table: str, days: tuple[dt.date, dt.date],
                  column: str = "load_date") -> None:
    """Replace the partitions of ``table`` for all ``days`` (first and last)
    with ``df``, leaving other partitions untouched. A day in that range for
    which ``df`` has no rows ends up empty. Callers that need the slice sizes
    read them back with a partition filter."""
    if target.is_jdbc:
        raise NotImplementedError("slice replacement needs a partitioned file target")
    # adaptive execution sizes the files per slice: small days are coalesced,
    # a very large day is split, instead of one file per task and day
    stale = _days_without_rows(df, target, table, days, column)
    df = df.hint("rebalance", column)
    target.save(df, table, "overwrite", partition_by=[column], partitionOverwriteMode="dynamic")
    for day in stale:
        df.drop(column).limit(0).write.format(target.format).mode("overwrite").save(
            f"{target.location(table)}/{column}={day.isoformat()}")


def _days_without_rows(df: DataFrame, target: Target, table: str, days: tuple[dt.date, dt.date],
                       column: str) -> list[dt.date]:
    """The stored days in the range that have rows in ``table`` but none in ``df``."""
    try:
        stored = target.read(df.sparkSession, table)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return []
    held = stored.where(F.col(column).between(*map(F.lit, days))).select(column).distinct()
    if held.isEmpty():
        return []
    return [r[0] for r in held.join(df.select(column).distinct(), column, "left_anti").collect()]
