"""Row versions across daily extracts.

A source re-sends a row in a later extract when it changes, and overlapping
downloads repeat rows exactly. The current state of a key is its row from the
greatest ``extract_date``. Selection is an aggregation with a struct maximum:
Spark combines map-side first, so a key repeated on many rows reaches the
shuffle as one row per partition, and nothing holds a whole group in memory.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str = "Id", cols: Iterable[str] | None = None,
                   order: str = "extract_date") -> DataFrame:
    """One row per ``key``: the row with the greatest ``order``.

    Rows equal in key and order are expected to be copies; among them the
    choice is deterministic (the greatest by value). ``cols`` limits the
    columns carried (default all).
    """
    cols = [c for c in (cols if cols is not None else df.columns) if c not in (key, order)]
    out = df.groupBy(key).agg(F.max(F.struct(F.col(order).alias(order), *[F.col(c) for c in cols])).alias("__v"))
    return out.select(key, *[F.col(f"__v.{c}").alias(c) for c in [order, *cols]])


def distinct_by_key(df: DataFrame, key: str | Iterable[str]) -> DataFrame:
    """Drop exact repeated rows of a source whose rows equal in ``key`` are
    copies. Shuffles only on the key (not on every column, which may include
    long free text) and combines map-side."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)
