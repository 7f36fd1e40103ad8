"""Lazy access to a set of sources by name."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from leasehold.sources.readers import read_parquet_table


class Tables:
    """Sources of one extract root, read on first use.

    ``Tables.parquet(spark, root)`` reads ``<root>/<name>.parquet``;
    ``Tables.of(frames)`` wraps frames that are already built (CSV scans,
    test rows, one day's slice). Attribute and item access both work:
    ``t.receipts`` or ``t["receipts"]``.
    """

    def __init__(self, loader: Callable[[str], DataFrame]):
        self._loader = loader
        self._cache: dict[str, DataFrame] = {}

    @classmethod
    def parquet(cls, spark: SparkSession, root: str) -> Tables:
        return cls(lambda name: read_parquet_table(spark, root, name))

    @classmethod
    def of(cls, frames: Mapping[str, DataFrame]) -> Tables:
        frames = dict(frames)
        return cls(frames.__getitem__)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self._loader(name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]

    def map(self, fn: Callable[[str, DataFrame], DataFrame]) -> Tables:
        """A new set whose every source is ``fn(name, source)``."""
        return Tables(lambda name: fn(name, self[name]))
