"""Turning a report over :class:`~leasehold.sources.Tables` into a job over a
folder of Parquet sources."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from leasehold.sources.tables import Tables


def on_parquet(fn: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """``fn(tables, **params)`` as ``job(spark, root, **params)`` reading
    ``<root>/<name>.parquet``."""
    def job(spark: SparkSession, root: str, **params) -> DataFrame:
        return fn(Tables.parquet(spark, root), **params)
    job.__name__ = fn.__name__.removesuffix("_df")
    job.__qualname__ = job.__name__
    job.__doc__ = fn.__doc__
    return job
