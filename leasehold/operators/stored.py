"""Merging rows into a stored Parquet table by key.

The table is partitioned by ranges of its whole-number key. A merge reads the
ranges that its rows touch, combines both, and lets Spark's dynamic partition
overwrite put the result in their place. New files are complete before any old
one goes. The swap itself is a delete and a rename per range: should a job die
in that instant, merge the extracts of that range again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

RANGE = "key_range"


def merge_into(path: str, rows: DataFrame, key: str, combine: Callable[[DataFrame], DataFrame],
               keys_per_range: int = 1_000_000) -> None:
    """Make the table at ``path`` hold ``combine(stored and new rows)``.

    ``combine`` gets all rows of the touched ranges and returns the same
    columns. It must give the same result however the rows were split into
    merges, so new rows need not be combined beforehand. The first merge
    creates the table.
    """
    spark, place = rows.sparkSession, F.floor(F.col(key) / keys_per_range)
    touched = [r[0] for r in rows.select(place.alias(RANGE)).distinct().collect()]
    if not touched:
        return
    try:
        stored = spark.read.schema(StructType([*rows.schema, StructField(RANGE, LongType())])).parquet(path).where(F.col(RANGE).isin(touched))
        rows = rows.unionByName(stored.drop(RANGE))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    # rows dealt by key serve both the grouping in combine and the files of each range: one shuffle for all
    (combine(rows.repartitionByRange(key)).withColumn(RANGE, place).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(RANGE).parquet(path))
