"""Results of streaming jobs as Parquet folders, one per micro-batch.

Spark's state store hands each micro-batch the keys that changed, with their
new values in full. A batch writes just those to its own folder, ``batch=<id>``,
and readers take every key from the newest batch that holds it. A run stopped in the
middle of a write loses nothing: the restarted job repeats the batch and
replaces its folder. A table belongs to one stream checkpoint, which numbers
the batches, and never holds more rows than the stream had.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_changes(changes: DataFrame, path: str, batch_id: int) -> None:
    """Store a micro-batch's changed keys."""
    changes.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{path}/batch={batch_id}")


def newest_rows(spark: SparkSession, path: str, columns: str, keys: list[str]) -> DataFrame:
    """Every key's newest row, with ``columns`` (names and types). A table not written yet is empty."""
    schema = StructType.fromDDL(columns)
    try:
        stored = spark.read.schema(f"{columns}, batch long").parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    values = [c for c in schema.names if c not in keys]
    newest = stored.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("newest"))
    return newest.select(*[F.col(c) if c in keys else F.col(f"newest.{c}").alias(c) for c in schema.names])
