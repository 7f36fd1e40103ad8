"""Fitting Spark ML pipelines whose models score rows in any session."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame

from leasehold.session import scratch_path


def fitted(pipeline: Pipeline, rows: DataFrame) -> PipelineModel:
    """The pipeline fitted to ``rows``, stored in the shared folder and read back.

    A fresh logistic regression carries its training summary, and with it the
    session, into every task that scores rows. A session that has observed a
    write cannot be sent to tasks. The stored model has no summary.
    """
    path = scratch_path(rows.sparkSession, "model")
    pipeline.fit(rows).save(path)
    return PipelineModel.load(path)
