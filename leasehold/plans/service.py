"""Tenants' service requests: troubles that keep coming back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leasehold.functions.rules import norm_label, parse_date
from leasehold.operators.versions import distinct_by_key
from leasehold.plans.jobs import on_parquet
from leasehold.sources.tables import Tables


def repeat_service_requests_df(t: Tables, max_gap_days: int = 30) -> DataFrame:
    """Episodes of requests of one tenancy on one subject, each request at most
    ``max_gap_days`` after the one before.

    Requests are first counted per day, so a tenancy with very many requests
    brings no more rows to the windows than there are days.
    """
    closed = F.coalesce(norm_label("Status").isin("resolved", "rejected"), F.lit(False))
    rows = distinct_by_key(t.service_requests.select("Id", "TenantId", "ReportedDate", "Category", "Status"), "Id").select(
        F.col("TenantId").alias("tenancy_id"), norm_label("Category", "unknown").alias("category"),
        parse_date("ReportedDate").alias("day"), F.when(closed, 0).otherwise(1).alias("open"))
    days = rows.dropna(subset=["tenancy_id", "day"]).groupBy("tenancy_id", "category", "day").agg(
        F.count(F.lit(1)).alias("n"), F.sum("open").alias("open"))
    order = Window.partitionBy("tenancy_id", "category").orderBy("day")
    days = days.withColumn("quiet", F.datediff("day", F.lag("day").over(order)))
    starts = F.when(F.col("quiet") <= max_gap_days, 0).otherwise(1)
    days = days.withColumn("starts", starts).withColumn("episode", F.sum("starts").over(order))
    return days.groupBy("tenancy_id", "category", "episode").agg(
        F.min("day").alias("first_date"), F.max("day").alias("last_date"), F.sum("n").alias("requests"),
        F.sum("open").alias("unresolved"), F.max(F.when(F.col("starts") == 1, F.col("quiet"))).alias("quiet_days"))


repeat_service_requests = on_parquet(repeat_service_requests_df)
