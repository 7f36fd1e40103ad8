"""Alerts for invoices that stay unpaid, raised once each.

Invoices, their lines and receipts stream in day by day, and the few columns
that matter are kept by Spark's file sink, which stores every row exactly once
across restarts. After each run, the invoices whose alert date has passed are
judged on the rows extracted up to that date. Later rows never count, so a
verdict is the same whenever it is reached, and alerts raised before are left
out. A run that stops anywhere is made up for by the next one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leasehold.functions.rules import MONEY, money0, parse_date
from leasehold.operators.versions import distinct_by_key
from leasehold.plans.accounts import is_live, is_posted

KEPT = ("Id long, extract_date date, invoice_id long, tenancy_id long, due_date string, status string, amount string, "
        "kind string")
UNPAID = "invoice_id long, tenancy_id long, due_date date, alert_date date, outstanding decimal(18,2)"


def _kept(stream: DataFrame, kind: str, **columns: str) -> DataFrame:
    wanted = [c.split() for c in KEPT.split(", ")[2:-1]]
    return stream.select("Id", "extract_date", *[
        (F.col(columns[name]) if name in columns else F.lit(None)).cast(type_).alias(name) for name, type_ in wanted],
        F.lit(kind).alias("kind"))


def due_alerts(rows: DataFrame, raised: DataFrame, until: dt.date, grace_days: int) -> DataFrame:
    """The alerts dated before ``until`` that are not among ``raised``."""
    invoices, items, receipts = (rows.where(F.col("kind") == k) for k in ("invoice", "item", "receipt"))
    first = invoices.groupBy("Id").agg(F.min(F.struct("extract_date", "due_date")).alias("first")).select(
        F.col("Id").alias("invoice"), parse_date("first.due_date").alias("due"), F.col("first.extract_date").alias("since"))
    judged = first.where(F.col("due").isNotNull()).select(
        "invoice", "due", F.greatest(F.date_add("due", grace_days), "since").alias("alert_date"))
    judged = judged.where(F.col("alert_date") < F.lit(until)).join(
        raised.select(F.col("invoice_id").alias("invoice")), "invoice", "left_anti")
    in_time = F.col("extract_date") <= F.col("alert_date")

    by_then = invoices.join(judged, (invoices["Id"] == judged["invoice"]) & in_time).groupBy("invoice", "due", "alert_date").agg(
        F.max(F.struct("extract_date", "tenancy_id", "status")).alias("v"))
    live = by_then.where(is_live("v.status")).select("invoice", "v.tenancy_id", "due", "alert_date")

    billed = distinct_by_key(items, "Id").select("invoice_id", "extract_date", F.lit(None).cast("date").alias("replaced"),
                                                 money0("amount").alias("owed"))
    versions = distinct_by_key(receipts, ["Id", "extract_date"]).withColumn(
        "replaced", F.lead("extract_date").over(Window.partitionBy("Id").orderBy("extract_date")))
    paid = versions.where(is_posted("status")).select("invoice_id", "extract_date", "replaced", (-money0("amount")).alias("owed"))
    standing = in_time & (F.col("replaced").isNull() | (F.col("replaced") > F.col("alert_date")))
    entries = billed.union(paid).where(F.col("invoice_id").isNotNull())
    owed = entries.join(live, (entries["invoice_id"] == live["invoice"]) & standing).groupBy(
        "invoice", "tenancy_id", "due", "alert_date").agg(F.sum("owed").cast(MONEY).alias("outstanding"))
    return owed.where("outstanding > 0").select(
        F.col("invoice").alias("invoice_id"), "tenancy_id", F.col("due").alias("due_date"), "alert_date", "outstanding")


def read_unpaid_invoice_alerts(spark: SparkSession, output: str) -> DataFrame:
    """All alerts raised so far."""
    try:
        return spark.read.schema(UNPAID).parquet(f"{output}/alerts")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], UNPAID)


def unpaid_invoice_alerts(invoices: DataFrame, items: DataFrame, receipts: DataFrame, output: str, checkpoint: str,
                          grace_days: int = 10) -> None:
    """Take in what the three streams hold now, then raise the alerts that are due.

    An invoice is judged at the end of its alert date: ``grace_days`` after the
    due date of its first version, or the day of its first extract if that is
    later. The newest extract day may still be incomplete, so only earlier
    alert dates are judged. Run it after each day's extracts have arrived.
    """
    spark = invoices.sparkSession
    rows = _kept(invoices, "invoice", tenancy_id="TenancyId", due_date="DueDate", status="Status").unionByName(
        _kept(items, "item", invoice_id="InvoiceId", amount="Amount")).unionByName(
        _kept(receipts, "receipt", invoice_id="InvoiceId", status="Status", amount="ReceiptAmount"))
    rows.writeStream.format("parquet").partitionBy("kind").option("checkpointLocation", checkpoint).trigger(
        availableNow=True).start(f"{output}/rows").awaitTermination()
    kept = spark.read.schema(KEPT).parquet(f"{output}/rows")
    until = kept.agg(F.max("extract_date")).first()[0]
    if until is not None:
        due_alerts(kept, read_unpaid_invoice_alerts(spark, output), until, grace_days).write.mode("append").parquet(f"{output}/alerts")
