"""Cheap estimates over very large tables: distinct payers and amount
quantiles. Both use Spark's mergeable sketches (HyperLogLog++ and the
Greenwald-Khanna quantile summary), which combine map-side, so memory per
task is fixed whatever the number of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leasehold.functions.rules import norm_label, parse_money
from leasehold.operators.versions import distinct_by_key
from leasehold.plans.accounts import posted_receipts
from leasehold.sources.tables import Tables

# Relative standard deviation of the distinct-count sketch: 1%, so a 5%
# error is a five-sigma event.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_payers_by_month_df(t: Tables, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per month: exact paybill line count and estimated distinct paying tenants."""
    lines = distinct_by_key(t.mobile_statements, "MpesaId")
    lines = lines.where(F.coalesce(norm_label("TransactionType") == "paybill", F.lit(False))
                        & F.col("TransactionDate").rlike(r"^\d{4}-\d{2}-\d{2}"))
    month = F.concat(F.substring("TransactionDate", 1, 7), F.lit("-01")).try_cast("date")
    lines = lines.withColumn("month", month).where(F.col("month").isNotNull())
    return lines.groupBy("month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("TenantId", rsd).cast("double").alias("payers"))


def approx_receipt_amount_quantiles_df(t: Tables, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per payment mode: receipt count and estimated median, p90 and p99 amounts."""
    rec = posted_receipts(t.receipts, ["PaymentMode", "ReceiptAmount"]).select(
        norm_label("PaymentMode", "unknown").alias("payment_mode"),
        parse_money("ReceiptAmount").cast("double").alias("amount")).where(F.col("amount").isNotNull())
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    agg = rec.groupBy("payment_mode").agg(F.count(F.lit(1)).alias("receipt_count"), q.alias("q"))
    return agg.select("payment_mode", "receipt_count", F.col("q")[0].alias("p50"),
                      F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_distinct_payers_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct mobile-money payers per month."""
    return approx_distinct_payers_by_month_df(Tables.parquet(spark, root))


def approx_receipt_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated receipt amount quantiles per payment mode."""
    return approx_receipt_amount_quantiles_df(Tables.parquet(spark, root))
