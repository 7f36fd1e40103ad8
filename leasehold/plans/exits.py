"""Move-outs and deposit refunds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leasehold.functions.rules import MONEY, money0, month_start, norm_label, parse_date, parse_money
from leasehold.sources.tables import Tables


def exit_refund_summary_df(t: Tables) -> DataFrame:
    """Move-outs per month: deposits payable, charges, net refunds, paid count."""
    ex = t.tenancy_exits.where(F.coalesce(norm_label("Status"), F.lit("")) != "cancelled")
    ex = ex.withColumn("month", month_start(parse_date("EffectiveDate"))).where(F.col("month").isNotNull())

    def total(c):
        return F.sum(money0(c)).cast(MONEY)

    return ex.groupBy("month").agg(
        F.count(F.lit(1)).alias("exits"), total("DepositPayable").alias("deposit_payable"),
        total("Charges").alias("charges"), total("NetRefundable").alias("net_refundable"),
        F.sum(F.when(norm_label("Status") == "paid", 1).otherwise(0)).cast("long").alias("paid_count"))


def exit_refund_mismatches_df(t: Tables) -> DataFrame:
    """Move-outs whose net refund is not the deposit payable minus the charges."""
    ex = t.tenancy_exits.select(
        F.col("Id").alias("exit_id"), F.col("TenancyId").alias("tenancy_id"),
        parse_money("DepositPayable").alias("deposit_payable"), money0("Charges").alias("charges"),
        parse_money("NetRefundable").alias("net_refundable"))
    diff = (F.col("net_refundable") - (F.col("deposit_payable") - F.col("charges"))).cast(MONEY)
    ex = ex.where(F.col("deposit_payable").isNotNull() & F.col("net_refundable").isNotNull())
    return ex.withColumn("difference", diff).where(F.col("difference") != 0)


def exit_deposit_mismatches_df(t: Tables) -> DataFrame:
    """Move-outs (not cancelled) whose deposit payable differs from the
    deposit recorded on the tenancy's apartment, or whose apartment is
    unknown."""
    ex = t.tenancy_exits.where(F.coalesce(norm_label("Status"), F.lit("")) != "cancelled").select(
        F.col("Id").alias("exit_id"), F.col("TenancyId").alias("tenancy_id"),
        parse_money("DepositPayable").alias("deposit_payable"))
    homes = (t.tenants.select(F.col("Id").alias("tid"), "ApartmentId")
             .join(t.apartments.select(F.col("Id").alias("aid"), parse_money("Deposit").alias("deposit_held")),
                   F.col("ApartmentId") == F.col("aid"), "left"))
    out = ex.join(homes, ex.tenancy_id == homes.tid, "left")
    issue = (F.when(F.col("aid").isNull(), "unknown_apartment")
             .when(~F.coalesce(F.col("deposit_payable") == F.col("deposit_held"), F.lit(False)), "deposit_differs"))
    return out.select("exit_id", "tenancy_id", F.col("ApartmentId").alias("apartment_id"), "deposit_payable",
                      "deposit_held", issue.alias("issue")).where(F.col("issue").isNotNull())


def exit_deposit_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Move-outs whose deposit payable disagrees with the apartment's deposit."""
    return exit_deposit_mismatches_df(Tables.parquet(spark, root))


def exit_refund_summary(spark: SparkSession, root: str) -> DataFrame:
    """Move-outs per month with refund totals."""
    return exit_refund_summary_df(Tables.parquet(spark, root))


def exit_refund_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Move-outs whose refund arithmetic does not add up."""
    return exit_refund_mismatches_df(Tables.parquet(spark, root))
