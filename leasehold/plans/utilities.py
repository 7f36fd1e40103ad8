"""Utility charges as metered against what invoices asked for."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leasehold.functions.rules import MONEY, money0, month_start, norm_label, parse_date, parse_money
from leasehold.operators.versions import distinct_by_key
from leasehold.plans.accounts import is_live, live_invoices
from leasehold.plans.jobs import on_parquet
from leasehold.sources.tables import Tables

CHARGES = ("Water", "Electricity", "Garbage")


def utility_billing_gaps_df(t: Tables) -> DataFrame:
    """Tenancies, months and charges for which the utility bills and the invoice lines differ.

    A bill is for the month before its extract. Both sides are summed together, with no join between them.
    """
    bills = distinct_by_key(t.utility_bills.select("Id", "TenantId", "Status", "extract_date", *CHARGES), "Id").where(is_live())
    none = F.lit(0).cast(MONEY)
    metered = bills.select(
        F.col("TenantId").alias("tenancy_id"), F.add_months(month_start("extract_date"), -1).alias("month"),
        F.explode(F.array(*[F.struct(F.lit(c.lower()).alias("charge"), money0(c).alias("metered")) for c in CHARGES])).alias("c"))
    metered = metered.select("tenancy_id", "month", "c.charge", "c.metered", none.alias("invoiced"))
    lines = distinct_by_key(t.invoice_items.select("Id", "InvoiceId", "Item", "Amount"), "Id").select(
        "InvoiceId", norm_label("Item").alias("charge"), money0("Amount").alias("invoiced")).where(
        F.col("charge").isin([c.lower() for c in CHARGES]))
    dated = live_invoices(t.invoices, ["TenancyId", "InvoiceDate"]).select(
        F.col("Id").alias("InvoiceId"), F.col("TenancyId").alias("tenancy_id"), month_start(parse_date("InvoiceDate")).alias("month"))
    invoiced = lines.join(dated, "InvoiceId").select("tenancy_id", "month", "charge", none.alias("metered"), "invoiced")
    sums = metered.union(invoiced).dropna(subset=["tenancy_id", "month"]).groupBy("tenancy_id", "month", "charge").agg(
        *[F.sum(c).cast(MONEY).alias(c) for c in ("metered", "invoiced")])
    return sums.where("metered <> invoiced").withColumn("difference", (F.col("metered") - F.col("invoiced")).cast(MONEY))


def unusual_utility_bills_df(t: Tables, factor: int = 3, history: int = 6) -> DataFrame:
    """Water and electricity bills above ``factor`` times the median of the tenancy's last ``history`` bills.

    A tenancy's bills are ordered day by day, each day starting from the last
    bills of the days before it, so that a tenancy with very many bills is
    spread over its days. Amounts are compared as decimals, without rounding.
    """
    meter = ["tenancy_id", "charge"]
    bills = distinct_by_key(t.utility_bills.select("Id", "TenantId", "Status", "extract_date", "Water", "Electricity"), "Id")
    amounts = bills.where(is_live() & F.col("TenantId").isNotNull()).select(
        F.col("Id").alias("bill_id"), F.col("TenantId").alias("tenancy_id"), "extract_date",
        F.explode(F.array(*[F.struct(F.lit(c.lower()).alias("charge"), parse_money(c).alias("amount"))
                            for c in ("Water", "Electricity")])).alias("c"),
    ).select("bill_id", "c.charge", "tenancy_id", "extract_date", "c.amount").where("amount > 0")

    day = Window.partitionBy(*meter, "extract_date")
    ends = amounts.withColumn("from_end", F.row_number().over(day.orderBy(F.desc("bill_id")))).where(F.col("from_end") <= history)
    ends = ends.groupBy(*meter, "extract_date").agg(F.sort_array(F.collect_list(F.struct("bill_id", "amount"))).alias("last"))
    # every day listed has a bill, so as many days as bills are enough
    days = Window.partitionBy(*meter).orderBy("extract_date").rowsBetween(-history, -1)
    earlier = ends.select(*meter, "extract_date", F.flatten(F.collect_list("last.amount").over(days)).alias("earlier"))

    same_day = F.collect_list("amount").over(day.orderBy("bill_id").rowsBetween(-history, -1))
    before = amounts.withColumn("same_day", same_day).join(earlier, [*meter, "extract_date"]).withColumn(
        "before", F.concat("earlier", "same_day")).where(F.size("before") >= history)
    ordered = before.withColumn("before", F.sort_array(F.slice("before", -history, history)))
    middle = ordered.withColumn("middle_two", F.col("before")[(history - 1) // 2] + F.col("before")[history // 2])
    return middle.where(F.col("amount") * 2 > F.col("middle_two") * factor).select(
        "bill_id", "charge", "tenancy_id", "extract_date", "amount", (F.col("middle_two").cast("double") / 2).alias("usual"))


utility_billing_gaps = on_parquet(utility_billing_gaps_df)
unusual_utility_bills = on_parquet(unusual_utility_bills_df)
