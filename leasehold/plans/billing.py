"""What tenancies were billed, what they paid, and what they still owe.

Every report works on current versions: an invoice or receipt re-sent in a
later extract replaces its earlier version, so a reversal sent later takes a
receipt out of the paid totals. Aggregations run before joins wherever
possible: receipts are reduced to one row per invoice or tenancy (with a
map-side combine) before they meet invoices or tenants, so a tenancy that
holds a large share of all receipts adds one row per partition to the
shuffle, not all of its receipts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leasehold.functions.rules import MONEY, money0, month_start, norm_label, parse_date, parse_money, parse_receipt_time
from leasehold.operators.running import running_total
from leasehold.plans.accounts import (
    billed_per_invoice, current, is_live, live_invoices, posted_receipts, zero_money,
)
from leasehold.plans.jobs import on_parquet
from leasehold.sources.tables import Tables

DEFAULT_AS_OF = dt.date(2024, 6, 30)


def _date(d: dt.date | str | None, default: dt.date = DEFAULT_AS_OF) -> dt.date:
    if d is None:
        return default
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)


def invoice_billed_totals_df(t: Tables) -> DataFrame:
    """Per current invoice: its lines, billed total and rent part."""
    inv = current(t.invoices, ["TenancyId", "InvoiceDate", "Status"])
    billed = billed_per_invoice(t.invoice_items, with_rent=True)
    out = inv.join(billed, inv.Id == billed.InvoiceId, "left")
    return out.select(
        F.col("Id").alias("invoice_id"), F.col("TenancyId").alias("tenancy_id"),
        parse_date("InvoiceDate").alias("invoice_date"),
        F.lower(F.trim("Status")).alias("status"),
        F.coalesce("item_count", F.lit(0)).cast("long").alias("item_count"),
        zero_money("billed").alias("billed"), zero_money("rent").alias("rent"))


def invoice_paid_totals_df(t: Tables) -> DataFrame:
    """Per current invoice: billed against what posted receipts naming it paid."""
    inv = current(t.invoices, ["Status"])
    billed = billed_per_invoice(t.invoice_items)
    paid = (posted_receipts(t.receipts, ["InvoiceId", "ReceiptAmount"])
            .where(F.col("InvoiceId").isNotNull())
            .groupBy("InvoiceId")
            .agg(F.sum(parse_money("ReceiptAmount")).alias("paid"), F.count(F.lit(1)).alias("receipt_count"))
            .withColumnRenamed("InvoiceId", "PaidInvoiceId"))
    out = (inv.join(billed, inv.Id == billed.InvoiceId, "left")
              .join(paid, inv.Id == paid.PaidInvoiceId, "left"))
    return out.select(
        F.col("Id").alias("invoice_id"), zero_money("billed").alias("billed"),
        zero_money("paid").alias("paid"),
        F.coalesce("receipt_count", F.lit(0)).cast("long").alias("receipt_count"),
        (zero_money("billed") - zero_money("paid")).cast(MONEY).alias("balance"),
        F.lower(F.trim("Status")).alias("status"))


def tenancy_balances(t: Tables) -> DataFrame:
    """``tenancy_id, live_invoices, billed, paid, balance`` for every tenancy."""
    inv = live_invoices(t.invoices, ["TenancyId"]).where(F.col("TenancyId").isNotNull())
    billed = billed_per_invoice(t.invoice_items)
    per_tenancy_billed = (inv.join(billed, inv.Id == billed.InvoiceId, "left")
                          .groupBy("TenancyId")
                          .agg(F.count(F.lit(1)).alias("live_invoices"), F.sum("billed").alias("billed")))
    paid = (posted_receipts(t.receipts, ["TenancyId", "ReceiptAmount"])
            .where(F.col("TenancyId").isNotNull())
            .groupBy(F.col("TenancyId").alias("PaidTenancyId"))
            .agg(F.sum(parse_money("ReceiptAmount")).alias("paid")))
    tenancies = t.tenants.select(F.col("Id").alias("tenancy_id")).distinct()
    out = (tenancies.join(per_tenancy_billed, tenancies.tenancy_id == per_tenancy_billed.TenancyId, "left")
                    .join(paid, tenancies.tenancy_id == paid.PaidTenancyId, "left"))
    return out.select(
        "tenancy_id", F.coalesce("live_invoices", F.lit(0)).cast("long").alias("live_invoices"),
        zero_money("billed").alias("billed"), zero_money("paid").alias("paid"),
        (zero_money("billed") - zero_money("paid")).cast(MONEY).alias("balance"))


def top_arrears_df(t: Tables, n: int = 100) -> DataFrame:
    """The ``n`` tenancies owing the most, with their building."""
    owing = tenancy_balances(t).where(F.col("balance") > 0)
    top = owing.orderBy(F.col("balance").desc(), F.col("tenancy_id").asc()).limit(n)
    homes = (t.tenants.select(F.col("Id").alias("tid"), "ApartmentId")
             .join(t.apartments.select(F.col("Id").alias("aid"), "BuildingId"),
                   F.col("ApartmentId") == F.col("aid"), "left"))
    ranked = top.join(homes, top.tenancy_id == homes.tid, "left")
    # the window sees only the n rows already kept, so one partition is fine
    w = Window.orderBy(F.col("balance").desc(), F.col("tenancy_id").asc())
    return ranked.select(
        F.row_number().over(w).cast("int").alias("rank"), "tenancy_id", "balance",
        F.col("BuildingId").alias("building_id"))


def overdue_invoices(t: Tables, as_of: dt.date | str | None = None) -> DataFrame:
    """Live invoices with a positive balance past their due date on ``as_of``:
    ``Id, TenancyId, ApartmentId, outstanding, days`` (days overdue)."""
    as_of = F.lit(_date(as_of))
    inv = live_invoices(t.invoices, ["TenancyId", "ApartmentId", "DueDate"]).withColumn("due", parse_date("DueDate"))
    inv = inv.where(F.col("due").isNotNull() & (F.col("due") < as_of))
    billed = billed_per_invoice(t.invoice_items)
    paid = (posted_receipts(t.receipts, ["InvoiceId", "ReceiptAmount", "TransactionDate"])
            .where(F.col("InvoiceId").isNotNull() & (parse_date("TransactionDate") <= as_of))
            .groupBy(F.col("InvoiceId").alias("PaidInvoiceId"))
            .agg(F.sum(parse_money("ReceiptAmount")).alias("paid")))
    out = (inv.join(billed, inv.Id == billed.InvoiceId, "left")
              .join(paid, inv.Id == paid.PaidInvoiceId, "left")
              .withColumn("outstanding", zero_money("billed") - zero_money("paid"))
              .where(F.col("outstanding") > 0))
    return out.select("Id", "TenancyId", "ApartmentId", "outstanding",
                      F.datediff(as_of, F.col("due")).alias("days"))


def _aging_buckets():
    def bucket(lo, hi=None):
        cond = F.col("days") >= lo if hi is None else F.col("days").between(lo, hi)
        return F.coalesce(F.sum(F.when(cond, F.col("outstanding"))), F.lit(0)).cast(MONEY)

    return [bucket(1, 30).alias("b_1_30"), bucket(31, 60).alias("b_31_60"), bucket(61, 90).alias("b_61_90"),
            bucket(91).alias("b_over_90"), F.sum("outstanding").cast(MONEY).alias("total_overdue")]


def arrears_aging_df(t: Tables, as_of: dt.date | str | None = None) -> DataFrame:
    """Overdue balances per tenancy in 1-30, 31-60, 61-90 and 90+ day buckets."""
    return overdue_invoices(t, as_of).groupBy(F.col("TenancyId").alias("tenancy_id")).agg(*_aging_buckets())


def arrears_by_building_df(t: Tables, as_of: dt.date | str | None = None) -> DataFrame:
    """Overdue balances per building (of the invoiced apartment) and ageing
    bucket, with the number of tenancies owing."""
    overdue = overdue_invoices(t, as_of)
    apt = t.apartments.select(F.col("Id").alias("apt_id"), "BuildingId")
    out = overdue.join(apt, overdue.ApartmentId == apt.apt_id, "left")
    return out.groupBy(F.col("BuildingId").alias("building_id")).agg(
        *_aging_buckets(), F.count_distinct("TenancyId").alias("tenancies"))


def receipt_allocation_gaps_df(t: Tables) -> DataFrame:
    """Posted receipts naming an invoice that is unknown, cancelled, or billed
    to another tenancy -- allocations a cashier has to correct."""
    rec = posted_receipts(t.receipts, ["TenancyId", "InvoiceId"]).where(F.col("InvoiceId").isNotNull())
    inv = current(t.invoices, ["TenancyId", "Status"]).select(
        F.col("Id").alias("inv_id"), F.col("TenancyId").alias("invoice_tenancy_id"), "Status")
    out = rec.join(inv, rec.InvoiceId == inv.inv_id, "left")
    issue = (F.when(F.col("inv_id").isNull(), "unknown_invoice")
             .when(F.coalesce(norm_label("Status") == "cancelled", F.lit(False)), "cancelled_invoice")
             .when(F.col("TenancyId").isNotNull() & F.col("invoice_tenancy_id").isNotNull()
                   & (F.col("TenancyId") != F.col("invoice_tenancy_id")), "other_tenancy"))
    return out.select(F.col("Id").alias("receipt_id"), F.col("TenancyId").alias("tenancy_id"),
                      F.col("InvoiceId").alias("invoice_id"), "invoice_tenancy_id",
                      issue.alias("issue")).where(F.col("issue").isNotNull())


def rent_billing_mismatches_df(t: Tables) -> DataFrame:
    """Live invoices whose rent lines do not equal the asking rent of the
    apartment they bill, or that bill an apartment the register lacks."""
    lines = billed_per_invoice(t.invoice_items, with_rent=True).where(F.col("rent_lines") > 0)
    inv = live_invoices(t.invoices, ["TenancyId", "ApartmentId", "InvoiceDate"])
    apt = t.apartments.select(F.col("Id").alias("apt_id"), parse_money("MonthlyRent").alias("asking_rent"))
    out = (inv.join(lines, inv.Id == lines.InvoiceId, "inner")
              .join(apt, F.col("ApartmentId") == F.col("apt_id"), "left"))
    issue = (F.when(F.col("apt_id").isNull(), "unknown_apartment")
             .when(F.col("asking_rent").isNull(), "no_asking_rent")
             .when(F.col("rent") != F.col("asking_rent"), "rent_differs"))
    return out.select(
        F.col("Id").alias("invoice_id"), F.col("TenancyId").alias("tenancy_id"),
        F.col("ApartmentId").alias("apartment_id"), parse_date("InvoiceDate").alias("invoice_date"),
        F.col("rent").alias("billed_rent"), "asking_rent",
        (F.col("rent") - F.col("asking_rent")).cast(MONEY).alias("difference"),
        issue.alias("issue")).where(F.col("issue").isNotNull())


def tenant_payment_behaviour_df(t: Tables) -> DataFrame:
    """Per tenancy: how its live invoices were settled -- settled and late
    counts, late share, average and worst days late -- and how many billed
    invoices remain unsettled."""
    settled = invoice_settlement_dates_df(t).select("invoice_id", "settled_date", "days_late")
    inv = live_invoices(t.invoices, ["TenancyId"]).where(F.col("TenancyId").isNotNull())
    per_invoice = settled.join(inv, settled.invoice_id == inv.Id, "inner")
    is_settled = F.col("settled_date").isNotNull()
    late = is_settled & F.coalesce(F.col("days_late") > 0, F.lit(False))
    agg = per_invoice.groupBy(F.col("TenancyId").alias("tenancy_id")).agg(
        F.sum(F.when(is_settled, 1).otherwise(0)).cast("long").alias("settled_invoices"),
        F.sum(F.when(late, 1).otherwise(0)).cast("long").alias("late_invoices"),
        F.avg(F.when(is_settled, F.col("days_late"))).cast("double").alias("avg_days_late"),
        F.max(F.when(is_settled, F.col("days_late"))).cast("int").alias("max_days_late"),
        F.sum(F.when(is_settled, 0).otherwise(1)).cast("long").alias("open_invoices"))
    return agg.select("tenancy_id", "settled_invoices", "late_invoices",
                      F.when(F.col("settled_invoices") > 0, F.col("late_invoices") / F.col("settled_invoices"))
                      .alias("late_share"), "avg_days_late", "max_days_late", "open_invoices")


def paybill_routing_exceptions_df(t: Tables) -> DataFrame:
    """Posted mobile-money receipts not paid to the paybill number of the
    tenancy's building, or whose building has no paybill number or is
    unknown."""
    rec = posted_receipts(t.receipts, ["TenancyId", "PaymentMode", "PayBillNo"]).where(
        F.coalesce(norm_label("PaymentMode") == "mobile money", F.lit(False)))
    homes = (t.tenants.select(F.col("Id").alias("tid"), "ApartmentId")
             .join(t.apartments.select(F.col("Id").alias("aid"), "BuildingId"),
                   F.col("ApartmentId") == F.col("aid"), "left")
             .join(t.buildings.select(F.col("Id").alias("bid"), F.trim("PayBillNumber").alias("building_paybill")),
                   F.col("BuildingId") == F.col("bid"), "left"))
    out = rec.join(homes, rec.TenancyId == homes.tid, "left")
    paid_to = F.trim("PayBillNo")
    issue = (F.when(F.col("bid").isNull(), "unknown_building")
             .when(F.coalesce(F.col("building_paybill"), F.lit("")) == "", "building_without_paybill")
             .when(~F.coalesce(paid_to == F.col("building_paybill"), F.lit(False)), "wrong_paybill"))
    return out.select(F.col("Id").alias("receipt_id"), F.col("TenancyId").alias("tenancy_id"),
                      F.col("BuildingId").alias("building_id"), paid_to.alias("paybill_no"),
                      "building_paybill", issue.alias("issue")).where(F.col("issue").isNotNull())


def cancelled_invoices_by_user_df(t: Tables) -> DataFrame:
    """Cancelled invoices and what they had billed, per cancelling user and year."""
    inv = current(t.invoices, ["Status", "CancelledBy", "InvoiceDate"])
    inv = inv.where(F.coalesce(norm_label("Status") == "cancelled", F.lit(False)))
    billed = billed_per_invoice(t.invoice_items)
    out = inv.join(billed, inv.Id == billed.InvoiceId, "left")
    return out.groupBy(
        norm_label("CancelledBy", "unknown").alias("cancelled_by"),
        F.year(parse_date("InvoiceDate")).cast("int").alias("year"),
    ).agg(F.count(F.lit(1)).alias("invoice_count"),
          F.coalesce(F.sum("billed"), F.lit(0)).cast(MONEY).alias("billed"))


def invoice_settlement_dates_df(t: Tables) -> DataFrame:
    """The date each live invoice was fully paid, and how late that was."""
    inv = live_invoices(t.invoices, ["DueDate"])
    billed = billed_per_invoice(t.invoice_items).where(F.col("billed") > 0)
    inv = inv.join(billed, inv.Id == billed.InvoiceId, "inner").select(
        "InvoiceId", "billed", parse_date("DueDate").alias("due"))
    rec = (posted_receipts(t.receipts, ["InvoiceId", "TransactionDate", "ReceiptAmount"])
           .where(F.col("InvoiceId").isNotNull())
           .select(F.col("InvoiceId").alias("rid_invoice"), F.col("Id").alias("receipt_id"),
                   parse_receipt_time("TransactionDate").alias("ts"),
                   parse_date("TransactionDate").alias("day"), money0("ReceiptAmount").alias("amount"))
           .where(F.col("ts").isNotNull()))
    rec = running_total(rec, ["rid_invoice"], "day", ["ts", "receipt_id"], "amount", "running")
    joined = inv.join(rec, inv.InvoiceId == rec.rid_invoice, "left")
    agg = joined.groupBy("InvoiceId", "billed", "due").agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("paid_total"),
        F.min_by("day", F.when(F.col("running") >= F.col("billed"), F.struct("ts", "receipt_id"))).alias("settled"))
    return agg.select(
        F.col("InvoiceId").alias("invoice_id"), F.col("billed").cast(MONEY).alias("billed"),
        "paid_total", F.col("settled").alias("settled_date"),
        F.datediff("settled", "due").cast("int").alias("days_late"))



invoice_billed_totals = on_parquet(invoice_billed_totals_df)
invoice_paid_totals = on_parquet(invoice_paid_totals_df)
tenant_account_balance = on_parquet(tenancy_balances)
top_arrears_tenancies = on_parquet(top_arrears_df)
arrears_aging = on_parquet(arrears_aging_df)
arrears_by_building = on_parquet(arrears_by_building_df)
receipt_allocation_gaps = on_parquet(receipt_allocation_gaps_df)
rent_billing_mismatches = on_parquet(rent_billing_mismatches_df)
tenant_payment_behaviour = on_parquet(tenant_payment_behaviour_df)
paybill_routing_exceptions = on_parquet(paybill_routing_exceptions_df)
cancelled_invoices_by_user = on_parquet(cancelled_invoices_by_user_df)
invoice_settlement_dates = on_parquet(invoice_settlement_dates_df)


def unbilled_tenancy_months_df(t: Tables, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Months of each tenancy's run, up to ``as_of``, in which none of its live invoices is dated.

    Invoices are reduced to a row per tenancy and month before they meet the months.
    """
    last = F.lit(as_of).cast("date")
    ends = parse_date("TenancyTo")
    runs = t.tenants.select(
        F.col("Id").alias("tenancy_id"), "ApartmentId", month_start(parse_date("TenancyFrom")).alias("first"),
        month_start(F.when(ends <= last, ends).otherwise(last)).alias("last")).where(F.col("first") <= F.col("last"))
    months = runs.select("tenancy_id", "ApartmentId", F.explode(F.sequence(
        "first", "last", F.expr("interval 1 month"))).alias("month"))
    invoices = current(t.invoices, ["TenancyId", "Status", "InvoiceDate"]).groupBy(
        F.col("TenancyId").alias("tenancy_id"), month_start(parse_date("InvoiceDate")).alias("month")).agg(
        F.count(F.when(is_live(), 1)).alias("live"), F.count(F.when(~is_live(), 1)).alias("cancelled"))
    undated = invoices.where(F.col("month").isNull()).select("tenancy_id", F.col("live").alias("undated"))
    rents = t.apartments.select(F.col("Id").alias("ApartmentId"), parse_money("MonthlyRent").alias("rent"))
    none = F.lit(0).cast("long")
    return (months.join(invoices, ["tenancy_id", "month"], "left").where(F.coalesce("live", none) == 0)
            .join(undated, "tenancy_id", "left").join(rents, "ApartmentId", "left")
            .select("tenancy_id", "month", "rent", F.coalesce("cancelled", none).alias("cancelled_invoices"),
                    F.coalesce("undated", none).alias("undated_invoices")))


unbilled_tenancy_months = on_parquet(unbilled_tenancy_months_df)
