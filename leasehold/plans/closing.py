"""Month-end closing of the receivables.

A month closes a few days after its last day, on what the extracts held by
then. Later corrections never reopen it: they show as adjustments of the month
in which they became known.

All months are computed in one pass. Every invoice and receipt is reduced to its
states at the closes that saw it change, and each change to the amount it adds
to or takes from the month it is dated in. A change counts from the later of
two months, the one it is dated in and the one whose close first saw it, so
the closing balances are a running total over a few rows per pair of months.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leasehold.functions.rules import MONEY, money0, month_start, parse_date
from leasehold.operators.versions import distinct_by_key
from leasehold.plans.accounts import is_live, is_posted
from leasehold.session import scratch_path
from leasehold.sources.tables import Tables

CLOSED = "month date, opening decimal(18,2), charges decimal(18,2), payments decimal(18,2), adjustments decimal(18,2), closing decimal(18,2)"
WIDE = "decimal(38,2)"


def _seen(close_days: int) -> Column:
    """The first month whose close sees a row of this extract."""
    return month_start(F.date_sub("extract_date", close_days)).alias("seen")


def _changes(states: DataFrame) -> DataFrame:
    """``(seen, dated, amount)``: what each change of ``states`` (id, seen, dated, amount) adds to and takes from a month.

    The window is per id, which has at most one state per month.
    """
    before = F.lag(F.struct("dated", (-F.col("amount")).cast(WIDE).alias("amount"))).over(Window.partitionBy("id").orderBy("seen"))
    both = states.select("seen", F.struct("dated", "amount").alias("now"), before.alias("before"))
    both = both.select("seen", F.explode(F.array("now", "before")).alias("c"))
    return both.select("seen", "c.dated", "c.amount").dropna()


def charge_changes(invoices: DataFrame, items: DataFrame, close_days: int) -> DataFrame:
    """Changes of what live invoices charge, dated by their invoice date."""
    versions = invoices.groupBy(F.col("Id").alias("id"), _seen(close_days)).agg(
        F.max(F.struct("extract_date", "Status", "InvoiceDate")).alias("version"))
    lines = distinct_by_key(items.select("Id", "InvoiceId", "Amount", "extract_date"), "Id").where(F.col("InvoiceId").isNotNull())
    added = lines.groupBy(F.col("InvoiceId").alias("id"), _seen(close_days)).agg(F.sum(money0("Amount")).cast(WIDE).alias("added"))
    known = versions.join(added, ["id", "seen"], "full")
    so_far = Window.partitionBy("id").orderBy("seen")
    known = known.select("id", "seen", F.last("version", ignorenulls=True).over(so_far).alias("version"),
                         F.sum("added").over(so_far).cast(WIDE).alias("amount"))
    counts = F.col("version").isNotNull() & is_live("version.Status")
    return _changes(known.select("id", "seen", F.when(counts, month_start(parse_date("version.InvoiceDate"))).alias("dated"), "amount"))


def payment_changes(receipts: DataFrame, close_days: int) -> DataFrame:
    """Changes of what posted receipts pay, dated by their transaction date."""
    versions = receipts.groupBy(F.col("Id").alias("id"), _seen(close_days)).agg(
        F.max(F.struct("extract_date", "Status", "TransactionDate", "ReceiptAmount")).alias("version"))
    return _changes(versions.select(
        "id", "seen", F.when(is_posted("version.Status"), month_start(parse_date("version.TransactionDate"))).alias("dated"),
        money0("version.ReceiptAmount").cast(WIDE).alias("amount")))


def balances(t: Tables, last_month: dt.date, close_days: int) -> DataFrame:
    """``(month, charges, payments, closing)`` of every month up to ``last_month`` in which something changed."""
    def known(name: str) -> DataFrame:
        return t[name].where(F.col("extract_date") <= F.date_add(F.last_day(F.lit(last_month)), close_days))

    none = F.lit(0).cast(WIDE)
    changes = charge_changes(known("invoices"), known("invoice_items"), close_days).select(
        "seen", "dated", F.col("amount").alias("charges"), none.alias("payments")).unionByName(
        payment_changes(known("receipts"), close_days).select("seen", "dated", none.alias("charges"), F.col("amount").alias("payments")))
    in_time = F.col("seen") <= F.col("dated")
    months = changes.groupBy(F.greatest("seen", "dated").alias("month")).agg(
        *[F.coalesce(F.sum(F.when(in_time, F.col(c))), none).alias(c) for c in ("charges", "payments")],
        F.sum(F.col("charges") - F.col("payments")).alias("change"))
    return months.where(F.col("month") <= F.lit(last_month)).select(
        "month", "charges", "payments", F.sum("change").over(Window.orderBy("month")).alias("closing"))


def closed_months(spark: SparkSession, path: str) -> DataFrame:
    """The months closed so far; none where no table has been written yet."""
    try:
        return spark.read.schema(CLOSED).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CLOSED)


def close_months(spark: SparkSession, t: Tables, path: str, first_month: dt.date, last_month: dt.date, close_days: int = 5) -> None:
    """Append the months up to ``last_month`` that the table at ``path`` lacks. Months it holds stay as they are."""
    last = closed_months(spark, path).orderBy(F.desc("month")).first()
    start = F.add_months(F.lit(last["month"]), 1) if last else F.lit(first_month)
    if last and last["month"] >= last_month:
        return
    found = balances(t, last_month, close_days)
    # the closing balance of a month without changes is that of the last month with any, however old
    listed = spark.range(1).select(F.explode(F.sequence(start, F.lit(last_month), F.expr("interval 1 month"))).alias("month"))
    rows = found.join(listed.withColumn("open", F.lit(True)), "month", "full")
    order, none = Window.orderBy("month"), F.lit(0).cast(WIDE)
    rows = rows.withColumn("closing", F.coalesce(F.last("closing", ignorenulls=True).over(order), none)).where("open")
    opening = F.coalesce(F.lag("closing").over(order), F.lit(last["closing"] if last else 0).cast(WIDE))
    rows = rows.select("month", opening.alias("opening"), *[F.coalesce(c, none).alias(c) for c in ("charges", "payments")], "closing")
    rows = rows.withColumn("adjustments", F.col("closing") - F.col("opening") - F.col("charges") + F.col("payments"))
    columns = [c.split()[0] for c in CLOSED.split(", ")]
    rows.select("month", *[F.col(c).cast(MONEY).alias(c) for c in columns[1:]]).coalesce(1).write.mode("append").parquet(path)


def month_end_close(spark: SparkSession, root: str, first_month: dt.date = dt.date(2019, 1, 1),
                    last_month: dt.date = dt.date(2024, 6, 1), close_days: int = 5, target: str | None = None) -> DataFrame:
    """The table of closed months after closing every month up to ``last_month``."""
    target = target or scratch_path(spark, "closed-months")
    close_months(spark, Tables.parquet(spark, root), target, first_month, last_month, close_days)
    return closed_months(spark, target)
