"""Building blocks of every money report: current versions, live invoices,
posted receipts and billed amounts.

* **Current** invoices and receipts: per Id, the row of the latest extract.
* **Live** invoices: current invoices whose status is not ``cancelled``
  (trimmed, any case; a missing status is not a cancellation).
* **Posted** receipts: current receipts whose status is ``posted``.
* **Billed** amount of an invoice: the sum of its distinct lines' parsed
  amounts. Lines of one Id are copies, so they are de-duplicated on Id alone,
  which keeps long narrations out of the shuffle.

Each block selects only the columns its callers need before it shuffles.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasehold.functions.rules import MONEY, norm_label, parse_money
from leasehold.operators.versions import distinct_by_key, latest_per_key


def current(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Newest version of each Id, carrying ``cols`` (plus Id and extract_date)."""
    return latest_per_key(df.select("Id", "extract_date", *cols), "Id")


def is_live(status_col: str = "Status"):
    return F.coalesce(norm_label(status_col), F.lit("")) != "cancelled"


def is_posted(status_col: str = "Status"):
    return F.coalesce(norm_label(status_col) == "posted", F.lit(False))


def live_invoices(invoices: DataFrame, cols: Iterable[str]) -> DataFrame:
    cols = list(cols)
    return current(invoices, {"Status", *cols}).where(is_live()).select("Id", *cols)


def posted_receipts(receipts: DataFrame, cols: Iterable[str]) -> DataFrame:
    cols = list(cols)
    return current(receipts, {"Status", *cols}).where(is_posted()).select("Id", *cols)


def billed_per_invoice(items: DataFrame, with_rent: bool = False) -> DataFrame:
    """``InvoiceId, billed, item_count[, rent]`` from distinct invoice lines."""
    lines = distinct_by_key(items.select("Id", "InvoiceId", "Amount", "Item"), "Id")
    lines = lines.where(F.col("InvoiceId").isNotNull())
    amount = parse_money("Amount")
    aggs = [F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY).alias("billed"),
            F.count(F.lit(1)).alias("item_count")]
    if with_rent:
        is_rent = F.coalesce(norm_label("Item") == "rent", F.lit(False))
        aggs.append(F.coalesce(F.sum(F.when(is_rent, amount)), F.lit(0)).cast(MONEY).alias("rent"))
        aggs.append(F.sum(F.when(is_rent, 1).otherwise(0)).cast("long").alias("rent_lines"))
    return lines.groupBy("InvoiceId").agg(*aggs)


def zero_money(c: str):
    return F.coalesce(F.col(c), F.lit(0).cast(MONEY)).cast(MONEY)
