"""Versions across extracts: status history, point-in-time snapshots and
Id-keyed current tables.

History and current tables are stored, and every extract is merged into them
(see :mod:`leasehold.operators.stored`). Extracts may come in any order, late,
overlapping or again: the tables end up the same.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leasehold.operators.projection import project_columns
from leasehold.operators.stored import merge_into
from leasehold.operators.versions import distinct_by_key, latest_per_key
from leasehold.session import scratch_path
from leasehold.sources.tables import Tables

INVOICE_COLUMNS = (("id", "Id"), ("invoice_no", "InvoiceNo"), ("invoice_date", "InvoiceDate"),
                   ("tenancy_id", "TenancyId"), ("cancelled_by", "CancelledBy"), ("created_by", "CreatedBy"),
                   ("status", "Status"), ("due_date", "DueDate"), ("apartment_no", "ApartmentNo"),
                   ("building_no", "BuildingNo"), ("id_number", "IdNumber"), ("arrear_amount", "ArrearAmount"))
RECEIPT_COLUMNS = (("id", "Id"), ("receipt_no", "ReceiptNo"), ("transaction_date", "TransactionDate"),
                   ("tenancy_id", "TenancyId"), ("reference_no", "ReferenceNo"), ("payment_mode", "PaymentMode"),
                   ("receipt_amount", "ReceiptAmount"), ("captured_by", "CapturedBy"), ("narration", "Narration"),
                   ("status", "Status"), ("id_number", "IdNumber"), ("paybill_no", "PayBillNo"))


# --- status history ---------------------------------------------------------

HISTORY = ("id", "valid_from", "valid_to", "status", "arrear_amount", "is_current")


def with_validity(versions: DataFrame) -> DataFrame:
    """One row per (id, valid_from), valid until the day before the next version of its id; the newest is open.

    The window is per invoice, whose versions are bounded by the number of extract days.
    """
    later = F.lead("valid_from").over(Window.partitionBy("id").orderBy("valid_from"))
    return distinct_by_key(versions.select("id", "valid_from", "status", "arrear_amount"), ["id", "valid_from"]).select(
        "id", "valid_from", F.date_sub(later, 1).alias("valid_to"), "status", "arrear_amount", later.isNull().alias("is_current"))


def _versions(invoices: DataFrame) -> DataFrame:
    return invoices.select(F.col("Id").alias("id"), F.col("extract_date").alias("valid_from"),
                           F.lit(None).cast("date").alias("valid_to"), F.col("Status").alias("status"),
                           F.col("ArrearAmount").alias("arrear_amount"), F.lit(None).cast("boolean").alias("is_current"))


def status_history(invoices: DataFrame) -> DataFrame:
    """Validity intervals of every invoice version among the given extracts."""
    return with_validity(_versions(invoices))


def merge_history(path: str, extract: DataFrame) -> None:
    """Add an extract's invoice versions to the stored history.

    A newer version closes the one that was current. One that arrives late
    takes its place between its neighbours.
    """
    merge_into(path, _versions(extract), "id", with_validity)


def _in_order(extracts: DataFrame, days: int) -> Iterator[DataFrame]:
    """The rows in runs of ``days`` extract days, oldest first."""
    first, last = extracts.agg(F.min("extract_date"), F.max("extract_date")).first()
    while first is not None and first <= last:
        end = first + dt.timedelta(days=days)
        yield extracts.where((F.col("extract_date") >= F.lit(first)) & (F.col("extract_date") < F.lit(end)))
        first = end


def invoice_status_history(spark: SparkSession, root: str, target: str | None = None, days: int = 366) -> DataFrame:
    """The stored history of all invoices after merging every extract, ``days`` extract days at a time."""
    target = target or scratch_path(spark, "invoice-history")
    for extract in _in_order(Tables.parquet(spark, root).invoices, days):
        merge_history(target, extract)
    return project_columns(spark.read.parquet(target), HISTORY)


# --- snapshots ------------------------------------------------------------------

def snapshot_as_of_df(t: Tables, as_of: dt.date | str | None = None) -> DataFrame:
    """Newest version of each invoice and receipt among extracts up to a date
    (all extracts when no date is given)."""
    parts = []
    for table in ("invoices", "receipts"):
        df = t[table].select("Id", "extract_date", "Status")
        if as_of is not None:
            df = df.where(F.col("extract_date") <= F.lit(as_of if isinstance(as_of, dt.date)
                                                         else dt.date.fromisoformat(as_of)))
        cur = latest_per_key(df, "Id")
        parts.append(cur.select(F.lit(table).alias("table_name"), F.col("Id").alias("id"),
                                F.col("Status").alias("status"), "extract_date"))
    return parts[0].unionByName(parts[1])


def snapshot_as_of(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    """State of invoices and receipts as of a date."""
    return snapshot_as_of_df(Tables.parquet(spark, root), as_of)


# --- current tables (upserts) -------------------------------------------------------

def _newest(rows: DataFrame) -> DataFrame:
    """Per id the newest row, and every extract date that held the id."""
    values = [c for c in rows.columns if c not in ("id", "last_extract_date", "extract_dates", "version_count")]
    dates = F.array_sort(F.array_distinct(F.flatten(F.collect_set("extract_dates"))))
    found = rows.groupBy("id").agg(F.max(F.struct("last_extract_date", *values)).alias("v"), dates.alias("extract_dates"))
    return found.select("id", *[F.col(f"v.{c}").alias(c) for c in (*values, "last_extract_date")],
                        F.size("extract_dates").cast("long").alias("version_count"), "extract_dates")


def merge_current(path: str, extract: DataFrame, columns: Sequence[tuple[str, str]]) -> None:
    """Merge an extract into the stored current table, in which the newest version of each Id wins.

    The table remembers the extract dates of each Id, so an extract merged
    again, whole or in part, is not counted again.
    """
    named = extract.select(*[F.col(c).alias(n) for n, c in columns], F.col("extract_date").alias("last_extract_date"),
                           F.lit(1).cast("long").alias("version_count"), F.array("extract_date").alias("extract_dates"))
    merge_into(path, named, "id", _newest)


def _merged(spark: SparkSession, extracts: DataFrame, columns: Sequence[tuple[str, str]], target: str, days: int) -> DataFrame:
    for extract in _in_order(extracts, days):
        merge_current(target, extract, columns)
    return project_columns(spark.read.parquet(target), [*[n for n, _ in columns], "last_extract_date", "version_count"])


def upsert_invoices(spark: SparkSession, root: str, target: str | None = None, days: int = 366) -> DataFrame:
    """The stored current invoice table after merging every extract, ``days`` extract days at a time."""
    target = target or scratch_path(spark, "current-invoices")
    return _merged(spark, Tables.parquet(spark, root).invoices, INVOICE_COLUMNS, target, days)


def upsert_receipts(spark: SparkSession, root: str, target: str | None = None, days: int = 366) -> DataFrame:
    """The stored current receipt table after merging every extract: reversals replace what was posted."""
    target = target or scratch_path(spark, "current-receipts")
    return _merged(spark, Tables.parquet(spark, root).receipts, RECEIPT_COLUMNS, target, days)
