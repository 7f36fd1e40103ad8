"""Source conformance: how each source maps onto the catalog, every
date-text value under the date rule, and invoices paired with their receipts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leasehold.functions.rules import parse_date
from leasehold.operators.joins import left_join_many
from leasehold.plans.quality import DATE_COLUMNS
from leasehold.sources.catalog import SOURCE_COLUMNS, SOURCES
from leasehold.sources.readers import conform
from leasehold.sources.tables import Tables


def source_conformance_df(t: Tables) -> DataFrame:
    """Per source and catalog column: the spelling found in the source (null
    when absent and filled with nulls), the catalog type, and the non-null
    values after conforming -- one aggregation per source."""
    parts = []
    for table in SOURCES:
        raw = t[table]
        present = {c.lower(): c for c in raw.columns}
        conformed = conform(raw, table)
        names = [c for c, _ in SOURCE_COLUMNS[table]] + ["extract_date"]
        counts = conformed.agg(*[F.count(F.col(c)).alias(c) for c in names])
        types = dict(conformed.dtypes)
        for c in names:
            parts.append(counts.select(
                F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                F.lit(present.get(c.lower())).cast("string").alias("source_column"),
                F.lit(types[c]).alias("data_type"), F.col(c).cast("long").alias("non_null_count")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def date_values_df(t: Tables) -> DataFrame:
    """Every distinct date-text value of each date column with its parsed
    date and the rows holding it."""
    parts = []
    for table, col in DATE_COLUMNS:
        parts.append(t[table].groupBy(F.col(col).alias("raw_value")).agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "raw_value",
                             parse_date("raw_value").alias("parsed_date"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def invoice_receipt_pairs_df(t: Tables) -> DataFrame:
    """Every invoice row with each receipt row naming it (one row with null
    receipt columns when none does)."""
    inv = t.invoices.select(F.col("Id").alias("invoice_id"), F.col("extract_date").alias("invoice_extract_date"))
    out = left_join_many(inv, t.receipts, "invoice_id", "InvoiceId",
                         [F.col("Id").alias("receipt_id"), F.col("ReceiptAmount").alias("receipt_amount")])
    return out


def source_conformance(spark: SparkSession, root: str) -> DataFrame:
    """How each source's columns map onto the catalog."""
    return source_conformance_df(Tables.parquet(spark, root))


def date_values(spark: SparkSession, root: str) -> DataFrame:
    """Every date-text value with its parsed date."""
    return date_values_df(Tables.parquet(spark, root))


def invoice_receipt_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Invoices paired with the receipts that name them."""
    return invoice_receipt_pairs_df(Tables.parquet(spark, root))
