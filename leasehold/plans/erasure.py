"""Erasing the personal details of people who left long ago.

A tenancy is erased once it ended before the cutoff, unless the same person,
known by the identity number, has another tenancy that did not. Its accounts
stay complete: invoices, receipts and bills keep every row and amount, and only
lose the identity number.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from leasehold.functions.rules import norm_label, parse_date
from leasehold.plans.privacy import PERSONAL_COLUMNS
from leasehold.session import scratch_path, stored
from leasehold.sources.tables import Tables

TENANCY_COLUMN = {"invoices": "TenancyId", "receipts": "TenancyId", "utility_bills": "TenantId", "tenancy_documents": "TenantId"}
REPORT = "table_name string, row_count long, cleared_rows long, removed_rows long"


def with_erased(tenants: DataFrame, cutoff: dt.date) -> DataFrame:
    """``tenants`` with ``erased`` (true or false) and ``number``, the identity number as it is compared."""
    rows = tenants.withColumns({"number": norm_label("IdentificationNumber"),
                                "left": F.coalesce(parse_date("TenancyTo") < F.lit(cutoff), F.lit(False))})
    staying = rows.where(~F.col("left") & F.col("number").isNotNull()).select("number").distinct().withColumn("stays", F.lit(True))
    return rows.join(staying, "number", "left").withColumn("erased", F.col("left") & F.col("stays").isNull()).drop("left", "stays")


def _marked(rows: DataFrame, column: Column, values: DataFrame, mark: str) -> DataFrame:
    """``rows`` with ``mark``, true where ``column`` is among the distinct ``values``."""
    values = values.toDF("__value").dropna().distinct().withColumn(mark, F.lit(True))
    return rows.join(values, column == values["__value"], "left").drop("__value").withColumn(mark, F.coalesce(mark, F.lit(False)))


def _write(rows: DataFrame, name: str, target: str, cleared: dict[str, Column], removed: Column) -> tuple[str, int, int, int]:
    """Write the copy of a table, without the values ``cleared`` and the rows ``removed``, and count both on the way."""
    changed = F.lit(False)
    for column, gone in cleared.items():
        changed = changed | (gone & F.col(column).isNotNull())
    columns = [c for c in rows.columns if not c.startswith("__")]
    seen = Observation()
    counted = rows.withColumns({"__changed": changed, "__removed": removed}).observe(
        seen, F.count(F.lit(1)).alias("rows"), F.count_if("__changed").alias("cleared"), F.count_if("__removed").alias("removed"))
    counted.where(~F.col("__removed")).select(*[
        F.when(~cleared[c], F.col(c)).alias(c) if c in cleared else F.col(c) for c in columns]).write.parquet(f"{target}/{name}.parquet")
    found = seen.get
    return name, found["rows"] - found["removed"], found["cleared"], found["removed"]


def write_without_former_tenants(spark: SparkSession, t: Tables, target: str, cutoff: dt.date) -> DataFrame:
    """Write the copy to new folders ``<target>/<table>.parquet``; returns the rows written, cleared and removed per table."""
    tenants = with_erased(t.tenants, cutoff)
    gone = stored(tenants.where("erased").select("Id", "number"), "erased-tenancies")
    keep = F.lit(False)
    rows = tenants.select(*t.tenants.columns, F.col("erased").alias("__erased"))
    report = [_write(rows, "tenants", target, {c: F.col("__erased") for c in PERSONAL_COLUMNS["tenants"]}, keep)]
    for name, tenancy in TENANCY_COLUMN.items():
        rows = _marked(t[name], t[name][tenancy], gone.select("Id"), "__tenancy")
        if name == "tenancy_documents":
            report.append(_write(rows, name, target, {}, F.col("__tenancy")))
        else:
            rows = _marked(rows, norm_label("IdNumber"), gone.select("number"), "__number")
            report.append(_write(rows, name, target, {"IdNumber": F.col("__tenancy") | F.col("__number")}, keep))
    return spark.createDataFrame(report, REPORT)


def erase_former_tenants(spark: SparkSession, root: str, cutoff: dt.date = dt.date(2021, 7, 1), target: str | None = None) -> DataFrame:
    """Copy the five tables that hold personal details, erasing those of people who left before ``cutoff``."""
    return write_without_former_tenants(spark, Tables.parquet(spark, root), target or scratch_path(spark, "erased"), cutoff)
