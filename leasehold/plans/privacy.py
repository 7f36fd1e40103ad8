"""A copy of the sources for analysts, in which tokens stand for personal details.

A token is a keyed hash (HMAC-SHA-256) of the trimmed, lower-cased value. Equal
values get equal tokens in every table, so tenants, invoices, receipts and
bills still join, but without the secret nobody can test a guess at a value.
The secret becomes part of the query plan: keep the event logs of these jobs
as private as the secret itself.
"""

from __future__ import annotations

import hashlib
import secrets
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leasehold.functions.rules import blank_to_null
from leasehold.session import scratch_path
from leasehold.sources.tables import Tables

PERSONAL_COLUMNS = {
    "tenants": ("FirstName", "OtherNames", "PhoneNumber", "EmailAddress", "IdentificationNumber", "NextOfKinName",
                "NextOfKinPhone", "NextOfKinEmail"),
    "invoices": ("IdNumber",), "receipts": ("IdNumber",), "utility_bills": ("IdNumber",),
}


def token(value: Column, secret: str) -> Column:
    """The keyed hash of a text as 64 hexadecimal digits; null for null and blank text."""
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    text = F.lower(blank_to_null(value)).cast("binary")
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text), 256))), 256)


def write_pseudonymised(spark: SparkSession, tables: Tables, target: str, secret: str) -> Tables:
    """Write the copy to ``<target>/<table>.parquet`` and return it. Other columns and repeated rows stay as they are."""
    if not secret:
        raise ValueError("an empty secret protects nothing")
    for name, personal in PERSONAL_COLUMNS.items():
        tables[name].withColumns({c: token(F.col(c), secret) for c in personal}).write.mode("overwrite").parquet(
            f"{target}/{name}.parquet")
    return Tables.parquet(spark, target)


def token_report(spark: SparkSession, copy: Tables) -> DataFrame:
    """Per personal column: rows, blanks, distinct tokens, and how many of those are also a tenant's identity number."""
    values = reduce(DataFrame.union, [
        copy[name].select(F.explode(F.array(*[F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                                                       F.col(c).alias("token")) for c in columns])).alias("v")).select("v.*")
        for name, columns in PERSONAL_COLUMNS.items()])
    counted = values.groupBy("table_name", "column_name", "token").agg(F.count(F.lit(1)).alias("n"))
    known = copy.tenants.select(F.col("IdentificationNumber").alias("token")).dropna().distinct().withColumn("known", F.lit(1))
    found = counted.join(known, "token", "left").groupBy("table_name", "column_name").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(F.col("token").isNull(), F.col("n"))).alias("blank_count"),
        F.count("token").alias("tokens"), F.count("known").alias("known_tokens"))
    every = spark.createDataFrame([(t, c) for t, columns in PERSONAL_COLUMNS.items() for c in columns],
                                  "table_name string, column_name string")
    return every.join(found, ["table_name", "column_name"], "left").na.fill(0)


def pseudonymised_sources(spark: SparkSession, root: str, secret: str | None = None, target: str | None = None) -> DataFrame:
    """Write the copy and report on it. Without a ``secret`` a random one is used
    and forgotten, so the tokens link the tables of this copy and no others."""
    copy = write_pseudonymised(spark, Tables.parquet(spark, root), target or scratch_path(spark, "pseudonymised"),
                               secret or secrets.token_hex(32))
    return token_report(spark, copy)
