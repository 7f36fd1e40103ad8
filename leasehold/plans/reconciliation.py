"""Matching mobile-money statement lines with receipts.

A statement line and the receipts that record it share a transaction code
(``MpesaId`` on the line, ``ReferenceNo`` on the receipt), compared trimmed and
upper-cased. A payment split across invoices is one line and several
receipts, so both sides are first reduced to one row per code (map-side
combined) and then full-outer-joined on the code: the join never sees more
than one row per code per side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasehold.functions.rules import MONEY, norm_label, parse_money
from leasehold.operators.versions import distinct_by_key
from leasehold.plans.accounts import posted_receipts
from leasehold.plans.jobs import on_parquet
from leasehold.sources.tables import Tables


def paybill_lines(statements: DataFrame) -> DataFrame:
    """Distinct paybill statement lines with their normalised code."""
    lines = distinct_by_key(statements, "MpesaId")
    lines = lines.where(F.coalesce(norm_label("TransactionType") == "paybill", F.lit(False)))
    return lines.withColumn("code", F.upper(F.trim("MpesaId")))


def mobile_receipts(receipts: DataFrame) -> DataFrame:
    """Current posted mobile-money receipts with their normalised code."""
    rec = posted_receipts(receipts, ["PaymentMode", "ReferenceNo", "ReceiptAmount"])
    rec = rec.where(F.coalesce(norm_label("PaymentMode") == "mobile money", F.lit(False)))
    return rec.withColumn("code", F.upper(F.trim("ReferenceNo"))).where(
        F.col("code").isNotNull() & (F.col("code") != ""))


def reconcile_codes(lines: DataFrame, receipts: DataFrame) -> DataFrame:
    """One row per code on either side with amounts, count and outcome."""
    st = lines.groupBy(F.col("code").alias("st_code")).agg(
        F.sum(parse_money("Amount")).alias("statement_amount"), F.count(F.lit(1)).alias("n_lines"))
    rc = receipts.groupBy(F.col("code").alias("rc_code")).agg(
        F.sum(parse_money("ReceiptAmount")).alias("receipt_amount"), F.count(F.lit(1)).alias("n_receipts"))
    out = st.join(rc, st.st_code == rc.rc_code, "full_outer")
    outcome = (F.when(F.col("n_receipts").isNull(), "no_receipt")
               .when(F.col("n_lines").isNull(), "no_statement")
               .when(F.coalesce(F.col("statement_amount") == F.col("receipt_amount"), F.lit(False)), "matched")
               .otherwise("amount_mismatch"))
    return out.select(
        F.coalesce("st_code", "rc_code").alias("mpesa_id"),
        F.col("statement_amount").cast(MONEY).alias("statement_amount"),
        F.col("receipt_amount").cast(MONEY).alias("receipt_amount"),
        F.coalesce("n_receipts", F.lit(0)).cast("long").alias("receipt_count"),
        outcome.alias("outcome"))


def mobile_payment_reconciliation_df(t: Tables) -> DataFrame:
    """Statement lines against posted mobile receipts, per transaction code."""
    return reconcile_codes(paybill_lines(t.mobile_statements).where(F.col("code").isNotNull()),
                           mobile_receipts(t.receipts))


def unallocated_mobile_payments_df(t: Tables) -> DataFrame:
    """Paybill lines with no identified tenant or no posted receipt."""
    lines = paybill_lines(t.mobile_statements).where(F.col("code").isNotNull())
    per_code = lines.groupBy("code").agg(
        F.min(F.try_to_timestamp(F.col("TransactionDate"), F.lit("yyyy-MM-dd HH:mm:ss"))).alias("transaction_time"),
        F.sum(parse_money("Amount")).cast(MONEY).alias("amount"),
        F.max("TenantId").alias("tenant_id"))
    codes = mobile_receipts(t.receipts).select(F.col("code").alias("rc_code")).distinct()
    out = per_code.join(codes, per_code.code == codes.rc_code, "left")
    no_tenant = F.col("tenant_id").isNull()
    no_receipt = F.col("rc_code").isNull()
    reason = (F.when(no_tenant & no_receipt, "no_tenant_no_receipt")
              .when(no_tenant, "no_tenant").when(no_receipt, "no_receipt"))
    return out.where(no_tenant | no_receipt).select(
        F.col("code").alias("mpesa_id"), "transaction_time", "amount", "tenant_id", reason.alias("reason"))



mobile_payment_reconciliation = on_parquet(mobile_payment_reconciliation_df)
unallocated_mobile_payments = on_parquet(unallocated_mobile_payments_df)
