"""Structured Streaming jobs over extracts that arrive day by day.

Sources are read with ``spark.readStream`` (any file or message source that
yields the raw columns). Each job keeps the newest or first version of each
receipt or statement line in Spark's state store and checkpoints it, so a
stopped job restarts from its last committed micro-batch. Each micro-batch
stores only the keys that changed (see :mod:`leasehold.streaming.store`), and
the ``read_`` functions give the result as of the last batch.

State transitions compare ``extract_date`` values instead of relying on
arrival order, so rows that arrive late or out of order still give the exact
result of the corresponding batch report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leasehold.functions.rules import MONEY, norm_label, parse_date, parse_money
from leasehold.plans.accounts import is_posted
from leasehold.plans.reconciliation import reconcile_codes
from leasehold.sources.catalog import source_schema
from leasehold.streaming.store import newest_rows, write_changes


def read_extract_stream(spark: SparkSession, table: str, path: str, max_files_per_trigger: int = 256) -> DataFrame:
    """A source table as a stream of Parquet extract files under ``path``."""
    return (spark.readStream.schema(source_schema(table)).option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(path))


def _keep(changes: DataFrame, output: str, checkpoint: str, trigger_once: bool):
    """Store what changes in ``output``; with ``trigger_once`` process what is
    available now and return when done."""
    writer = changes.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: write_changes(batch, output, batch_id))
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if trigger_once:
        query.awaitTermination()
    return query


# --- current receipts ------------------------------------------------------------------

CURRENT_RECEIPTS = "id long, tenancy_id long, status string, receipt_amount string, last_extract_date date"


def current_receipts(stream: DataFrame, output: str, checkpoint: str, trigger_once: bool = True):
    """Keep each receipt Id's newest version; exact repeats and older versions change nothing."""
    newest = stream.groupBy("Id").agg(
        F.max(F.struct("extract_date", "TenancyId", "Status", "ReceiptAmount")).alias("v"))
    return _keep(newest.select(
        F.col("Id").alias("id"), F.col("v.TenancyId").alias("tenancy_id"), F.col("v.Status").alias("status"),
        F.col("v.ReceiptAmount").alias("receipt_amount"), F.col("v.extract_date").alias("last_extract_date")),
        output, checkpoint, trigger_once)


def read_current_receipts(spark: SparkSession, output: str) -> DataFrame:
    return newest_rows(spark, output, CURRENT_RECEIPTS, ["id"])


# --- daily collections ------------------------------------------------------------------

COLLECTED = "id long, day date, amount decimal(18,2), posted boolean"


def daily_collections(stream: DataFrame, output: str, checkpoint: str, trigger_once: bool = True):
    """Keep what each receipt adds to the collections of its transaction day.

    A receipt re-sent as reversed adds nothing any more, and one that moved to
    another day counts there alone.
    """
    newest = stream.groupBy("Id").agg(
        F.max(F.struct("extract_date", "Status", "ReceiptAmount", "TransactionDate")).alias("v"))
    return _keep(newest.select(
        F.col("Id").alias("id"), parse_date("v.TransactionDate").alias("day"),
        parse_money("v.ReceiptAmount").alias("amount"), is_posted("v.Status").alias("posted")),
        output, checkpoint, trigger_once)


def read_daily_collections(spark: SparkSession, output: str) -> DataFrame:
    """Posted receipts and their total per transaction day."""
    rows = newest_rows(spark, output, COLLECTED, ["id"]).where(F.col("posted") & F.col("day").isNotNull())
    return rows.groupBy("day").agg(F.count(F.lit(1)).alias("receipt_count"), F.sum("amount").cast(MONEY).alias("collected"))


# --- statement matching -------------------------------------------------------------------

MATCH_ROWS = "kind string, key string, code string, amount string"


def statement_matching(statements: DataFrame, receipts: DataFrame, output: str, checkpoint: str, trigger_once: bool = True):
    """Keep the transaction codes of statement lines and receipts as both stream in.

    Statement lines are keyed by transaction code (repeated lines are copies),
    receipts by Id (newest version wins). A receipt that stops qualifying
    (reversed, or no longer a posted mobile-money receipt) is kept without a code.
    """
    lines = statements.where(F.coalesce(norm_label("TransactionType") == "paybill", F.lit(False))).select(
        F.lit("line").alias("kind"), F.col("MpesaId").alias("key"), "extract_date",
        F.upper(F.trim("MpesaId")).alias("code"), F.col("Amount").alias("amount"))
    code = F.upper(F.trim("ReferenceNo"))
    eligible = (is_posted("Status") & F.coalesce(norm_label("PaymentMode") == "mobile money", F.lit(False))
                & F.coalesce(code != "", F.lit(False)))
    recs = receipts.select(
        F.lit("receipt").alias("kind"), F.col("Id").cast("string").alias("key"), "extract_date",
        F.when(eligible, code).alias("code"), F.col("ReceiptAmount").alias("amount"))
    newest = lines.unionByName(recs).groupBy("kind", "key").agg(F.max(F.struct("extract_date", "code", "amount")).alias("v"))
    return _keep(newest.select("kind", "key", "v.code", "v.amount"), output, checkpoint, trigger_once)


def read_statement_matching(spark: SparkSession, output: str) -> DataFrame:
    """The reconciliation outcome of every transaction code seen so far."""
    rows = newest_rows(spark, output, MATCH_ROWS, ["kind", "key"]).where(F.col("code").isNotNull())
    return reconcile_codes(rows.where("kind = 'line'").select("code", F.col("amount").alias("Amount")),
                           rows.where("kind = 'receipt'").select("code", F.col("amount").alias("ReceiptAmount")))


# --- late receipt alerts -------------------------------------------------------------------

ALERTS = "receipt_id long, tenancy_id long, transaction_date date, extract_date date, lag_days int"


def late_receipt_alerts(stream: DataFrame, output: str, checkpoint: str, max_lag_days: int = 7, trigger_once: bool = True):
    """Keep one alert per receipt whose first arrival came more than
    ``max_lag_days`` after its transaction day. The state keeps each Id's
    earliest extract row; later versions and repeats raise nothing. A receipt
    that turns out to have arrived in time keeps a row without a lag."""
    first = stream.select("Id", "extract_date", "TenancyId", parse_date("TransactionDate").alias("day")).groupBy(
        "Id").agg(F.min(F.struct("extract_date", "day", "TenancyId")).alias("f"))
    lag = F.datediff("f.extract_date", "f.day").cast("int")
    return _keep(first.select(
        F.col("Id").alias("receipt_id"), F.col("f.TenancyId").alias("tenancy_id"),
        F.col("f.day").alias("transaction_date"), F.col("f.extract_date").alias("extract_date"),
        F.when(lag > max_lag_days, lag).alias("lag_days")), output, checkpoint, trigger_once)


def read_late_receipt_alerts(spark: SparkSession, output: str) -> DataFrame:
    return newest_rows(spark, output, ALERTS, ["receipt_id"]).where(F.col("lag_days").isNotNull())
