"""Predictive scores: which tenancies will move out, which invoices will be
paid late.

Both models are Spark ML logistic regressions trained where the data lives:
features are DataFrame aggregations (map-side combined per tenancy or
invoice), training is Spark's distributed optimiser, and scoring is a model
transform -- nothing is collected to the driver but model coefficients and
evaluation metrics.

Features only use what was known at the time being predicted from:

* **Exit risk.** For each of a series of cutoff dates, every tenancy active
  on that date is described by its history up to the cutoff (tenure, live
  invoices and amounts billed, posted payments, balance, recent payments,
  rent); the label is whether a non-cancelled move-out took effect in the 90
  days after the cutoff. Invoices and receipts are first reduced to one row
  per tenancy and day, then each such row is spread over the cutoffs it
  precedes -- a fan-out bounded by the number of cutoffs, not by the data.
* **Late payment.** Settled invoices are labelled late when they were fully
  paid after their due date. Features are the invoice's amount, its payment
  term, its month, and the tenancy's record of invoices settled before the
  invoice was raised (count and late share, from two-level running totals).
  Open invoices -- live, billed and never fully paid -- are scored.

Classes are weighted to balance positives and negatives. Each job also
evaluates on a held-out later period (area under the ROC curve), available
from :func:`exit_risk_model` and :func:`late_payment_model`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leasehold.functions.rules import money0, norm_label, parse_date
from leasehold.operators.models import fitted
from leasehold.operators.running import running_total
from leasehold.plans.accounts import billed_per_invoice, live_invoices, posted_receipts, zero_money
from leasehold.plans.billing import DEFAULT_AS_OF, invoice_settlement_dates_df
from leasehold.session import stored
from leasehold.sources.tables import Tables

HORIZON_DAYS = 90
CUTOFF_STEP_DAYS = 91
EXIT_FEATURES = ("tenure_days", "invoices", "billed", "paid", "balance", "balance_ratio", "paid_recent",
                 "billed_recent", "recent_pay_ratio", "days_since_payment", "rent")
LATE_FEATURES = ("log_billed", "term_days", "month", "prior_settled", "prior_late_share")


def _as_date(d) -> dt.date:
    if d is None:
        return DEFAULT_AS_OF
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)


def cutoff_dates(as_of: dt.date, first: dt.date = dt.date(2019, 3, 31), step: int = CUTOFF_STEP_DAYS):
    """Cutoffs from ``first`` every ``step`` days up to ``as_of`` (included)."""
    out, d = [], first
    while d < as_of:
        out.append(d)
        d += dt.timedelta(days=step)
    out.append(as_of)
    return out


def _explode_cutoffs(day: Column, cutoffs, lo_offset: int = 0, hi: Column | None = None) -> Column:
    """The cutoffs ``c`` with ``day <= c`` (and ``c <= hi`` when given)."""
    arr = F.array(*[F.lit(c) for c in cutoffs])
    cond = (lambda c: (day <= c) & (c <= hi)) if hi is not None else (lambda c: day <= c)
    return F.explode(F.filter(arr, cond))


def exit_features(t: Tables, cutoffs) -> DataFrame:
    """One row per (tenancy active at a cutoff, cutoff) with features and label."""
    far = F.lit(dt.date(9999, 12, 31))
    ten = t.tenants.select(F.col("Id").alias("tenancy_id"), "ApartmentId",
                           parse_date("TenancyFrom").alias("start"), parse_date("TenancyTo").alias("end"))
    base = ten.where(F.col("start").isNotNull()).select(
        "tenancy_id", "ApartmentId", "start",
        _explode_cutoffs(F.col("start"), cutoffs, hi=F.coalesce(F.col("end"), far)).alias("cutoff"))
    # one row per tenancy and day before the fan-out into cutoffs
    inv = _billed(t).select(F.col("TenancyId").alias("tenancy_id"), "billed", parse_date("InvoiceDate").alias("day"))
    inv = inv.where(F.col("day").isNotNull()).groupBy("tenancy_id", "day").agg(
        F.count(F.lit(1)).alias("n"), F.sum("billed").cast("double").alias("billed"))
    inv = inv.select("tenancy_id", "day", "n", "billed", _explode_cutoffs(F.col("day"), cutoffs).alias("cutoff"))
    recent_bill = F.when(F.datediff("cutoff", "day") < HORIZON_DAYS, F.col("billed")).otherwise(0)
    inv = inv.groupBy("tenancy_id", "cutoff").agg(F.sum("n").alias("invoices"), F.sum("billed").alias("billed"),
                                                   F.sum(recent_bill).cast("double").alias("billed_recent"))
    rec = posted_receipts(t.receipts, ["TenancyId", "TransactionDate", "ReceiptAmount"]).select(
        F.col("TenancyId").alias("tenancy_id"), parse_date("TransactionDate").alias("day"),
        money0("ReceiptAmount").cast("double").alias("amount")).where(F.col("day").isNotNull())
    rec = rec.groupBy("tenancy_id", "day").agg(F.sum("amount").alias("amount"))
    rec = rec.select("tenancy_id", "day", "amount", _explode_cutoffs(F.col("day"), cutoffs).alias("cutoff"))
    rec = rec.groupBy("tenancy_id", "cutoff").agg(
        F.sum("amount").alias("paid"), F.max("day").alias("last_payment"),
        F.sum(F.when(F.datediff("cutoff", "day") < HORIZON_DAYS, F.col("amount")).otherwise(0.0)).alias("paid_recent"))
    exits = t.tenancy_exits.where(F.coalesce(norm_label("Status"), F.lit("")) != "cancelled").select(
        F.col("TenancyId").alias("tenancy_id"), parse_date("EffectiveDate").alias("eff")).where(F.col("eff").isNotNull())
    exits = exits.select("tenancy_id", F.explode(F.filter(
        F.array(*[F.lit(c) for c in cutoffs]),
        lambda c: (c < F.col("eff")) & (F.date_add(c, HORIZON_DAYS) >= F.col("eff")))).alias("cutoff"))
    exits = exits.distinct().withColumn("label", F.lit(1.0))
    rent = t.apartments.select(F.col("Id").alias("apt"), money0("MonthlyRent").cast("double").alias("rent"))
    # file sizes say little about rows spread over cutoffs: merged, no side has to pass through the driver
    df = base.join(rent.hint("merge"), F.col("ApartmentId") == F.col("apt"), "left")
    for side in (inv, rec, exits):
        df = df.join(side.hint("merge"), ["tenancy_id", "cutoff"], "left")
    billed, paid = F.coalesce("billed", F.lit(0.0)), F.coalesce("paid", F.lit(0.0))
    return df.select(
        "tenancy_id", "cutoff", F.datediff("cutoff", "start").cast("double").alias("tenure_days"),
        F.coalesce("invoices", F.lit(0)).cast("double").alias("invoices"), billed.alias("billed"),
        paid.alias("paid"), (billed - paid).alias("balance"), ((billed - paid) / (billed + 1.0)).alias("balance_ratio"),
        F.coalesce("paid_recent", F.lit(0.0)).alias("paid_recent"),
        F.coalesce("billed_recent", F.lit(0.0)).alias("billed_recent"),
        (F.coalesce("paid_recent", F.lit(0.0)) / (F.coalesce("billed_recent", F.lit(0.0)) + 1.0)).alias("recent_pay_ratio"),
        F.coalesce(F.datediff("cutoff", "last_payment"), F.datediff("cutoff", "start")).cast("double")
        .alias("days_since_payment"),
        F.coalesce("rent", F.lit(0.0)).alias("rent"),
        F.coalesce("label", F.lit(0.0)).alias("label"))


def _billed(t: Tables) -> DataFrame:
    inv = live_invoices(t.invoices, ["TenancyId", "InvoiceDate", "DueDate"])
    billed = billed_per_invoice(t.invoice_items)
    out = inv.join(billed.hint("merge"), inv.Id == billed.InvoiceId, "left").withColumn("billed", zero_money("billed"))
    return out.where(F.col("TenancyId").isNotNull())


def _weighted(df: DataFrame) -> DataFrame:
    stats = df.agg(F.avg("label").alias("rate")).first()
    rate = min(max(stats["rate"] or 0.5, 1e-6), 1 - 1e-6)
    return df.withColumn("weight", F.when(F.col("label") > 0, 0.5 / rate).otherwise(0.5 / (1 - rate)))


def _pipeline(features) -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(features), outputCol="raw", handleInvalid="keep"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", maxIter=50, regParam=0.01),
    ])


def _auc(model, df: DataFrame) -> float | None:
    if df.where("label > 0").isEmpty() or df.where("label = 0").isEmpty():
        return None
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(
        model.transform(df))


def exit_risk_model(t: Tables, as_of=None, holdout_days: int = 365):
    """Train on cutoffs whose 90-day window has closed; returns the fitted
    model, the features at ``as_of`` and the AUC on the last ``holdout_days``
    of training cutoffs (model refit without them)."""
    as_of = _as_date(as_of)
    cutoffs = cutoff_dates(as_of)
    feats = stored(exit_features(t, cutoffs), "exit-features")
    closed = feats.where(F.date_add("cutoff", HORIZON_DAYS) <= F.lit(as_of))
    split = as_of - dt.timedelta(days=HORIZON_DAYS + holdout_days)
    early, late = closed.where(F.col("cutoff") < F.lit(split)), closed.where(F.col("cutoff") >= F.lit(split))
    auc = _auc(fitted(_pipeline(EXIT_FEATURES), _weighted(early)), late) if not early.isEmpty() else None
    model = fitted(_pipeline(EXIT_FEATURES), _weighted(closed))
    return model, feats.where(F.col("cutoff") == F.lit(as_of)), {"holdout_auc": auc}


def tenant_exit_risk_df(t: Tables, as_of=None) -> DataFrame:
    """Chance that each tenancy active on ``as_of`` moves out within 90 days."""
    model, current, _ = exit_risk_model(t, as_of)
    scored = model.transform(current).withColumn("p", vector_to_array("probability")[1])
    band = F.when(F.col("p") >= 0.66, "high").when(F.col("p") >= 0.33, "medium").otherwise("low")
    return scored.select("tenancy_id", F.col("cutoff").alias("as_of"), "tenure_days", "balance", "paid_recent",
                         F.col("p").alias("exit_probability"), band.alias("risk_band"))


def late_payment_features(t: Tables) -> DataFrame:
    """One row per live billed invoice: features, and label when settled."""
    settle = invoice_settlement_dates_df(t).select("invoice_id", "settled_date", "days_late")
    inv = _billed(t).where(F.col("billed") > 0).select(
        F.col("Id").alias("invoice_id"), F.col("TenancyId").alias("tenancy_id"), F.col("billed").cast("double"),
        parse_date("InvoiceDate").alias("invoice_date"), parse_date("DueDate").alias("due"))
    inv = inv.where(F.col("invoice_date").isNotNull()).join(settle, "invoice_id", "left")
    inv = inv.withColumn("label", F.when(F.col("settled_date").isNotNull(),
                                         (F.col("days_late") > 0).cast("double")))
    # events per tenancy: invoices raised (order 0) and settlements (order 1)
    raised = inv.select("tenancy_id", F.col("invoice_date").alias("day"), F.lit(0).alias("kind"), "invoice_id",
                        F.lit(0.0).alias("settled"), F.lit(0.0).alias("late"))
    settled = inv.where(F.col("settled_date").isNotNull()).select(
        "tenancy_id", F.col("settled_date").alias("day"), F.lit(1).alias("kind"), "invoice_id",
        F.lit(1.0).alias("settled"), F.col("label").alias("late"))
    events = raised.unionByName(settled)
    events = running_total(events, ["tenancy_id"], "day", ["kind", "invoice_id"], "settled", "prior_settled")
    events = running_total(events, ["tenancy_id"], "day", ["kind", "invoice_id"], "late", "prior_late")
    history = events.where(F.col("kind") == 0).select("invoice_id", "prior_settled", "prior_late")
    out = inv.join(history, "invoice_id", "left")
    prior = F.coalesce(F.col("prior_settled"), F.lit(0.0))
    return out.select(
        "invoice_id", "tenancy_id", "invoice_date", "due", "billed", "settled_date", "label",
        F.log1p(F.greatest("billed", F.lit(0.0))).alias("log_billed"),
        F.coalesce(F.datediff("due", "invoice_date"), F.lit(0)).cast("double").alias("term_days"),
        F.month("invoice_date").cast("double").alias("month"), prior.alias("prior_settled"),
        F.when(prior > 0, F.col("prior_late") / prior).otherwise(0.5).alias("prior_late_share"))


def late_payment_model(t: Tables, holdout_fraction_days: int = 365):
    """Train on settled invoices; AUC on those raised in the last year."""
    feats = late_payment_features(t).persist()
    settled = feats.where(F.col("label").isNotNull())
    last = settled.agg(F.max("invoice_date")).first()[0]
    metrics = {"holdout_auc": None}
    if last is not None:
        split = last - dt.timedelta(days=holdout_fraction_days)
        early = settled.where(F.col("invoice_date") < F.lit(split))
        if not early.isEmpty():
            metrics["holdout_auc"] = _auc(fitted(_pipeline(LATE_FEATURES), _weighted(early)),
                                          settled.where(F.col("invoice_date") >= F.lit(split)))
    model = fitted(_pipeline(LATE_FEATURES), _weighted(settled))
    return model, feats.where(F.col("settled_date").isNull()), metrics


def late_payment_risk_df(t: Tables) -> DataFrame:
    """For each open invoice, the chance it is settled after its due date."""
    model, open_invoices, _ = late_payment_model(t)
    scored = model.transform(open_invoices).withColumn("p", vector_to_array("probability")[1])
    return scored.select("invoice_id", "tenancy_id", F.col("due").alias("due_date"), "billed",
                         F.col("p").alias("late_probability"), (F.col("p") >= 0.5).alias("predicted_late"))


def tenant_exit_risk(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Exit risk of every active tenancy.

    Judge the held-out AUC of :func:`exit_risk_model` before using the scores:
    where billing and payment history says nothing about move-outs, it stays
    near 0.5 and the scores are no better than chance.
    """
    return tenant_exit_risk_df(Tables.parquet(spark, root), as_of)


def late_payment_risk(spark: SparkSession, root: str) -> DataFrame:
    """Late-payment risk of every open invoice."""
    return late_payment_risk_df(Tables.parquet(spark, root))
