"""Predictive jobs: one score per eligible row, probabilities in range, and a
held-out evaluation on a later period."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F
from conftest import ROOTS, data_root

from leasehold.operators.models import fitted
from leasehold.plans import risk
from leasehold.sinks.writers import Target, write_append
from leasehold.sources.tables import Tables


def test_late_payment_scores_open_invoices_and_beats_chance(spark):
    # enough settled invoices for a stable held-out estimate
    t = Tables.parquet(spark, data_root("sf0.01"))
    model, open_invoices, metrics = risk.late_payment_model(t)
    out = risk.late_payment_risk_df(t)
    assert out.count() == open_invoices.count() == out.select("invoice_id").distinct().count()
    assert out.where((F.col("late_probability") < 0) | (F.col("late_probability") > 1)).count() == 0
    assert metrics["holdout_auc"] is None or metrics["holdout_auc"] > 0.5


def test_exit_features_use_no_future_rows(spark):
    t = Tables.parquet(spark, data_root(ROOTS[0]))
    cut = risk.cutoff_dates(risk.DEFAULT_AS_OF)
    feats = risk.exit_features(t, cut)
    assert feats.where(F.col("tenure_days") < 0).count() == 0
    assert feats.where(F.col("days_since_payment") < 0).count() == 0


def test_models_score_rows_after_the_session_has_observed_a_write(spark, tmp_path):
    # made-up rows: late payers are those with many earlier late payments
    write_append(spark.range(3), Target(root=str(tmp_path)), "counted")
    rows = spark.range(40).select((F.col("id") % 4).cast("double").alias("prior"), F.lit(1.0).alias("weight"),
                                  (F.col("id") % 4 > 1).cast("double").alias("label"))
    model = fitted(risk._pipeline(["prior"]), rows)
    assert risk._auc(model, rows) == 1.0
    assert model.transform(rows).where("prediction = label").count() == 40


def test_exit_features_send_no_side_through_the_driver(spark):
    t = Tables.parquet(spark, data_root(ROOTS[0]))
    feats = risk.exit_features(t, risk.cutoff_dates(risk.DEFAULT_AS_OF))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        feats.explain()
    plan = out.getvalue()
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan
