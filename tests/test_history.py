"""Stored history and current tables: late, overlapping and repeated extracts end in the same tables."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

from pyspark.sql import functions as F
from conftest import ROOTS, assert_same_rows, data_root, duck

from leasehold.plans import history, history_sql


def _merges(df):
    """Three parts of the extracts: the middle one late, two of them overlapping, one merged twice."""
    days = sorted(r[0] for r in df.select("extract_date").distinct().collect())
    a, b = days[len(days) // 3], days[len(days) * 2 // 3]
    early, middle, late = F.col("extract_date") < a, F.col("extract_date").between(a, b), F.col("extract_date") >= b
    return [df.where(part) for part in (early, late, middle, late, early | middle)]


def test_history_whatever_the_order_of_extracts(spark, tmp_path):
    root, path = data_root(ROOTS[-1]), str(tmp_path / "history")
    for extract in _merges(spark.read.parquet(f"{root}/invoices.parquet")):
        history.merge_history(path, extract)
    assert_same_rows(spark.read.parquet(path).select(*history.HISTORY), duck(root), history_sql.INVOICE_STATUS_HISTORY_SQL)


def test_current_table_whatever_the_order_of_extracts(spark, tmp_path):
    root, path = data_root(ROOTS[-1]), str(tmp_path / "current")
    for extract in _merges(spark.read.parquet(f"{root}/invoices.parquet")):
        history.merge_current(path, extract, history.INVOICE_COLUMNS)
    names = [n for n, _ in history.INVOICE_COLUMNS]
    assert_same_rows(spark.read.parquet(path).select(*names, "last_extract_date", "version_count"), duck(root),
                     history_sql.UPSERT_INVOICES_SQL)


def test_a_merge_leaves_other_ranges_alone(spark, tmp_path):
    """Made-up invoices in two key ranges; the second merge touches one of them."""
    path, schema = str(tmp_path / "history"), "Id long, extract_date date, Status string, ArrearAmount string"
    day = dt.date(2024, 1, 1)
    history.merge_history(path, spark.createDataFrame([(1, day, "Unpaid", "5"), (2_000_000, day, None, None)], schema))
    kept = spark.read.parquet(path).where("id > 1").select(F.input_file_name()).collect()
    history.merge_history(path, spark.createDataFrame([(1, day + dt.timedelta(3), "Paid", "0")], schema))
    history.merge_history(path, spark.createDataFrame([], schema))
    rows = spark.read.parquet(path).orderBy("id", "valid_from").select("id", "valid_to", "status", "is_current").collect()
    assert [tuple(r) for r in rows] == [(1, dt.date(2024, 1, 3), "Unpaid", False), (1, None, "Paid", True),
                                       (2_000_000, None, None, True)]
    assert spark.read.parquet(path).where("id > 1").select(F.input_file_name()).collect() == kept


def test_a_merge_shuffles_rows_once(spark, tmp_path, monkeypatch):
    plans, newest = io.StringIO(), history._newest

    def explained(rows):
        out = newest(rows)
        with contextlib.redirect_stdout(plans):
            out.explain()
        return out

    monkeypatch.setattr(history, "_newest", explained)
    history.merge_current(str(tmp_path / "current"), spark.read.parquet(f"{data_root(ROOTS[0])}/invoices.parquet"),
                          history.INVOICE_COLUMNS)
    assert plans.getvalue().count("Exchange ") == plans.getvalue().count("Exchange rangepartitioning") == 1
