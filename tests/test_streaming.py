"""Streaming jobs: stream the first half of the extracts, stop, add the rest,
restart from the same checkpoint, and compare with the batch answer."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from conftest import ROOTS, assert_same_rows, data_root, duck

from leasehold import streaming
from leasehold.streaming import jobs, jobs_sql


def _halves(spark, root, table):
    df = spark.read.parquet(f"{root}/{table}.parquet")
    days = sorted(r[0] for r in df.select("extract_date").distinct().collect())
    mid = days[len(days) // 2]
    return df.where(F.col("extract_date") < mid), df.where(F.col("extract_date") >= mid)


def _land(df, path):
    df.repartitionByRange(3, "extract_date").write.mode("append").parquet(path)


def _two_runs(spark, root, tables, start):
    work = tempfile.mkdtemp(prefix="leasehold-stream-")
    parts = {t: _halves(spark, root, t) for t in tables}
    for t in tables:
        _land(parts[t][0], f"{work}/in/{t}")
    for half in (0, 1):
        if half:
            for t in tables:
                _land(parts[t][1], f"{work}/in/{t}")
        streams = [streaming.read_extract_stream(spark, t, f"{work}/in/{t}", max_files_per_trigger=2)
                   for t in tables]
        start(streams, f"{work}/out", f"{work}/checkpoint")
    return f"{work}/out"


@pytest.mark.parametrize("root", ROOTS)
def test_current_receipts_after_restart(spark, root):
    path = data_root(root)
    out = _two_runs(spark, path, ["receipts"], lambda s, o, c: streaming.current_receipts(s[0], o, c))
    assert_same_rows(streaming.read_current_receipts(spark, out), duck(path), jobs_sql.STREAM_RECEIPTS_CURRENT_SQL)


@pytest.mark.parametrize("root", ROOTS)
def test_daily_collections_after_restart(spark, root):
    path = data_root(root)
    out = _two_runs(spark, path, ["receipts"], lambda s, o, c: streaming.daily_collections(s[0], o, c))
    assert_same_rows(streaming.read_daily_collections(spark, out), duck(path),
                     jobs_sql.STREAM_DAILY_COLLECTIONS_SQL)


@pytest.mark.parametrize("root", ROOTS)
def test_statement_matching_after_restart(spark, root):
    path = data_root(root)
    out = _two_runs(spark, path, ["mobile_statements", "receipts"],
                    lambda s, o, c: streaming.statement_matching(s[0], s[1], o, c))
    assert_same_rows(streaming.read_statement_matching(spark, out), duck(path),
                     jobs_sql.STREAM_STATEMENT_MATCHING_SQL)


@pytest.mark.parametrize("root", ROOTS)
def test_late_receipt_alerts_after_restart(spark, root):
    path = data_root(root)
    out = _two_runs(spark, path, ["receipts"], lambda s, o, c: streaming.late_receipt_alerts(s[0], o, c))
    assert_same_rows(streaming.read_late_receipt_alerts(spark, out), duck(path),
                     jobs_sql.STREAM_LATE_RECEIPT_ALERTS_SQL)


@pytest.mark.parametrize("root", ROOTS)
def test_unpaid_invoices_are_alerted_once(spark, root):
    # two runs over the extracts of two periods, then one with nothing new
    path, work = data_root(root), tempfile.mkdtemp(prefix="leasehold-stream-")
    tables = ("invoices", "invoice_items", "receipts")
    middle = F.lit("2022-01-01").cast("date")
    raised = []
    for part in (F.col("extract_date") < middle, F.col("extract_date") >= middle, None):
        for t in tables if part is not None else ():
            _land(spark.read.parquet(f"{path}/{t}.parquet").where(part), f"{work}/in/{t}")
        streams = [streaming.read_extract_stream(spark, t, f"{work}/in/{t}", max_files_per_trigger=2) for t in tables]
        streaming.unpaid_invoice_alerts(*streams, f"{work}/out", f"{work}/checkpoint")
        raised.append({tuple(r) for r in streaming.read_unpaid_invoice_alerts(spark, f"{work}/out").collect()})
    assert raised[0] and raised[0] < raised[1] == raised[2]
    assert_same_rows(streaming.read_unpaid_invoice_alerts(spark, f"{work}/out"), duck(path), jobs_sql.STREAM_UNPAID_INVOICE_ALERTS_SQL)


@pytest.mark.parametrize("written", [True, False])
def test_a_batch_stopped_while_writing_loses_nothing(spark, monkeypatch, written):
    # the second run stops before its write has ended or right after it, before the batch is committed
    path = data_root(ROOTS[0])
    work = tempfile.mkdtemp(prefix="leasehold-stream-")
    early, late = _halves(spark, path, "receipts")
    write = jobs.write_changes

    def stopping(changes, path, batch_id):
        write(changes if written else changes.limit(1), path, batch_id)
        raise RuntimeError("stopped for the test")

    def run():
        stream = streaming.read_extract_stream(spark, "receipts", f"{work}/in", max_files_per_trigger=2)
        streaming.daily_collections(stream, f"{work}/out", f"{work}/checkpoint")

    _land(early, f"{work}/in")
    run()
    _land(late, f"{work}/in")
    monkeypatch.setattr(jobs, "write_changes", stopping)
    with pytest.raises(StreamingQueryException):
        run()
    monkeypatch.undo()
    run()
    assert_same_rows(streaming.read_daily_collections(spark, f"{work}/out"), duck(path),
                     jobs_sql.STREAM_DAILY_COLLECTIONS_SQL)
