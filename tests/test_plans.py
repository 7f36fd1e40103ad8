"""Physical plans: no Python evaluation, no shuffle where a table only
projects, narrow scans, and filters pushed into the Parquet scan."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F
from conftest import ROOTS, data_root

from leasehold.plans import (
    billing,
)
from leasehold.plans.loads import _for_day, checked_sources
from leasehold.plans.warehouse import DAILY_TABLES, SPECS, build_table
from leasehold.sources.tables import Tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(n for n, s in SPECS.items() if not s.lookups and not s.children))
def test_projection_tables_do_not_shuffle(spark, name):
    df = build_table(name, Tables.parquet(spark, data_root(ROOTS[0])))
    plan = _plan(df)
    assert "Exchange" not in plan and not any(node in plan for node in PYTHON_NODES)


def test_scans_read_only_needed_columns(spark):
    df = billing.invoice_paid_totals(spark, data_root(ROOTS[0]))
    plan = _plan(df)
    assert "ReadSchema: struct<Id:bigint,InvoiceId:bigint,Amount:string>" in plan
    assert "Narration" not in plan


def test_daily_load_pushes_the_run_date_into_the_scan(spark):
    tables = Tables.parquet(spark, data_root(ROOTS[0]))
    day = spark.read.parquet(f"{data_root(ROOTS[0])}/receipts.parquet").agg(F.max("extract_date")).first()[0]
    sources = checked_sources(_for_day(tables, DAILY_TABLES, day), DAILY_TABLES)
    plan = _plan(build_table("v2_fact_receipts", sources))
    assert "PushedFilters: [IsNotNull(extract_date), GreaterThanOrEqual(extract_date" in plan
