"""Loads write real targets in a fresh folder and read them back."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F
from conftest import ROOTS, data_root

from leasehold.plans import loads
from leasehold.plans.documents import document_inventory_df
from leasehold.plans.warehouse import DAILY_TABLES, FULL_REFRESH_TABLES, SPECS, build_table
from leasehold.sinks.writers import Target
from leasehold.sources.catalog import SOURCES
from leasehold.sources.readers import MissingColumnError
from leasehold.sources.tables import Tables

ROOT = data_root(ROOTS[0])


def _target():
    return Target(root=tempfile.mkdtemp(prefix="leasehold-test-"))


def _busiest_day(spark):
    return spark.read.parquet(f"{ROOT}/receipts.parquet").groupBy("extract_date").count() \
        .orderBy(F.desc("count"), "extract_date").first()[0]


def test_full_refresh_counts_and_rerun_replaces(spark):
    target = _target()
    tables = Tables.parquet(spark, ROOT)
    first = {r[0]: r[1] for r in loads.full_refresh(spark, tables, target).collect()}
    second = {r[0]: r[1] for r in loads.full_refresh(spark, tables, target).collect()}
    want = {SPECS[n].target: build_table(n, tables).count() for n in FULL_REFRESH_TABLES}
    assert first == second == want
    assert list(first) == [SPECS[n].target for n in FULL_REFRESH_TABLES]
    for name, n in want.items():
        assert target.read(spark, name).count() == n


def test_full_refresh_restart_after_partial_run(spark):
    target = _target()
    tables = Tables.parquet(spark, ROOT)
    # a stopped run: the first three targets were written, one of them twice
    for n in FULL_REFRESH_TABLES[:3]:
        build_table(n, tables).write.mode("append").parquet(target.location(SPECS[n].target))
    build_table(FULL_REFRESH_TABLES[0], tables).write.mode("append").parquet(
        target.location(SPECS[FULL_REFRESH_TABLES[0]].target))
    counts = {r[0]: r[1] for r in loads.full_refresh(spark, tables, target).collect()}
    for n in FULL_REFRESH_TABLES:
        assert target.read(spark, SPECS[n].target).count() == counts[SPECS[n].target]


def test_missing_column_fails_before_any_write(spark):
    target = _target()
    tables = Tables.parquet(spark, ROOT)
    broken = tables.map(lambda name, df: df.drop("InvoiceId") if name == "receipts" else df)
    with pytest.raises(MissingColumnError, match="receipts.*InvoiceId"):
        loads.full_refresh(spark, broken, target)
    with pytest.raises(Exception):
        target.read(spark, "dim_tenants").count()


def test_daily_append_twice_doubles(spark):
    target = _target()
    tables = Tables.parquet(spark, ROOT)
    day = _busiest_day(spark)
    once = {r[0]: r[1] for r in loads.daily_append(spark, tables, target, day).collect()}
    loads.daily_append(spark, tables, target, day)
    assert once["fact_receipts"] > 0
    assert list(once) == [SPECS[n].target for n in DAILY_TABLES]
    for name, n in once.items():
        got = target.read(spark, name).count() if n else 0
        assert got == 2 * n
    with pytest.raises(Exception):
        target.read(spark, "dim_tenancydocuments").count()


def test_rerun_safe_load_never_doubles(spark):
    target = _target()
    tables = Tables.parquet(spark, ROOT)
    day = _busiest_day(spark)
    other = day - dt.timedelta(days=1)
    loads.daily_rerun_safe(spark, tables, target, other)
    first = {r[0]: r[2] for r in loads.daily_rerun_safe(spark, tables, target, day).collect()}
    again = {r[0]: r[2] for r in loads.daily_rerun_safe(spark, tables, target, day).collect()}
    assert first == again and first["fact_receipts"] > 0
    receipts = spark.read.parquet(f"{ROOT}/receipts.parquet")
    assert first["fact_receipts"] == receipts.where(F.col("extract_date") == day).count()
    kept = target.read(spark, "fact_receipts").where(F.col("load_date") == other).count()
    assert kept == receipts.where(F.col("extract_date") == other).count()


def test_backfill_equals_daily_loads_and_resumes(spark):
    tables = Tables.parquet(spark, ROOT)
    day = _busiest_day(spark)
    lo, hi = day - dt.timedelta(days=5), day
    target = _target()
    out = loads.backfill(spark, tables, target, lo, hi, batch_days=4, run_id="one")
    again = loads.backfill(spark, tables, target, lo, hi, batch_days=4, run_id="one")
    got = {(r[0], r[1]): r[2] for r in out.collect()}
    assert got == {(r[0], r[1]): r[2] for r in again.collect()}
    daily = _target()
    for i in range((hi - lo).days + 1):
        loads.daily_rerun_safe(spark, tables, daily, lo + dt.timedelta(days=i))
    want = {(r[0], r[1]): r[2] for r in loads._slice_counts(spark, daily, DAILY_TABLES, lo, hi).collect()}
    assert got == want
    for n in DAILY_TABLES:
        t = SPECS[n].target
        if not any(k[0] == t for k in want):
            continue
        a = target.read(spark, t).where(F.col("load_date").between(lo, hi))
        b = daily.read(spark, t).where(F.col("load_date").between(lo, hi))
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_truncate_load_replaces_other_days(spark):
    target = _target()
    tables = Tables.parquet(spark, ROOT)
    day = _busiest_day(spark)
    loads.daily_truncate(spark, tables, target, day - dt.timedelta(days=3))
    first = {r[0]: r[1] for r in loads.daily_truncate(spark, tables, target, day).collect()}
    again = {r[0]: r[1] for r in loads.daily_truncate(spark, tables, target, day).collect()}
    assert first == again
    assert target.read(spark, "fact_receipts").count() == first["fact_receipts"]


def test_read_sources_with_schema(spark):
    out = {r[0]: r for r in loads.read_sources_with_schema(spark, ROOT).collect()}
    assert len(out) == 12
    assert out["receipts"]["row_count"] == spark.read.parquet(f"{ROOT}/receipts.parquet").count()
    assert out["tenants"]["column_count"] == 19


def test_full_refresh_from_csv_extracts_equals_parquet_run(spark):
    from leasehold.sources.catalog import FIXED_PREFIX_FILES
    from leasehold.sources.readers import scan_fixed_prefix

    # exact CSV round trip: nulls as \N, quotes doubled, white space and line breaks kept
    options = {"nullValue": "\\N", "escape": '"', "multiLine": "true",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    prefix = tempfile.mkdtemp(prefix="leasehold-csv-") + "/extract_"
    for table, name in FIXED_PREFIX_FILES.items():
        (spark.read.parquet(f"{ROOT}/{table}.parquet").write.options(**options)
         .option("header", "true").option("quoteAll", "true").csv(f"{prefix}{name}.csv"))
    csv_tables = Tables.of(scan_fixed_prefix(spark, prefix, FIXED_PREFIX_FILES, options=options))
    from_csv, from_parquet = _target(), _target()
    loads.full_refresh(spark, csv_tables, from_csv)
    loads.full_refresh(spark, Tables.parquet(spark, ROOT), from_parquet)
    for n in FULL_REFRESH_TABLES:
        t = SPECS[n].target
        a, b = from_csv.read(spark, t), from_parquet.read(spark, t)
        assert a.schema == b.schema
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_rerun_with_an_emptied_source_empties_the_day(spark):
    target, day = _target(), _busiest_day(spark)
    other = day - dt.timedelta(days=1)
    tables = Tables.parquet(spark, ROOT)
    for d in (other, day):
        loads.daily_rerun_safe(spark, tables, target, d)
    kept = target.read(spark, "fact_receipts").where(F.col("load_date") == other).count()
    without = Tables.of({s: tables[s].limit(0) if s == "receipts" else tables[s] for s in SOURCES})
    again = {r[0]: r[2] for r in loads.daily_rerun_safe(spark, without, target, day).collect()}
    assert again["fact_receipts"] == 0
    assert target.read(spark, "fact_receipts").where(F.col("load_date") == other).count() == kept > 0


def test_backfill_loads_rows_that_arrived_since(spark):
    target, day = _target(), _busiest_day(spark)
    tables = Tables.parquet(spark, ROOT)
    before = Tables.of({s: tables[s].limit(0) if s == "receipts" else tables[s] for s in SOURCES})
    loads.backfill(spark, before, target, day, day, run_id="one")
    loads.backfill(spark, tables, target, day, day, run_id="one")
    found = {r[0]: r[2] for r in loads.backfill(spark, tables, target, day, day).collect()}
    assert found["fact_receipts"] == tables["receipts"].where(F.col("extract_date") == day).count() > 0


def test_full_refresh_needs_no_extract_date(spark):
    tables = Tables.parquet(spark, ROOT)
    plain = Tables.of({s: tables[s].drop("extract_date") for s in SOURCES})
    counts = {r[0]: r[1] for r in loads.full_refresh(spark, plain, _target()).collect()}
    assert counts["fact_receipts"] == tables["receipts"].count()


def test_undecodable_documents_are_counted(spark):
    """Made-up byte lists, of which three cannot be decoded."""
    rows = [(1, 7, "[1, 2]", "a"), (2, 7, "[]", "a"), (3, 7, "[256]", "b"), (4, 7, "oops", None), (5, 7, None, "b")]
    docs = spark.createDataFrame(rows, "Id long, TenantId long, DocumentData string, FileType string")
    found = document_inventory_df(Tables.of({"tenancy_documents": docs})).first()
    assert (found["documents"], found["decoded_bytes"], found["undecodable"]) == (5, 2, 3)
