"""Warehouse loads: full refresh, daily append, rerun-safe daily load,
backfill, truncate-and-load, and the schema check they all start with.

Every load resolves all of its tables before the first write, so a missing
source column stops the job with an error naming the table and column and
nothing is written. Targets share no transaction; the loads are built so
that running them again is always safe:

* the full refresh overwrites each target, so a restart after a stop ends with
  every target holding its rows once;
* the rerun-safe daily load and the backfill replace only their days' slices
  (partitions by ``load_date``), so repeats never double rows;
* the truncate-and-load empties each target and loads one day.

The backfill is set-based: a batch of extract days is built in one job whose
lookup joins also match on the extract day, then each target's slices for
those days are replaced together. Batches run oldest first and record their
completion, so an interrupted backfill resumes after the last finished batch.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType
from pyspark.errors import AnalysisException

from leasehold.plans.warehouse import (
    DAILY_OPTIONAL_TABLES, DAILY_TABLES, FULL_REFRESH_TABLES, SPECS, build_tables, required_columns,
)
from leasehold.sinks.writers import Target, replace_slice, write_append, write_overwrite, write_truncate
from leasehold.session import scratch_path
from leasehold.sources.catalog import DATED_FOLDER_FILES, FIXED_PREFIX_FILES, SOURCES
from leasehold.sources.readers import conform, dated_folder, scan_exports
from leasehold.sources.tables import Tables

COUNTS = StructType([StructField("table_name", StringType()), StructField("row_count", LongType())])
SLICE_COUNTS = StructType([StructField("table_name", StringType()), StructField("load_date", DateType()),
                           StructField("row_count", LongType())])

# Every column a v1 or v2 table reads, per source.
ALL_REQUIRED = required_columns(tuple(SPECS))


def checked_sources(tables: Tables, names: Iterable[str], dated: bool = True, typed: bool = True) -> Tables:
    """The sources the named tables read, conformed to the catalog: columns
    matched ignoring case and typed; a missing required column raises
    :class:`~leasehold.sources.MissingColumnError` naming table and column.
    Loads of single days are ``dated`` and need ``extract_date`` as well. Loads
    that are not ``typed`` keep the columns of text files as text."""
    need = required_columns(names)
    conformed = {src: conform(tables[src], src, cols | ({"extract_date"} if dated else set()), typed) for src, cols in sorted(need.items())}
    return Tables.of(conformed)


def _default_target(spark: SparkSession, target: Target | None, name: str) -> Target:
    return target if target is not None else Target(root=scratch_path(spark, name))


def _for_day(tables: Tables, names: Iterable[str], lo: dt.date, hi: dt.date | None = None) -> Tables:
    hi = hi or lo
    need = required_columns(names)
    return Tables.of({src: tables[src].where(F.col("extract_date").between(F.lit(lo), F.lit(hi)))
                      for src in need})


def _today(run_date: dt.date | str | None) -> dt.date:
    if run_date is None:
        return dt.date.today()
    return run_date if isinstance(run_date, dt.date) else dt.date.fromisoformat(run_date)


# --- full refresh -------------------------------------------------------------------

def _manifest(target: Target) -> str:
    return f"{target.root.rstrip('/')}/_full_refresh_runs"


def finished_targets(spark: SparkSession, target: Target, run_id: str) -> set[str]:
    """Targets that full-refresh run ``run_id`` has already finished."""
    try:
        rows = spark.read.json(_manifest(target)).where(F.col("run_id") == run_id).collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return set()
    return {r["table_name"] for r in rows}


def full_refresh(spark: SparkSession, tables: Tables, target: Target, run_id: str | None = None,
                 typed: bool = True) -> DataFrame:
    """Build the eleven v1 tables and overwrite each target in order.

    Each finished target is recorded under ``run_id`` in an append-only
    manifest beside the targets. Restarting a stopped run with the same
    ``run_id`` skips the targets it finished and overwrites the rest, so every
    target ends holding exactly its rows once; a new ``run_id`` rewrites all.
    """
    run_id = run_id or uuid.uuid4().hex
    sources = checked_sources(tables, FULL_REFRESH_TABLES, dated=False, typed=typed)
    built = build_tables(FULL_REFRESH_TABLES, sources)
    done = finished_targets(spark, target, run_id) if not target.is_jdbc else set()
    counts = []
    for name in FULL_REFRESH_TABLES:
        t = SPECS[name].target
        if t in done:
            counts.append((t, target.read(spark, t).count()))
            continue
        counts.append((t, write_overwrite(built[name], target, t)))
        if not target.is_jdbc:
            spark.createDataFrame([(run_id, t)], "run_id string, table_name string") \
                .coalesce(1).write.mode("append").json(_manifest(target))
    return spark.createDataFrame(counts, COUNTS)


def full_refresh_warehouse(spark: SparkSession, root: str, target: Target | None = None) -> DataFrame:
    """Full refresh of the v1 warehouse from the Parquet sources under ``root``."""
    target = _default_target(spark, target, "full-refresh")
    return full_refresh(spark, Tables.parquet(spark, root), target)


def refresh_from_exports(spark: SparkSession, prefix: str, target: Target) -> DataFrame:
    """Full refresh of the v1 warehouse from CSV exports, ``<prefix><Name>.csv`` per source in any case.

    Exports carry no extract date and all of their columns are text; they stay
    text in the targets, except the tenancy dates. A missing file or column
    fails the load, by name, before any target changes.
    """
    files = {src: FIXED_PREFIX_FILES[src] for src in required_columns(FULL_REFRESH_TABLES)}
    return full_refresh(spark, Tables.of(scan_exports(spark, prefix, files)), target, typed=False)


# --- daily loads ---------------------------------------------------------------------

def _daily_names(include_documents: bool) -> tuple[str, ...]:
    return DAILY_TABLES + (DAILY_OPTIONAL_TABLES if include_documents else ())


def daily_append(spark: SparkSession, tables: Tables, target: Target, run_date=None,
                 include_documents: bool = False) -> DataFrame:
    """Build the v2 tables from one day's extract and append them in order."""
    day = _today(run_date)
    names = _daily_names(include_documents)
    built = build_tables(names, checked_sources(_for_day(tables, names, day), names))
    counts = [(SPECS[n].target, write_append(built[n], target, SPECS[n].target)) for n in names]
    return spark.createDataFrame(counts, COUNTS)


def daily_append_load(spark: SparkSession, root: str, run_date=None, target: Target | None = None) -> DataFrame:
    """Daily append of one run date's extract (default today)."""
    target = _default_target(spark, target, "daily-append")
    return daily_append(spark, Tables.parquet(spark, root), target, run_date)


def daily_append_from_exports(spark: SparkSession, root: str, target: Target, run_date=None) -> DataFrame:
    """Append one day's CSV exports, ``<root>/<yyyy-MM-dd>/<name>.csv``, to the ten v2 targets (default today).

    The folder's name alone tells the day, and no other day's folder is read.
    Columns stay text, except the tenancy dates. A missing folder, file or
    column fails the load, by name, before anything is written. Loading a day
    again appends its rows again.
    """
    files = {src: DATED_FOLDER_FILES[src] for src in required_columns(DAILY_TABLES)}
    tables = Tables.of(scan_exports(spark, f"{dated_folder(root, _today(run_date))}/", files))
    built = build_tables(DAILY_TABLES, checked_sources(tables, DAILY_TABLES, dated=False, typed=False))
    counts = [(SPECS[n].target, write_append(built[n], target, SPECS[n].target)) for n in DAILY_TABLES]
    return spark.createDataFrame(counts, COUNTS)


def _slice_counts(spark: SparkSession, target: Target, names, lo: dt.date, hi: dt.date) -> DataFrame:
    """Rows per target and load date in ``[lo, hi]``, read back from the
    targets (partition pruning keeps this to the slices in range)."""
    parts = []
    for n in names:
        t = SPECS[n].target
        try:
            df = target.read(spark, t)
        except AnalysisException as error:
            if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            continue
        parts.append(df.where(F.col("load_date").between(F.lit(lo), F.lit(hi)))
                     .groupBy("load_date").agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(t).alias("table_name"), "load_date", "row_count"))
    if not parts:
        return spark.createDataFrame([], SLICE_COUNTS)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _day_counts(spark: SparkSession, target: Target, names, day: dt.date) -> DataFrame:
    """One row per target: the rows in its slice for ``day`` (0 when none)."""
    found = {(r["table_name"]): r["row_count"] for r in _slice_counts(spark, target, names, day, day).collect()}
    rows = [(SPECS[n].target, day, int(found.get(SPECS[n].target, 0))) for n in names]
    return spark.createDataFrame(rows, SLICE_COUNTS)


def daily_rerun_safe(spark: SparkSession, tables: Tables, target: Target, run_date=None,
                     include_documents: bool = False) -> DataFrame:
    """Daily load that replaces only the run date's slice of every target."""
    day = _today(run_date)
    names = _daily_names(include_documents)
    built = build_tables(names, checked_sources(_for_day(tables, names, day), names))
    for n in names:
        replace_slice(built[n].withColumn("load_date", F.lit(day)), target, SPECS[n].target, (day, day))
    return _day_counts(spark, target, names, day)


def daily_load_rerun_safe(spark: SparkSession, root: str, run_date=None,
                          target: Target | None = None) -> DataFrame:
    """Rerun-safe daily load of one run date (default today)."""
    target = _default_target(spark, target, "daily-slices")
    return daily_rerun_safe(spark, Tables.parquet(spark, root), target, run_date)


def daily_truncate(spark: SparkSession, tables: Tables, target: Target, run_date=None) -> DataFrame:
    """Empty each of the ten targets and load the run date's rows."""
    day = _today(run_date)
    built = build_tables(DAILY_TABLES, checked_sources(_for_day(tables, DAILY_TABLES, day), DAILY_TABLES))
    counts = [(SPECS[n].target, write_truncate(built[n], target, SPECS[n].target)) for n in DAILY_TABLES]
    return spark.createDataFrame(counts, COUNTS)


def daily_truncate_load(spark: SparkSession, root: str, run_date=None, target: Target | None = None) -> DataFrame:
    """Truncate-and-load of one run date (default today)."""
    target = _default_target(spark, target, "daily-truncate")
    return daily_truncate(spark, Tables.parquet(spark, root), target, run_date)


# --- backfill ----------------------------------------------------------------------------

def extract_date_range(tables: Tables, names: Iterable[str]) -> tuple[dt.date | None, dt.date | None]:
    """Earliest and latest extract date over the sources the tables read."""
    parts = [tables[src].select("extract_date") for src in required_columns(names)]
    df = parts[0]
    for p in parts[1:]:
        df = df.unionByName(p)
    row = df.agg(F.min("extract_date"), F.max("extract_date")).first()
    return row[0], row[1]


def _batches(lo: dt.date, hi: dt.date, days: int):
    start = lo
    while start <= hi:
        end = min(hi, start + dt.timedelta(days=days - 1))
        yield start, end
        start = end + dt.timedelta(days=1)


def backfill(spark: SparkSession, tables: Tables, target: Target, start_date=None, end_date=None,
             batch_days: int = 366, parallel_targets: int = 4, run_id: str | None = None) -> DataFrame:
    """Rerun-safe daily loads for every extract date in a range, oldest
    first, in batches of ``batch_days`` days; a batch's targets are written
    concurrently and its completion is recorded before the next batch.

    Restarting a stopped backfill with its ``run_id`` skips the batches it
    finished. A new run loads every day again and so picks up new source rows.
    """
    run_id = run_id or uuid.uuid4().hex
    names = DAILY_TABLES
    lo, hi = extract_date_range(tables, names)
    lo = _today(start_date) if start_date is not None else lo
    hi = _today(end_date) if end_date is not None else hi
    if lo is None or hi is None or lo > hi:
        return spark.createDataFrame([], SLICE_COUNTS)
    marks = f"{target.root.rstrip('/')}/_backfill_batches"
    try:
        done = {(r["start"], r["end"]) for r in spark.read.json(marks).where(F.col("run_id") == run_id).collect()}
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        done = set()
    for b_lo, b_hi in _batches(lo, hi, batch_days):
        if (b_lo.isoformat(), b_hi.isoformat()) in done:
            continue
        built = build_tables(names, checked_sources(_for_day(tables, names, b_lo, b_hi), names), by_day=True)
        # the ten targets of one batch are independent: submit them together
        with ThreadPoolExecutor(max_workers=max(1, parallel_targets)) as pool:
            for written in [pool.submit(replace_slice, built[n], target, SPECS[n].target, (b_lo, b_hi)) for n in names]:
                written.result()
        spark.createDataFrame([(run_id, b_lo.isoformat(), b_hi.isoformat())],
                              "run_id string, start string, end string") \
            .write.mode("append").json(marks)
    return _slice_counts(spark, target, names, lo, hi)


def backfill_daily_loads(spark: SparkSession, root: str, start_date=None, end_date=None,
                         target: Target | None = None, batch_days: int = 366) -> DataFrame:
    """Backfill of every extract date in a range (default: all extract dates)."""
    target = _default_target(spark, target, "backfill")
    return backfill(spark, Tables.parquet(spark, root), target, start_date, end_date, batch_days)


# --- schema check -------------------------------------------------------------------------

def read_sources_with_schema(spark: SparkSession, root: str, tables: Tables | None = None) -> DataFrame:
    """Check every source for the columns the warehouse tables need and report
    rows, extract dates and columns per source."""
    tables = tables or Tables.parquet(spark, root)
    parts = []
    for src in SOURCES:
        df = conform(tables[src], src, ALL_REQUIRED.get(src, set()) | {"extract_date"})
        ncols = len(tables[src].columns)
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count"),
                            F.count_distinct("extract_date").alias("extract_dates"))
                     .select(F.lit(src).alias("table_name"), "row_count", "extract_dates",
                             F.lit(ncols).cast("long").alias("column_count")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
