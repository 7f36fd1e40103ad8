"""Readers for the raw extracts.

Three layouts are supported:

* a folder of Parquet tables, one ``<name>.parquet`` per source (the
  analytics layout every report reads);
* CSV files with a header under a fixed prefix, ``<prefix><Name>.csv``
  (the full-refresh layout);
* CSV files in a folder per extract day, ``<root>/<yyyy-MM-dd>/<name>.csv``
  (the daily layout).

CSV is read by header, never by position, so reordered or extra columns are
harmless; every CSV column arrives as text and :func:`conform` gives it the
catalog type. Paths are plain Hadoop URIs, so local folders, HDFS and object
stores work alike.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leasehold.sources.catalog import DATED_FOLDER_FILES, FIXED_PREFIX_FILES, SOURCE_COLUMNS


class MissingColumnError(ValueError):
    """A source lacks a column that a warehouse table needs."""

    def __init__(self, table: str, column: str):
        super().__init__(f"source table '{table}' has no column '{column}'")
        self.table = table
        self.column = column


class MissingFileError(FileNotFoundError):
    """An export lacks a file, or the whole folder is missing."""


# Exports quote values that hold commas, quotes or line breaks, and double the quotes inside.
EXPORT_OPTIONS = {"escape": '"', "multiLine": "true",
                  "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def scan_csv(spark: SparkSession, path: str, options: Mapping[str, str] | None = None) -> DataFrame:
    """One CSV file (or folder of files) with a header; every column is text."""
    reader = spark.read.option("header", "true")
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.csv(path)


def read_parquet_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One source from the Parquet layout, ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def scan_fixed_prefix(spark: SparkSession, prefix: str, tables: Iterable[str],
                      overrides: Mapping[str, str] | None = None,
                      options: Mapping[str, str] | None = None) -> dict[str, DataFrame]:
    """Sources of the full-refresh layout, ``<prefix><Name>.csv`` per table.

    ``overrides`` maps a table to a full path, for extracts named otherwise.
    """
    overrides = overrides or {}
    return {t: scan_csv(spark, overrides.get(t, f"{prefix}{FIXED_PREFIX_FILES[t]}.csv"), options)
            for t in tables}


def dated_folder(root: str, run_date: dt.date | str) -> str:
    day = run_date if isinstance(run_date, str) else run_date.strftime("%Y-%m-%d")
    return f"{root.rstrip('/')}/{day}"


def scan_dated_folder(spark: SparkSession, root: str, tables: Iterable[str],
                      run_date: dt.date | str | None = None,
                      overrides: Mapping[str, str] | None = None,
                      options: Mapping[str, str] | None = None) -> dict[str, DataFrame]:
    """Sources of the daily layout for one day (today when not given).

    Only ``<root>/<run_date>/`` is listed, so other days' folders cost nothing.
    Files without an ``extract_date`` column get the folder's date.
    """
    day = run_date or dt.date.today()
    folder = dated_folder(root, day)
    overrides = overrides or {}
    found = {t: scan_csv(spark, overrides.get(t, f"{folder}/{DATED_FOLDER_FILES[t]}.csv"), options)
             for t in tables}
    return {t: df if "extract_date" in map(str.lower, df.columns)
            else df.withColumn("extract_date", F.lit(str(day)).cast("date")) for t, df in found.items()}


def find_exports(spark: SparkSession, prefix: str, names: Iterable[str]) -> dict[str, str]:
    """The path of ``<prefix><name>.csv`` for every name, whatever the case of the file names.

    Files are listed, not read. Raises :class:`MissingFileError` naming the
    first file that is not there, and an error where names differ only in case.
    """
    folder, _, start = prefix.rpartition("/")
    try:
        listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(
            f"{prefix}*").select("path").distinct().collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise MissingFileError(f"no export files at {prefix}*") from error
    wanted = {f"{start}{n}.csv".lower(): n for n in names}
    found: dict[str, set[str]] = {n: set() for n in names}
    for row in listed:
        # an export may be one file or, if Spark wrote it, a folder of parts
        for part in row["path"].split("/"):
            if part.lower() in wanted:
                found[wanted[part.lower()]].add(part)
    for name, files in found.items():
        if not files:
            raise MissingFileError(f"no export file {prefix}{name}.csv")
        if len(files) > 1:
            raise ValueError(f"export files differ only in case: {', '.join(sorted(files))}")
    return {n: f"{folder}/{files.pop()}" if folder else files.pop() for n, files in found.items()}


# A quoted value from its line's start or a comma to a comma or the line's end.
QUOTED_VALUE = '(^|,)"[^"]*+(?:""[^"]*+)*+"(?=,|$)'


def breaks_in_values(spark: SparkSession, path: str) -> bool:
    """Whether a CSV export may hold line breaks inside values: some line has a quote outside its complete values."""
    rest = F.regexp_replace("value", QUOTED_VALUE, "$1")
    return spark.read.text(path).agg(F.max(rest.contains('"'))).first()[0] or False


def scan_exports(spark: SparkSession, prefix: str, files: Mapping[str, str],
                 options: Mapping[str, str] | None = None) -> dict[str, DataFrame]:
    """CSV exports by table; ``files`` maps each table to its file name after ``prefix``, without ``.csv``.

    Every value is text as it was exported, with its outer spaces and line
    breaks; empty text is null. A file is read by many tasks, unless its values
    hold line breaks or ``options`` are given: then one task reads each file.
    """
    paths = find_exports(spark, prefix, files.values())
    out = {}
    for table, name in files.items():
        how = {**EXPORT_OPTIONS, **(options or {})}
        if not options and not breaks_in_values(spark, paths[name]):
            how["multiLine"] = "false"
        df = scan_csv(spark, paths[name], how)
        out[table] = df.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in df.columns])
    return out


def resolve_columns(df: DataFrame, table: str, required: Iterable[str]) -> dict[str, str]:
    """Map each required column to the frame's spelling, ignoring case.

    Raises :class:`MissingColumnError` naming the first column not present.
    """
    present = {c.lower(): c for c in df.columns}
    out = {}
    for col in required:
        if col.lower() not in present:
            raise MissingColumnError(table, col)
        out[col] = present[col.lower()]
    return out


def conform(df: DataFrame, table: str, required: Iterable[str] | None = None, typed: bool = True) -> DataFrame:
    """Select a source's catalog columns by name (ignoring case) and type them.

    Columns in ``required`` must exist; other catalog columns absent from the
    frame come out as nulls, and extra columns are dropped. Text read from CSV
    is cast with ``try_cast``, so a malformed id becomes null instead of
    failing the load. Without ``typed`` every column keeps its type.
    """
    required = set(required if required is not None else [])
    present = {c.lower(): c for c in df.columns}
    cols: list[Column] = []
    for name, dtype in SOURCE_COLUMNS[table] + [("extract_date", None)]:
        src = present.get(name.lower())
        if src is None:
            if name in required:
                raise MissingColumnError(table, name)
            if name == "extract_date":
                continue
            cols.append(F.lit(None).cast(dtype if typed else "string").alias(name))
            continue
        c, wanted = F.col(f"`{src}`"), "date" if dtype is None else dtype.simpleString()
        if typed and dict(df.dtypes)[src] != wanted:
            c = c.try_cast(wanted)
        cols.append(c.alias(name))
    return df.select(*cols)
