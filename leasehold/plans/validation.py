"""Row validation: keep clean rows, quarantine each broken rule.

Rules checked on every source row:

* ``bad_date`` -- a date-text column holds non-blank text that the shared
  date rule cannot read (not ``yyyy-M-d``, ``yyyy-M`` or ``yyyy`` with an
  optional time, or an impossible day);
* ``bad_money`` -- a money-text column holds non-blank text that is not money;
* ``orphan_key`` -- a foreign key is set but names no row of its parent.

Value rules are column expressions evaluated in one pass per source. For
foreign keys only the child's *distinct* values meet the parent's ids (an
anti join). The resulting orphan values, normally few, then flag the child rows. Each row's
violations are collected into one array, so the same scan yields both the
clean rows (empty array) and the quarantine rows (the array exploded).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leasehold.functions.rules import is_blank, is_money, parse_date
from leasehold.plans.quality import FOREIGN_KEYS
from leasehold.session import scratch_path, shared_dir, stored
from leasehold.sinks.writers import Target
from leasehold.sources.catalog import KEY_COLUMN, SOURCE_COLUMNS, SOURCES
from leasehold.sources.tables import Tables

# Date-text and money-text column names checked wherever a source has them.
DATE_FIELDS = ("TenancyFrom", "TenancyTo", "ExitDate", "EffectiveDate", "DatePaid", "InvoiceDate", "DueDate",
               "TransactionDate")
MONEY_FIELDS = ("MonthlyRent", "Deposit", "DepositPayable", "Charges", "NetRefundable", "ArrearAmount", "Amount",
                "ReceiptAmount", "Water", "Electricity", "Garbage", "Others")

QUARANTINE_COLUMNS = ("table_name", "row_key", "extract_date", "rule", "column_name", "value")


def _violation(rule: str, column: str, value: Column) -> Column:
    return F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column_name"),
                    value.cast("string").alias("value"))


def checked_rows(t: Tables, table: str) -> DataFrame:
    """``table`` with a ``violations`` array of (rule, column_name, value)."""
    df = t[table]
    cols = {c for c, _ in SOURCE_COLUMNS[table]}
    checks = []
    for c in DATE_FIELDS:
        if c in cols:
            checks.append(F.when(~is_blank(c) & parse_date(c).isNull(), _violation("bad_date", c, F.col(c))))
    for c in MONEY_FIELDS:
        if c in cols:
            checks.append(F.when(~is_blank(c) & ~is_money(c), _violation("bad_money", c, F.col(c))))
    for i, (child, col, parent) in enumerate(FOREIGN_KEYS):
        if child != table:
            continue
        values = df.select(F.col(col).alias("v")).where(F.col("v").isNotNull()).distinct()
        parents = t[parent].select(F.col("Id").alias("v")).distinct()
        # stored first, so that Spark picks the join from their real size
        orphans = stored(values.join(parents, "v", "left_anti").withColumn(f"__orphan{i}", F.lit(True)), "orphans")
        df = df.join(orphans, df[col] == orphans["v"], "left").drop("v")
        checks.append(F.when(F.col(f"__orphan{i}"), _violation("orphan_key", col, F.col(col))))
    empty = F.array().cast("array<struct<rule:string,column_name:string,value:string>>")
    violations = F.filter(F.array(*checks), lambda v: v.isNotNull()) if checks else empty
    out = df.withColumn("violations", violations)
    return out.drop(*[c for c in out.columns if c.startswith("__orphan")])


def quarantine_rows(checked: DataFrame, table: str) -> DataFrame:
    """One row per broken rule and column of each bad row, distinct."""
    key = KEY_COLUMN[table]
    return (checked.where(F.size("violations") > 0)
            .select(F.lit(table).alias("table_name"), F.col(key).cast("string").alias("row_key"), "extract_date",
                    F.explode("violations").alias("x"))
            .select("table_name", "row_key", "extract_date", "x.rule", "x.column_name", "x.value")
            .distinct())


def quarantine_df(t: Tables) -> DataFrame:
    """The quarantine table over all twelve sources."""
    parts = [quarantine_rows(checked_rows(t, table), table) for table in SOURCES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validate_and_quarantine_to(spark: SparkSession, t: Tables, target: Target, parallel_sources: int = 4) -> DataFrame:
    """Write each source's clean rows to ``clean_<source>`` and its broken
    rules to the ``quarantine`` table, one partition per source; returns the
    quarantine table as written.

    Each source is checked once: the checked rows are written to the shared
    folder, and both outputs are read from there, so no executor has to hold
    them and a lost one costs nothing. Sources are independent, so up to
    ``parallel_sources`` of them are submitted at once and Spark schedules
    their jobs side by side. Writing a source's quarantine partition replaces
    it even when it is now empty.
    """
    shared_dir(spark)
    quarantine = target.location("quarantine")

    def one(table: str) -> None:
        checked = stored(checked_rows(t, table), f"checked-{table}")
        checked.where(F.size("violations") == 0).drop("violations").write.mode("overwrite") \
            .format(target.format).save(target.location(f"clean_{table}"))
        quarantine_rows(checked, table).drop("table_name").write.mode("overwrite") \
            .format(target.format).save(f"{quarantine}/table_name={table}")

    with ThreadPoolExecutor(max_workers=max(1, parallel_sources)) as pool:
        for done in [pool.submit(one, table) for table in SOURCES]:
            done.result()
    written = spark.read.format(target.format).load(quarantine)
    return written.select(*QUARANTINE_COLUMNS)


def validate_and_quarantine(spark: SparkSession, root: str, target: Target | None = None) -> DataFrame:
    """Validate every source row; write clean rows and the quarantine table."""
    target = target if target is not None else Target(root=scratch_path(spark, "validation"))
    return validate_and_quarantine_to(spark, Tables.parquet(spark, root), target)
