"""How clean the extracts are.

Profiles of date and money text, repeated keys and rows, orphan foreign keys,
repeated lookup ids, extract lateness and tenant contact details. Each
profile over several columns or tables is one aggregation per source that
computes all of that source's columns in a single scan, then a union of the
small per-column results -- not one job per column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leasehold.functions.contact import email_is_valid, normal_email, phone_digits, phone_is_valid
from leasehold.functions.rules import is_blank, parse_date, parse_money
from leasehold.sources.catalog import KEY_COLUMN, SOURCES
from leasehold.plans.jobs import on_parquet
from leasehold.sources.tables import Tables

# Date-text columns of the sources, in report order.
DATE_COLUMNS = (
    ("tenants", "TenancyFrom"), ("tenants", "TenancyTo"), ("tenancy_exits", "ExitDate"),
    ("tenancy_exits", "EffectiveDate"), ("tenancy_exits", "DatePaid"), ("invoices", "InvoiceDate"),
    ("invoices", "DueDate"), ("receipts", "TransactionDate"), ("mobile_statements", "TransactionDate"),
)

# Money-text columns of the sources, in report order.
MONEY_COLUMNS = (
    ("apartments", "MonthlyRent"), ("apartments", "Deposit"), ("tenancy_exits", "DepositPayable"),
    ("tenancy_exits", "Charges"), ("tenancy_exits", "NetRefundable"), ("invoices", "ArrearAmount"),
    ("invoice_items", "Amount"), ("receipts", "ReceiptAmount"), ("utility_bills", "Water"),
    ("utility_bills", "Electricity"), ("utility_bills", "Garbage"), ("utility_bills", "Others"),
    ("mobile_statements", "Amount"),
)

# Foreign keys and the table whose Id they name.
FOREIGN_KEYS = (
    ("apartments", "BuildingId", "buildings"), ("apartments", "ApartmentTypeId", "apartment_types"),
    ("tenants", "IdentificationTypeId", "identification_types"), ("tenants", "ApartmentId", "apartments"),
    ("invoices", "ApartmentId", "apartments"), ("tenancy_exits", "TenancyId", "tenants"),
    ("invoices", "TenancyId", "tenants"), ("receipts", "TenancyId", "tenants"),
    ("utility_bills", "TenantId", "tenants"), ("mobile_statements", "TenantId", "tenants"),
    ("tenancy_documents", "TenantId", "tenants"), ("invoice_items", "InvoiceId", "invoices"),
    ("receipts", "InvoiceId", "invoices"),
)

# Lookups, and the child column that references each.
LOOKUP_CHILDREN = (
    ("buildings", "apartments", "BuildingId"), ("apartment_types", "apartments", "ApartmentTypeId"),
    ("identification_types", "tenants", "IdentificationTypeId"),
)


def _by_table(pairs):
    out: dict[str, list[str]] = {}
    for table, col in pairs:
        out.setdefault(table, []).append(col)
    return out


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def parse_date_columns_df(t: Tables) -> DataFrame:
    """Per date-text column: rows, blanks, parsed, failed and the parsed range."""
    parts = []
    for table, cols in _by_table(DATE_COLUMNS).items():
        aggs = [F.count(F.lit(1)).alias("row_count")]
        for c in cols:
            d = parse_date(c)
            aggs += [_count_if(is_blank(c)).alias(f"{c}__blank"), _count_if(d.isNotNull()).alias(f"{c}__parsed"),
                     F.min(d).alias(f"{c}__min"), F.max(d).alias(f"{c}__max")]
        row = t[table].agg(*aggs)
        for c in cols:
            parts.append(row.select(
                F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), "row_count",
                F.col(f"{c}__blank").alias("blank_count"), F.col(f"{c}__parsed").alias("parsed_count"),
                (F.col("row_count") - F.col(f"{c}__blank") - F.col(f"{c}__parsed")).alias("failed_count"),
                F.col(f"{c}__min").alias("min_date"), F.col(f"{c}__max").alias("max_date")))
    return _union(parts)


def typed_money_columns_df(t: Tables) -> DataFrame:
    """Per money-text column: rows, blanks, parsed, failed, exact total, negatives."""
    parts = []
    for table, cols in _by_table(MONEY_COLUMNS).items():
        aggs = [F.count(F.lit(1)).alias("row_count")]
        for c in cols:
            m = parse_money(c)
            aggs += [_count_if(is_blank(c)).alias(f"{c}__blank"), _count_if(m.isNotNull()).alias(f"{c}__parsed"),
                     F.coalesce(F.sum(m.cast("decimal(38,2)")), F.lit(0)).cast("decimal(38,2)").alias(f"{c}__total"),
                     _count_if(m < 0).alias(f"{c}__neg")]
        row = t[table].agg(*aggs)
        for c in cols:
            parts.append(row.select(
                F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), "row_count",
                F.col(f"{c}__blank").alias("blank_count"), F.col(f"{c}__parsed").alias("parsed_count"),
                (F.col("row_count") - F.col(f"{c}__blank") - F.col(f"{c}__parsed")).alias("failed_count"),
                F.col(f"{c}__total").alias("total"), F.col(f"{c}__neg").alias("negative_count")))
    return _union(parts)


def key_audit_df(t: Tables) -> DataFrame:
    """Per source: rows, distinct and repeated keys, exact repeats, versioned keys.

    Rows are reduced in two steps, both combined map-side: identical rows are
    counted together first, then those distinct rows are counted per key. No
    step holds all rows of one key. A row is shuffled as its key and a 128-bit
    digest of all its columns, so long texts never leave the scan.
    """
    parts = []
    for table in SOURCES:
        df = t[table]
        key = KEY_COLUMN[table]
        digest = F.unhex(F.md5(F.to_json(F.struct(*df.columns)).cast("binary"))).alias("digest")
        distinct_rows = df.select(key, digest).groupBy(key, "digest").agg(F.count(F.lit(1)).alias("copies"))
        per_key = distinct_rows.groupBy(key).agg(
            F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("variants"))
        summary = per_key.agg(
            F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("row_count"),
            F.count(F.lit(1)).alias("distinct_keys"),
            _count_if(F.col("rows") > 1).alias("repeated_keys"),
            F.coalesce(F.sum("variants"), F.lit(0)).cast("long").alias("distinct_rows"),
            _count_if(F.col("variants") > 1).alias("versioned_keys"))
        parts.append(summary.select(
            F.lit(table).alias("table_name"), "row_count", "distinct_keys", "repeated_keys", "distinct_rows",
            (F.col("row_count") - F.col("distinct_rows")).alias("exact_repeats"), "versioned_keys"))
    return _union(parts)


def orphan_foreign_keys_df(t: Tables) -> DataFrame:
    """Per foreign-key column: rows, nulls, orphans and distinct orphan values.

    Child values are first reduced to one row per distinct value with its row
    count, so the anti join against the parent's ids sees distinct values only.
    """
    parts = []
    for child, col, parent in FOREIGN_KEYS:
        values = t[child].groupBy(F.col(col).alias("v")).agg(F.count(F.lit(1)).alias("n"))
        parent_ids = t[parent].select(F.col("Id").alias("pid")).distinct()
        marked = values.join(parent_ids, values.v == parent_ids.pid, "left")
        orphan = F.col("v").isNotNull() & F.col("pid").isNull()
        summary = marked.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("row_count"),
            F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_count"),
            F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).cast("long").alias("orphan_count"),
            _count_if(orphan).alias("orphan_values"))
        parts.append(summary.select(F.lit(child).alias("child_table"), F.lit(col).alias("child_column"),
                                    F.lit(parent).alias("parent_table"), "row_count", "null_count",
                                    "orphan_count", "orphan_values"))
    return _union(parts)


def repeated_lookup_keys_df(t: Tables) -> DataFrame:
    """Lookup ids listed more than once and the rows they add to dimension joins."""
    parts = []
    for lookup, child, col in LOOKUP_CHILDREN:
        copies = t[lookup].groupBy(F.col("Id").alias("id")).agg(F.count(F.lit(1)).alias("copies"))
        copies = copies.where(F.col("copies") > 1)
        refs = t[child].groupBy(F.col(col).alias("ref")).agg(F.count(F.lit(1)).alias("child_rows"))
        out = copies.join(refs, copies.id == refs.ref, "left")
        child_rows = F.coalesce(F.col("child_rows"), F.lit(0)).cast("long")
        parts.append(out.select(F.lit(lookup).alias("lookup_table"), "id", "copies",
                                child_rows.alias("child_rows"),
                                (child_rows * (F.col("copies") - 1)).alias("extra_rows")))
    return _union(parts)


def late_extract_rows_df(t: Tables) -> DataFrame:
    """Lag between business date and extract date, bucketed, per fact table."""
    parts = []
    for table, col in (("invoices", "InvoiceDate"), ("receipts", "TransactionDate"),
                       ("mobile_statements", "TransactionDate")):
        lag = F.datediff("extract_date", parse_date(col))
        bucket = (F.when(lag.isNull(), "unparsed").when(lag < 0, "negative").when(lag <= 1, "0-1")
                  .when(lag <= 3, "2-3").when(lag <= 7, "4-7").when(lag <= 30, "8-30").otherwise("31+"))
        parts.append(t[table].select(bucket.alias("lag_bucket"), lag.alias("lag"))
                     .groupBy("lag_bucket").agg(F.count(F.lit(1)).alias("row_count"),
                                                F.max("lag").cast("int").alias("max_lag_days"))
                     .select(F.lit(table).alias("table_name"), "lag_bucket", "row_count", "max_lag_days"))
    return _union(parts)


def tenant_contact_validation_df(t: Tables) -> DataFrame:
    """Normalised tenant e-mail and phone with validity flags."""
    email = normal_email("EmailAddress")
    digits = phone_digits("PhoneNumber")
    return t.tenants.select(
        F.col("Id").alias("id"), email.alias("email"), email_is_valid(email).alias("email_valid"),
        digits.alias("phone_digits"), phone_is_valid("PhoneNumber", digits).alias("phone_valid"))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out



parse_date_columns = on_parquet(parse_date_columns_df)
typed_money_columns = on_parquet(typed_money_columns_df)
key_audit = on_parquet(key_audit_df)
orphan_foreign_keys = on_parquet(orphan_foreign_keys_df)
repeated_lookup_keys = on_parquet(repeated_lookup_keys_df)
late_extract_rows = on_parquet(late_extract_rows_df)
tenant_contact_validation = on_parquet(tenant_contact_validation_df)
