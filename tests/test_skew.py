"""Results stay exact when one key holds a large share of the rows: a
tenancy with a third of all receipts, an invoice paid in hundreds of
installments, many receipts on one day, and one apartment with many
overlapping tenancies. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest
from conftest import assert_same_rows

from leasehold.plans import billing, billing_sql
from leasehold.sources.catalog import SOURCE_COLUMNS, source_schema
from leasehold.sources.tables import Tables

DAY0 = dt.date(2023, 1, 1)


def _rows():
    tenants, invoices, items, receipts, apartments = [], [], [], [], []
    for a in range(1, 6):
        apartments.append((a, 1, 0, f"{a:02d}", 1, "10,000.00", "20000", None, None, DAY0))
    for t in range(1, 31):
        apt = 1 if t <= 20 else 1 + t % 5  # apartment 1 has twenty overlapping tenancies
        start = (DAY0 + dt.timedelta(days=t)).isoformat()
        end = None if t % 3 else (DAY0 + dt.timedelta(days=200 + t)).isoformat()
        tenants.append((t, f"T{t}", None, "F", "0700000000", None, None, f"ID{t}", None, None, None, None,
                        None, apt, start, end, "Active", f"TN{t}", DAY0))
    inv_id = 0
    for t in range(1, 31):
        for m in range(12 if t > 1 else 60):
            inv_id += 1
            day = DAY0 + dt.timedelta(days=30 * (m % 12) + (m // 12))
            invoices.append((inv_id, f"INV{inv_id}", day.isoformat(), t, None, "clerk", "Unpaid",
                             (day + dt.timedelta(days=5)).isoformat(), "A", "B", "ID", "0", 1, DAY0))
            items.append((inv_id * 10, inv_id, "Rent", f"{1000 + 7 * (inv_id % 13)}.00", None, DAY0))
            items.append((inv_id * 10 + 1, inv_id, "Water", "150", None, DAY0))
    rec_id = 0
    for i in range(3000):
        rec_id += 1
        tenancy = 1 if i < 1000 else 2 + i % 29
        invoice = 7 if i < 400 else (None if i % 11 == 0 else 1 + i % inv_id)
        day = DAY0 + dt.timedelta(days=(0 if i % 4 == 0 else i % 365))  # a quarter on one day
        receipts.append((rec_id, f"R{rec_id}", f"{day.isoformat()} {i % 24:02d}:{i % 60:02d}:00", tenancy,
                         f"REF{rec_id}", "Cash", f"{10 + i % 97}", "clerk", None, "Posted", "ID", None,
                         invoice, DAY0))
    return {"tenants": tenants, "invoices": invoices, "invoice_items": items, "receipts": receipts,
            "apartments": apartments}


@pytest.fixture(scope="module")
def skewed(spark):
    frames = {name: spark.createDataFrame(rows, source_schema(name)) for name, rows in _rows().items()}
    con = duckdb.connect()
    for name, df in frames.items():
        pdf = df.toPandas()
        con.register(f"{name}_df", pdf)
        cols = ", ".join([c for c, _ in SOURCE_COLUMNS[name]] + ["extract_date"])
        con.execute(f"CREATE VIEW {name} AS SELECT {cols} FROM {name}_df")
    return Tables.of(frames), con


@pytest.mark.parametrize("job, sql", [
    (billing.tenancy_balances, billing_sql.TENANT_ACCOUNT_BALANCE_SQL),
    (billing.invoice_settlement_dates_df, billing_sql.INVOICE_SETTLEMENT_DATES_SQL),
])
def test_skewed_keys_give_exact_results(skewed, job, sql):
    tables, con = skewed
    assert_same_rows(job(tables), con, sql)
