"""Reports without an exact SQL statement: identity clusters against a
brute-force union-find, and the estimates against exact values within their
stated error."""

from __future__ import annotations

import re

import duckdb
import pytest
from conftest import ROOTS, data_root

from leasehold.functions.sql import sql_current, sql_money
from leasehold.plans import estimates, identity
from leasehold.plans.identity import tenant_identity_clusters_df
from leasehold.sources.tables import Tables


def _valid_email(e):
    if e is None:
        return None
    e = e.strip().lower()
    if not e or e.count("@") != 1 or re.search(r"\s", e):
        return None
    local, domain = e.split("@")
    return e if local and "." in domain[1:-1] else None


def _clusters_by_union_find(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in rows:
        parent[r[0]] = r[0]
    first_by_key = {}
    for tid, idn, phone, email in rows:
        keys = []
        if idn is not None and idn.strip():
            keys.append(("i", idn.strip().upper()))
        digits = re.sub(r"[^0-9]", "", phone or "")
        if len(digits) >= 9:
            keys.append(("p", digits))
        if _valid_email(email):
            keys.append(("e", _valid_email(email)))
        for k in keys:
            if k in first_by_key:
                a, b = find(tid), find(first_by_key[k])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                first_by_key[k] = tid
    comp = {t: find(t) for t in parent}
    members = {}
    for t, c in comp.items():
        members.setdefault(c, []).append(t)
    return {t: (min(members[c]), len(members[c])) for t, c in comp.items()}


@pytest.mark.parametrize("root", ROOTS)
def test_identity_clusters_match_union_find(spark, root):
    rows = duckdb.sql(f"SELECT Id, IdentificationNumber, PhoneNumber, EmailAddress "
                      f"FROM '{data_root(root)}/tenants.parquet'").fetchall()
    want = _clusters_by_union_find(rows)
    got = {r[0]: (r[1], r[2]) for r in identity.tenant_identity_clusters(spark, data_root(root)).collect()}
    assert got == want


def test_identity_clusters_follow_chains(spark):
    # made-up tenants: 1-2 share phone digits, 2-3 an e-mail, 3-4 an id number;
    # 5 has only short or invalid values, 6 has nothing
    rows = [(1, "A1", "0711 000 001", None), (2, None, "0711-000-001", "x@y.com"),
            (3, "B7 ", None, "X@Y.COM "), (4, "b7", "12", "bad@"), (5, " ", "12345678", "a@b"),
            (6, None, None, None)]
    df = spark.createDataFrame(rows, "Id long, IdentificationNumber string, PhoneNumber string, "
                                     "EmailAddress string")
    got = {r[0]: (r[1], r[2]) for r in tenant_identity_clusters_df(Tables.of({"tenants": df})).collect()}
    assert got == {1: (1, 4), 2: (1, 4), 3: (1, 4), 4: (1, 4), 5: (5, 1), 6: (6, 1)}
    assert got == _clusters_by_union_find(rows)


@pytest.mark.parametrize("root", ROOTS)
def test_distinct_payers_within_five_percent(spark, root):
    path = data_root(root)
    exact = dict(duckdb.sql(f"""
        SELECT CAST(substr(TransactionDate, 1, 7) || '-01' AS DATE), count(DISTINCT TenantId)
        FROM (SELECT DISTINCT * FROM '{path}/mobile_statements.parquet')
        WHERE lower(trim(TransactionType)) = 'paybill' AND regexp_matches(TransactionDate, '^\\d{{4}}-\\d{{2}}-\\d{{2}}')
        GROUP BY 1""").fetchall())
    got = {r["month"]: r["payers"] for r in estimates.approx_distinct_payers_by_month(spark, path).collect()}
    assert set(got) == set(exact)
    for m, n in exact.items():
        assert abs(got[m] - n) <= 0.05 * n


@pytest.mark.parametrize("root", ROOTS)
def test_quantiles_within_one_percent_rank(spark, root):
    path = data_root(root)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW receipts AS SELECT * FROM '{path}/receipts.parquet'")
    amounts = {}
    for mode, amt in con.execute(
            f"SELECT coalesce(nullif(lower(trim(PaymentMode)), ''), 'unknown'), "
            f"CAST({sql_money('ReceiptAmount')} AS DOUBLE) FROM {sql_current('receipts')} "
            f"WHERE lower(trim(Status)) = 'posted' AND {sql_money('ReceiptAmount')} IS NOT NULL").fetchall():
        amounts.setdefault(mode, []).append(amt)
    out = {r["payment_mode"]: r for r in estimates.approx_receipt_amount_quantiles(spark, path).collect()}
    assert set(out) == set(amounts)
    for mode, vals in amounts.items():
        vals.sort()
        n = len(vals)
        assert out[mode]["receipt_count"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = vals[max(0, int((q - 0.01) * n) - 1)]
            hi = vals[min(n - 1, int((q + 0.01) * n))]
            assert lo <= out[mode][col] <= hi
