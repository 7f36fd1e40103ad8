"""Month-end closing, erased personal details, person records and unusual bills on small made-up rows."""

from __future__ import annotations

import datetime as dt
import statistics
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from conftest import ROOTS, data_root

from leasehold.plans import closing, erasure, identity, utilities
from leasehold.plans.privacy import PERSONAL_COLUMNS
from leasehold.sources.catalog import source_schema
from leasehold.sources.tables import Tables

DAY = dt.date.fromisoformat


def _rows(spark, table, *rows):
    schema = source_schema(table)
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


def test_closed_months_stay_as_they_are(spark, tmp_path):
    """A receipt reversed after its month's close becomes an adjustment of the next month."""
    invoices = _rows(spark, "invoices", {"Id": 1, "InvoiceDate": "2024-01-10", "extract_date": DAY("2024-01-11")})
    items = _rows(spark, "invoice_items", {"Id": 1, "InvoiceId": 1, "Amount": "100", "extract_date": DAY("2024-01-11")},
                  {"Id": 2, "InvoiceId": 1, "Amount": "20", "extract_date": DAY("2024-02-06")})
    paid = {"Id": 1, "TransactionDate": "2024-01-20", "ReceiptAmount": "60", "Status": "Posted ", "extract_date": DAY("2024-02-05")}
    reversal = {**paid, "Status": "reversed", "extract_date": DAY("2024-02-20")}
    early = Tables.of({"invoices": invoices, "invoice_items": items, "receipts": _rows(spark, "receipts", paid)})
    late = Tables.of({"invoices": invoices, "invoice_items": items, "receipts": _rows(spark, "receipts", paid, reversal)})

    path, months = str(tmp_path / "closed"), [DAY(f"2024-0{m}-01") for m in (1, 2, 3)]
    closing.close_months(spark, early, path, months[0], months[0])
    for _ in range(2):
        closing.close_months(spark, late, path, months[0], months[2])
    got = [tuple(map(int, r[1:])) for r in closing.closed_months(spark, path).orderBy("month").collect()]
    # opening, charges, payments, adjustments, closing
    assert got == [(0, 100, 60, 0, 40), (40, 0, 0, 80, 120), (120, 0, 0, 0, 120)]


def test_months_without_any_rows_close_at_zero(spark, tmp_path):
    empty = Tables.of({t: _rows(spark, t) for t in ("invoices", "invoice_items", "receipts")})
    closing.close_months(spark, empty, str(tmp_path / "closed"), DAY("2024-01-01"), DAY("2024-02-01"))
    assert [sum(r[1:]) for r in closing.closed_months(spark, str(tmp_path / "closed")).collect()] == [0, 0]


@pytest.mark.parametrize("root", ROOTS)
def test_erased_copy_differs_only_where_it_must(spark, root, tmp_path):
    source, first, second = Tables.parquet(spark, data_root(root)), str(tmp_path / "first"), str(tmp_path / "second")
    cutoff = DAY("2021-07-01")
    erasure.write_without_former_tenants(spark, source, first, cutoff)
    copy = Tables.parquet(spark, first)
    for name in ("tenants", *erasure.TENANCY_COLUMN):
        kept = [c for c in source[name].columns if c not in PERSONAL_COLUMNS.get(name, ())]
        before, after = (Counter(map(tuple, df.select(*kept).collect())) for df in (source[name], copy[name]))
        assert copy[name].schema == source[name].schema
        assert after <= before if name == "tenancy_documents" else after == before
    again = erasure.write_without_former_tenants(spark, copy, second, cutoff).collect()
    assert [(r["cleared_rows"], r["removed_rows"]) for r in again] == [(0, 0)] * 5


def test_one_current_tenancy_keeps_a_person(spark, tmp_path):
    """Made-up people: A7 left twice, B8 left once and rents again, the others have no identity number."""
    def tenant(i, number, end):
        return {"Id": i, "FirstName": "N", "IdentificationNumber": number, "TenancyTo": end, "extract_date": DAY("2024-01-01")}
    tenants = _rows(spark, "tenants", tenant(1, "A7", "2019-01-01"), tenant(2, " a7", "2020"), tenant(3, "B8", "2019-01-01"),
                    tenant(4, "b8 ", None), tenant(5, " ", "2019-01-01"), tenant(6, "", "soon"))
    invoices = _rows(spark, "invoices", *[{"Id": i, "TenancyId": t, "IdNumber": n, "extract_date": DAY("2024-01-01")} for i, (t, n) in
                                          enumerate([(1, "x"), (None, "A7 "), (3, "B8"), (4, "a7"), (5, " "), (6, " "), (None, None)])])
    empty = {t: _rows(spark, t) for t in ("receipts", "utility_bills", "tenancy_documents")}
    report = erasure.write_without_former_tenants(
        spark, Tables.of({"tenants": tenants, "invoices": invoices, **empty}), str(tmp_path), DAY("2021-07-01"))
    assert [tuple(r) for r in report.collect()] == [
        ("tenants", 6, 3, 0), ("invoices", 7, 4, 0), ("receipts", 0, 0, 0), ("utility_bills", 0, 0, 0), ("tenancy_documents", 0, 0, 0)]
    copy = Tables.parquet(spark, str(tmp_path))
    assert {r["Id"] for r in copy.tenants.where("FirstName is null").collect()} == {1, 2, 5}
    assert {r["Id"] for r in copy.invoices.where("IdNumber is not null").collect()} == {2, 5}


@pytest.mark.parametrize("root", ROOTS)
def test_persons_take_each_detail_from_their_latest_tenancy(spark, root, tmp_path):
    t = Tables.parquet(spark, data_root(root))
    got = {r["person_id"]: r for r in identity.person_master(spark, data_root(root), str(tmp_path / "out")).collect()}
    person = {r["tenancy_id"]: r["cluster_id"] for r in identity.tenant_identity_clusters_df(t).collect()}
    assert {tuple(r) for r in spark.read.parquet(str(tmp_path / "out" / "tenancy_persons")).collect()} == set(person.items())
    groups = defaultdict(list)
    for r in t.tenants.selectExpr("*", "try_cast(trim(TenancyFrom) as date) as since").collect():
        groups[person[r["Id"]]].append(r)
    assert set(groups) == set(got)
    for p, rows in groups.items():
        rows.sort(key=lambda r: (r["since"] or dt.date.min, r["Id"]))
        assert got[p]["tenancy_ids"] == sorted({r["Id"] for r in rows})
        for name, column in identity.MASTER_COLUMNS.items():
            values = [r[column].strip(" ") for r in rows if r[column] and r[column].strip(" ")]
            assert got[p][name] == (values[-1] if values else None)


@pytest.mark.parametrize("history", [1, 5, 6])
def test_bills_far_above_the_usual_level(spark, history):
    """One made-up tenancy with several bills on some days, and one with too few bills to judge."""
    amounts = [10, 11, 9, 50, 10, 0, 12, 31, 30, 8, 100, 95, 99, 90, 400, 10, 12, 11, 13, 36]
    bills = [{"Id": i, "TenantId": 7, "Water": str(a), "Electricity": "n/a", "extract_date": DAY(f"2024-01-{1 + i // 3:02d}")}
             for i, a in enumerate(amounts)]
    bills += [{"Id": 90, "TenantId": 8, "Water": "5", "extract_date": DAY("2024-01-01")}, bills[3]]
    got = utilities.unusual_utility_bills_df(Tables.of({"utility_bills": _rows(spark, "utility_bills", *bills)}), history=history)
    used = [(i, a) for i, a in enumerate(amounts) if a > 0]
    want = {}
    for n, (i, a) in enumerate(used[history:], history):
        usual = statistics.median(x for _, x in used[n - history:n])
        if a > 3 * usual:
            want[i] = ("water", Decimal(a), usual)
    assert want and {r["bill_id"]: (r["charge"], r["amount"], r["usual"]) for r in got.collect()} == want
