"""Every warehouse table against its hand-written reference SQL, plus the
behaviours that are easy to lose: lookup repeats, unmatched keys and the
exact output schema."""

from __future__ import annotations

import pytest
from conftest import ROOTS, assert_same_rows, data_root, duck

from leasehold.plans.warehouse import SPECS, build_table
from leasehold.plans.warehouse_sql import WAREHOUSE_SQL
from leasehold.sources.tables import Tables


@pytest.mark.parametrize("root", ROOTS)
@pytest.mark.parametrize("name", sorted(SPECS))
def test_table_matches_reference_sql(spark, name, root):
    path = data_root(root)
    df = build_table(name, Tables.parquet(spark, path))
    assert_same_rows(df, duck(path), WAREHOUSE_SQL[name])


def test_v2_apartments_blank_unmatched_keys_v1_keeps_them(spark):
    apartments = spark.createDataFrame(
        [(1, 10, 0, "07", 3, "8000", "0", None, None),
         (2, 99, 1, "C03", 9, "8,000.00", "0.00", None, None),
         (3, None, 2, "Shop 12", None, "x", None, None, None)],
        "Id long, BuildingId long, Floor int, ApartmentNumber string, ApartmentTypeId long, "
        "MonthlyRent string, Deposit string, ElectricityMeterNo string, WaterMeterNo string")
    buildings = spark.createDataFrame([(10, "TOWER")], "Id long, BuildingName string")
    types = spark.createDataFrame([(3, "2BR"), (3, "2BR")], "Id long, Description string")
    tables = Tables.of({"apartments": apartments, "buildings": buildings, "apartment_types": types})
    v2 = sorted(build_table("v2_dim_apartments", tables).select("id", "building_id", "apartment_type_id").collect())
    assert [tuple(r) for r in v2] == [(1, 10, 3), (1, 10, 3), (2, None, None), (3, None, None)]
    v1 = sorted(build_table("v1_dim_apartments", tables).select("apartment_id", "building_id", "apartmenttype_id").collect())
    assert [tuple(r) for r in v1] == [(1, 10, 3), (1, 10, 3), (2, 99, 9), (3, None, None)]


def test_v1_fact_invoices_pairs_every_row_version(spark):
    invoices = spark.createDataFrame(
        [(1, 5, 7, "2024-01-01", "Unpaid", "2024-01-31", "100"),
         (1, 5, 7, "2024-01-01", "Paid", "2024-01-31", "0"),
         (2, 6, 8, "2024-01-01", "Unpaid", "2024-01-31", "50")],
        "Id long, TenancyId long, ApartmentId long, InvoiceDate string, Status string, "
        "DueDate string, ArrearAmount string")
    receipts = spark.createDataFrame(
        [(1, "10"), (1, "20"), (1, "30"), (None, "99")], "InvoiceId long, ReceiptAmount string")
    out = build_table("v1_fact_invoices", Tables.of({"invoices": invoices, "receipts": receipts}))
    assert out.where("invoice_id = 1").count() == 6
    assert [tuple(r) for r in out.where("invoice_id = 2").select("PaidAmount").collect()] == [(None,)]
    assert out.columns == ["invoice_id", "Tenencyid", "Apartmentid", "Invoicedate", "Status",
                           "dueDate", "Arrearamount", "PaidAmount"]


def test_schemas_have_exact_names_and_types(spark):
    tables = Tables.parquet(spark, data_root(ROOTS[0]))
    df = build_table("v2_dim_tenants", tables)
    assert [(f.name, f.dataType.simpleString()) for f in df.schema.fields][-5:] == [
        ("apartment_id", "bigint"), ("tenancy_from", "date"), ("tenancy_to", "date"),
        ("status", "string"), ("tenancy_no", "string")]
    df = build_table("v1_dim_apartments", tables)
    assert dict(df.dtypes)["Floor"] == "int"
