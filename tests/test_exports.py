"""Loads from CSV exports: small made-up files with awkward values, and failures before the first write."""

from __future__ import annotations

import csv
from pathlib import Path

import pytest

from leasehold.__main__ import main
from leasehold.plans.loads import daily_append_from_exports, refresh_from_exports
from leasehold.plans.warehouse import DAILY_TABLES, FULL_REFRESH_TABLES, required_columns
from leasehold.sinks.writers import Target
from leasehold.sources.catalog import DATED_FOLDER_FILES, FIXED_PREFIX_FILES, SOURCE_COLUMNS
from leasehold.sources.readers import MissingColumnError, MissingFileError, scan_exports

TENANT = {"Id": "07", "FirstName": ' A "B", c\nd ', "TenancyFrom": "2024-01-05 10:00:00", "TenancyTo": "unknown",
          "IdentificationTypeId": "1", "OtherNames": ""}


def exported(folder: Path, start: str, names: dict, tables, rows: dict) -> None:
    folder.mkdir(parents=True, exist_ok=True)
    for table in tables:
        columns = [c for c, _ in SOURCE_COLUMNS[table]]
        with open(folder / f"{start}{names[table]}.csv", "w", newline="") as f:
            out = csv.DictWriter(f, columns, quoting=csv.QUOTE_ALL)
            out.writeheader()
            out.writerows({c: "" for c in columns} | r for r in rows.get(table, []))


def test_refresh_replaces_targets_and_keeps_text(spark, tmp_path):
    names = FIXED_PREFIX_FILES | {"buildings": "BUILDINGS"}
    rows = {"tenants": [TENANT, TENANT], "identification_types": [{"Id": "1", "Description": "Passport"}],
            "invoices": [{"Id": "5"}, {"Id": "6"}],
            "receipts": [{"Id": "1", "InvoiceId": "5", "ReceiptAmount": "1,000.00"}, {"Id": "2", "InvoiceId": "5"}]}
    exported(tmp_path / "in", "x_", names, required_columns(FULL_REFRESH_TABLES), rows)
    target = Target(root=str(tmp_path / "out"))
    for _ in range(2):
        counts = {r["table_name"]: r["row_count"] for r in refresh_from_exports(spark, f"{tmp_path}/in/x_", target).collect()}
        assert len(counts) == 11 and (counts["dim_tenants"], counts["fact_invoices"], counts["dim_buildings"]) == (2, 3, 0)
    tenant = target.read(spark, "dim_tenants").first().asDict()
    assert (tenant["tenant_id"], tenant["Firstname"], tenant["Othername"]) == ("07", TENANT["FirstName"], None)
    assert {str(v) for v in tenant.values()} >= {"2024-01-05"} and target.read(spark, "dim_tenants").count() == 2
    main(["full-refresh-csv", "--prefix", f"{tmp_path}/in/x_", "--target", f"{tmp_path}/cli"])
    assert spark.read.parquet(f"{tmp_path}/cli/fact_invoices").count() == 3


def test_day_folder_appends_each_time(spark, tmp_path):
    rows = {"tenants": [TENANT], "receipts": [{"Id": "1", "ReceiptAmount": " 5 "}] * 2}
    for day, content in (("2024-06-01", rows), ("2024-06-02", {"receipts": [{"Id": "9"}]})):
        exported(tmp_path / day, "", DATED_FOLDER_FILES, required_columns(DAILY_TABLES), content)
    target = Target(root=str(tmp_path / "out"))
    for _ in range(2):
        counts = {r["table_name"]: r["row_count"] for r in daily_append_from_exports(spark, str(tmp_path), target, "2024-06-01").collect()}
        assert len(counts) == 10 and (counts["dim_tenants"], counts["fact_receipts"], counts["fact_invoices"]) == (1, 2, 0)
    main(["daily-csv", "--root", str(tmp_path), "--target", target.root, "--date", "2024-06-01"])
    stored = target.read(spark, "fact_receipts")
    assert [tuple(r) for r in stored.select("id", "receipt_amount").distinct().collect()] == [("1", " 5 ")] and stored.count() == 6


def test_missing_files_and_columns_stop_the_load_before_it_writes(spark, tmp_path):
    tables, target = required_columns(DAILY_TABLES), Target(root=str(tmp_path / "out"))
    with pytest.raises(MissingFileError, match="2024-06-03"):
        daily_append_from_exports(spark, str(tmp_path), target, "2024-06-03")
    exported(tmp_path / "2024-06-03", "", DATED_FOLDER_FILES, [t for t in tables if t != "utility_bills"], {})
    with pytest.raises(MissingFileError, match="utilitybills"):
        daily_append_from_exports(spark, str(tmp_path), target, "2024-06-03")
    (tmp_path / "2024-06-03" / "utilitybills.csv").write_text("Id,Water\n1,2\n")
    with pytest.raises(MissingColumnError, match="utility_bills"):
        daily_append_from_exports(spark, str(tmp_path), target, "2024-06-03")
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("last", ['say ""hi"", twice', 'two\nlines, ""quoted""', ' ""'])
def test_one_large_file_is_read_by_many_tasks_unless_values_hold_line_breaks(spark, tmp_path, last):
    # made-up rows, with commas and quotes in every value
    lines = [f'"{i}","a, ""b"" {i}"' for i in range(5000)] + [f'"5000","{last}"']
    (tmp_path / "Items.csv").write_text("\n".join(['"Id","Note"', *lines]) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        rows = scan_exports(spark, f"{tmp_path}/", {"items": "Items"})["items"]
        assert (rows.rdd.getNumPartitions() > 3) == ("\n" not in last)
        found = {r["Id"]: r["Note"] for r in rows.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found == {str(i): f'a, "b" {i}' for i in range(5000)} | {"5000": last.replace('""', '"')}
