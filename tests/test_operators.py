"""Edge cases of the building blocks: CSV reading, projections, renames, the
date and money rules, lookups and sinks."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from leasehold.functions.documents import decode_byte_list
from leasehold.functions.rules import parse_date, parse_money
from leasehold.operators.joins import join_chained_lookups, join_lookup, left_join_many
from leasehold.operators.projection import project_columns, project_conform, rename_keys
from leasehold.operators.versions import latest_per_key
from leasehold.sinks.writers import Target, write_append, write_overwrite
from leasehold.sources.readers import MissingColumnError, conform, scan_csv


def _csv(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="leasehold-csv-")
    path = os.path.join(folder, "t.csv")
    with open(path, "w") as fh:
        fh.write(text)
    return path


def test_csv_blank_fields_are_null_and_text_is_kept(spark):
    path = _csv('Id,ApartmentNumber,MonthlyRent\n1,07, 8000 \n2,,""\n3,C03\n4,T3-104,1,extra\n')
    rows = scan_csv(spark, path).orderBy("Id").collect()
    assert [tuple(r) for r in rows] == [("1", "07", " 8000 "), ("2", None, None), ("3", "C03", None),
                                        ("4", "T3-104", "1")]


def test_csv_quotes_and_line_breaks_need_options(spark):
    path = _csv('Id,Narration\n1,"said ""paid"" in full"\n2,"two\nlines"\n')
    rows = scan_csv(spark, path, {"escape": '"', "multiLine": "true"}).orderBy("Id").collect()
    assert [r["Narration"] for r in rows] == ['said "paid" in full', "two\nlines"]


def test_conform_matches_names_ignoring_case_and_types_ids(spark):
    path = _csv("id,buildingname,BuildingNumber,PHYSICALADDRESS,PayBillNumber,extract_date,Extra\n"
                "7,TOWER,QG-5006,Road 1,400001,2024-01-01,x\n")
    df = conform(scan_csv(spark, path), "buildings")
    assert df.columns == ["Id", "BuildingName", "BuildingNumber", "PhysicalAddress", "PayBillNumber",
                          "extract_date"]
    assert dict(df.dtypes)["Id"] == "bigint" and df.first()["Id"] == 7
    with pytest.raises(MissingColumnError, match="buildings.*BuildingName"):
        conform(scan_csv(spark, path).drop("buildingname"), "buildings", {"BuildingName"})


def test_projection_and_renames(spark):
    df = spark.createDataFrame([(1, "a", "b")], "K long, Name string, Other string")
    assert project_columns(df, ["name", "k"]).columns == ["name", "k"]
    assert project_conform(df, {"Name": "name_out", "K": "key"}).columns == ["name_out", "key"]
    renamed = rename_keys(df, {"k": "tenant_Id", "missing": "x"})
    assert renamed.columns == ["tenant_Id", "Name", "Other"]


@pytest.mark.parametrize("text, want", [
    ("2021-03-04 10:11:12.123", dt.date(2021, 3, 4)), ("2021-03-04T23:59:59+03:00", dt.date(2021, 3, 4)),
    ("2021-3-4", dt.date(2021, 3, 4)), ("2021-03", dt.date(2021, 3, 1)), ("2021", dt.date(2021, 1, 1)),
    (" 2021-03-04 ", dt.date(2021, 3, 4)), ("04/03/2021", None), ("2021-02-30", None), ("", None),
    (None, None), ("unknown", None), ("2021-13-01", None), ("12021-01-01", None), ("0000-01-01", None),
    ("2021-03-04\n", None), ("2024-02-29", dt.date(2024, 2, 29))])
def test_date_rule(spark, text, want):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse_date("s")).first()[0] == want


@pytest.mark.parametrize("text, want", [
    ("8000", "8000.00"), ("8000.00", "8000.00"), ("12,500.00", "12500.00"), ("-5000", "-5000.00"),
    (" 7.5 ", "7.50"), ("1,2345", None), ("8000.", None), (".5", None), ("abc", None), (None, None),
    ("1,234,567.89", "1234567.89")])
def test_money_rule(spark, text, want):
    df = spark.createDataFrame([(text,)], "s string")
    got = df.select(parse_money("s")).first()[0]
    assert got == (decimal.Decimal(want) if want else None)


def test_byte_lists(spark):
    long_list = "[" + ", ".join(str(i % 256) for i in range(20000)) + "]"
    # made-up attachment contents
    df = spark.createDataFrame([("[104, 105]",), ("[]",), ("[256]",), ("[1,,2]",), ("[1 2]",), (None,),
                                (long_list,), ("[007]",)], "s string")
    got = [r[0] for r in df.select(decode_byte_list("s")).collect()]
    assert got[0] == b"hi" and got[1] == b"" and got[2] is None and got[3] is None and got[4] is None
    assert got[5] is None and len(got[6]) == 20000 and got[7] == b"\x07"


def test_lookups_repeat_rows_and_keep_unmatched(spark):
    left = spark.createDataFrame([(1, 10), (2, 99), (3, None)], "Id long, fk long")
    lookup = spark.createDataFrame([(10, "x"), (10, "x")], "Id long, Description string")
    one = join_lookup(left, lookup, "fk", "Id", keep=["Description"])
    assert sorted((r["Id"], r["Description"]) for r in one.collect()) == [(1, "x"), (1, "x"), (2, None),
                                                                           (3, None)]
    two = join_chained_lookups(left, [(lookup, "fk", "Id", "matched")])
    assert sorted((r["Id"], r["matched"]) for r in two.collect()) == [(1, 10), (1, 10), (2, None), (3, None)]


def test_left_join_many_keeps_childless_parents(spark):
    parents = spark.createDataFrame([(1,), (2,)], "pid long")
    children = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c")], "fk long, v string")
    out = left_join_many(parents, children, "pid", "fk", [F.col("v")])
    assert sorted((r["pid"], r["v"]) for r in out.collect()) == [(1, "a"), (1, "b"), (2, None)]


def test_latest_per_key(spark):
    df = spark.createDataFrame([(1, dt.date(2024, 1, 1), "Posted"), (1, dt.date(2024, 2, 1), "Reversed"),
                                (1, dt.date(2024, 2, 1), "Reversed"), (2, dt.date(2024, 1, 5), "Draft")],
                               "Id long, extract_date date, Status string")
    rows = latest_per_key(df, "Id").collect()
    assert sorted(tuple(r) for r in rows) == [(1, dt.date(2024, 2, 1), "Reversed"), (2, dt.date(2024, 1, 5), "Draft")]


def test_overwrite_replaces_and_append_doubles(spark):
    target = Target(root=tempfile.mkdtemp(prefix="leasehold-sink-"))
    df = spark.createDataFrame([(1,), (2,)], "x long")
    assert write_overwrite(df, target, "t") == 2 and write_overwrite(df, target, "t") == 2
    assert target.read(spark, "t").count() == 2
    assert write_append(df, target, "t") == 2 and target.read(spark, "t").count() == 4
