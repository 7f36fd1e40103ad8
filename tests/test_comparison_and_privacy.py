"""Warehouse comparison and pseudonymised copies against plain Python."""

from __future__ import annotations

import hashlib
import hmac
from collections import Counter

import pytest
from conftest import ROOTS, data_root

from leasehold.plans import comparison, privacy
from leasehold.plans.warehouse import build_table
from leasehold.sources.tables import Tables


def test_pairs_of_equal_rows(spark):
    """Made-up rows with repeats and nulls."""
    left = [(1, "a", None), (1, "a", None), (1, "a", None), (2, None, "x"), (3, "b", "y")]
    right = [(1, None, "a"), (1, None, "a"), (2, "x", None), (3, "y", "B"), (4, "z", "b")]
    a = spark.createDataFrame(left, "key int, Tenencyid string, Last_Name string")
    b = spark.createDataFrame(right, "id int, lastname string, tenancy_id string").withColumnRenamed("other", "other")
    assert comparison.paired_columns(a.columns, b.columns) == [("key", "id"), ("Tenencyid", "tenancy_id"), ("Last_Name", "lastname")]
    assert tuple(comparison.matched_rows(a, b).first()) == (5, 5, 3)
    assert tuple(comparison.matched_rows(a.limit(0), b.limit(0)).first()) == (0, 0, 0)


def test_every_shared_table_is_compared(spark):
    root = data_root(ROOTS[-1])
    tables, rows = Tables.parquet(spark, root), comparison.compare_warehouse_versions(spark, root).collect()
    assert len(rows) == 10
    for r in rows:
        v1, v2 = (build_table(f"{v}_{r['table_name']}", tables) for v in ("v1", "v2"))
        pairs = comparison.paired_columns(v1.columns, v2.columns)
        a, b = (Counter(map(tuple, df.select(*[p[i] for p in pairs]).collect())) for i, df in enumerate((v1, v2)))
        matched = (a & b).total()
        assert tuple(r)[1:] == (a.total(), b.total(), matched, a.total() - matched, b.total() - matched)


@pytest.mark.parametrize("secret", ["short", "long " * 30])
def test_tokens_are_keyed_hashes(spark, secret):
    values = [" Ann@X.org ", "ann@x.org", "", "  ", None, "Ünal"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    want = [hmac.new(secret.encode(), v.strip(" ").lower().encode(), hashlib.sha256).hexdigest() if v and v.strip(" ") else None
            for v in values]
    assert [r[0] for r in df.select(privacy.token(df["v"], secret)).collect()] == want


def test_copies_hold_tokens_for_personal_columns_only(spark, tmp_path):
    root = data_root(ROOTS[-1])
    report = privacy.pseudonymised_sources(spark, root, "a secret for the test", str(tmp_path)).collect()
    found, ids = {(r["table_name"], r["column_name"]): r for r in report}, set()
    for table, personal in privacy.PERSONAL_COLUMNS.items():
        before, after = (spark.read.parquet(f"{r}/{table}.parquet") for r in (root, tmp_path))
        rest = [c for c in before.columns if c not in personal]
        assert Counter(map(tuple, before.select(*rest).collect())) == Counter(map(tuple, after.select(*rest).collect()))
        for column in personal:
            old = [v.strip(" ").lower() if v and v.strip(" ") else None for (v,) in before.select(column).collect()]
            if column == "IdentificationNumber":
                ids = set(old) - {None}
            new = [v for (v,) in after.select(column).collect()]
            assert not {v for v in new if v} & {v for v in old if v}
            row = found[table, column]
            assert (row["row_count"], row["blank_count"], row["tokens"]) == (len(old), old.count(None), len(set(old) - {None}))
            if table != "tenants":
                assert row["known_tokens"] == len((set(old) - {None}) & ids) > 0
    assert len(found) == 11
