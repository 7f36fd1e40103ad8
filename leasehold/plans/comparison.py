"""Comparing the v1 and v2 warehouses row by row, to check a move between them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasehold.plans.jobs import on_parquet
from leasehold.plans.warehouse import SPECS, build_table
from leasehold.sources.tables import Tables

#: v1 spellings that a plain comparison of names would not pair.
SPELLINGS = {"tenencyid": "tenancyid", "recieptamount": "receiptamount"}


def paired_columns(left: list[str], right: list[str]) -> list[tuple[str, str]]:
    """Columns that mean the same: the first of each table, and equal names without underscores in any case."""
    def plain(name: str) -> str:
        name = name.replace("_", "").lower()
        return SPELLINGS.get(name, name)

    others = {plain(c): c for c in right[1:]}
    return [(left[0], right[0]), *[(c, others[plain(c)]) for c in left[1:] if plain(c) in others]]


def matched_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """One row: the rows of each side, and how many pairs of equal rows they form when each row joins one pair at most.

    Equal rows are counted on both sides, and the smaller count is the number
    of their pairs, so no rows are joined however often they repeat.
    """
    pairs = paired_columns(left.columns, right.columns)
    keys = [f"k{i}" for i in range(len(pairs))]
    sides = (left.select(*[left[a].alias(k) for (a, _), k in zip(pairs, keys)], F.lit(1).alias("v1"), F.lit(0).alias("v2")),
             right.select(*[right[b].alias(k) for (_, b), k in zip(pairs, keys)], F.lit(0).alias("v1"), F.lit(1).alias("v2")))
    counts = sides[0].union(sides[1]).groupBy(*keys).agg(F.sum("v1").alias("v1"), F.sum("v2").alias("v2"))
    zero = F.lit(0).cast("long")
    return counts.agg(*[F.coalesce(F.sum(c), zero).alias(n) for c, n in (
        (F.col("v1"), "v1_rows"), (F.col("v2"), "v2_rows"), (F.least("v1", "v2"), "matched"))])


def compare_warehouse_versions_df(t: Tables) -> DataFrame:
    """Per table of both warehouses, the rows that agree and those that only one of them has."""
    tables = [name.removeprefix("v1_") for name in SPECS if name.startswith("v1_") and name.replace("v1_", "v2_", 1) in SPECS]
    parts = [matched_rows(build_table(f"v1_{n}", t), build_table(f"v2_{n}", t)).withColumn("table_name", F.lit(n)) for n in tables]
    return reduce(DataFrame.unionByName, parts).select(
        "table_name", "v1_rows", "v2_rows", "matched", (F.col("v1_rows") - F.col("matched")).alias("v1_only"),
        (F.col("v2_rows") - F.col("matched")).alias("v2_only"))


compare_warehouse_versions = on_parquet(compare_warehouse_versions_df)
