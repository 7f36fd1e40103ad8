"""Joins used by the warehouse builders and reports.

Every join here is an equi-join. Two concerns shape them at scale:

* **No broadcast hints.** A lookup side carries only its keys and the columns
  asked for. Spark broadcasts it when its measured size is small, before or
  during the run, and shuffles both sides otherwise.
* **Hot keys on the many side.** A left join keeps every parent row, and
  adaptive execution cannot split a skewed partition on the null-supplying
  side. :func:`left_join_many` therefore computes the matches with an inner
  join (which adaptive skew handling can split on either side) and adds the
  childless parents with an anti join against the child's distinct keys
  (pre-aggregated map-side, so a key held by a third of the rows costs one row
  per partition).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_lookup(left: DataFrame, lookup: DataFrame, fk: str, pk: str, keep: Iterable[str] = (),
                matched_as: str | None = None, also_equal: Iterable[str] = ()) -> DataFrame:
    """Many-to-one lookup: each left row once per lookup row whose ``pk``
    equals its ``fk``; a null or unmatched key keeps the row once with null
    lookup columns. Only ``pk`` and ``keep`` are read from the lookup, so a
    wide lookup costs only its key in the scan and the join. ``matched_as``
    keeps the matched lookup key under that name. Columns named in
    ``also_equal`` must match too (for example the extract day when building
    many days at once).
    """
    key, others = f"__pk_{pk}", {c: f"__eq_{c}" for c in also_equal}
    right = lookup.select(F.col(pk).alias(key), *[F.col(c).alias(a) for c, a in others.items()], *keep)
    out = left.join(right, _all_equal(left, right, [fk, *others], [key, *others.values()]), "left").drop(*others.values())
    return out.withColumnRenamed(key, matched_as) if matched_as else out.drop(key)


def join_chained_lookups(left: DataFrame, lookups: Iterable[tuple[DataFrame, str, str, str | None]],
                         also_equal: Iterable[str] = ()) -> DataFrame:
    """Several left lookups in turn, each ``(lookup, fk, pk, matched_as)`` as for :func:`join_lookup`."""
    also_equal = list(also_equal)
    for lookup, fk, pk, matched_as in lookups:
        left = join_lookup(left, lookup, fk, pk, matched_as=matched_as, also_equal=also_equal)
    return left


def left_join_many(parent: DataFrame, child: DataFrame, parent_key: str | list[str],
                   child_key: str | list[str], child_cols: Iterable[Column]) -> DataFrame:
    """``parent`` left-joined to ``child`` on equal keys: one row per matching
    pair, and one row with null child columns for a parent with no match.
    Written as an inner join plus an anti join so that skewed child keys can
    be split at run time.
    """
    pks = [parent_key] if isinstance(parent_key, str) else list(parent_key)
    cks = [child_key] if isinstance(child_key, str) else list(child_key)
    tmp = [f"__ck{i}" for i in range(len(cks))]
    child_cols = list(child_cols)
    right = child.select(*[F.col(c).alias(t) for c, t in zip(cks, tmp)], *child_cols)
    cond = _all_equal(parent, right, pks, tmp)
    matches = parent.join(right, cond, "inner").drop(*tmp)
    keys = child.select(*[F.col(c).alias(t) for c, t in zip(cks, tmp)])
    keys = keys.where(_all_not_null(tmp)).distinct()
    lonely = parent.join(keys, _all_equal(parent, keys, pks, tmp), "left_anti")
    names = [c for c in matches.columns if c not in parent.columns]
    types = dict(matches.dtypes)
    lonely = lonely.select(*parent.columns, *[F.lit(None).cast(types[n]).alias(n) for n in names])
    return matches.unionByName(lonely)


def _all_equal(left: DataFrame, right: DataFrame, lcols: list[str], rcols: list[str]) -> Column:
    cond = None
    for lc, rc in zip(lcols, rcols):
        c = left[lc] == right[rc]
        cond = c if cond is None else cond & c
    return cond


def _all_not_null(cols: list[str]) -> Column:
    cond = None
    for c in cols:
        e = F.col(c).isNotNull()
        cond = e if cond is None else cond & e
    return cond
