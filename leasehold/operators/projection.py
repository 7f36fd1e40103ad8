"""Projections: keep and order columns, conform names, rename keys."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _quoted(name: str) -> str:
    return f"`{name}`"


def project_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Keep and order columns. Matching ignores case; output takes the
    requested spelling."""
    return project_conform(df, [(n, n) for n in names])


def project_conform(df: DataFrame, mapping: Mapping[str, str] | Iterable[tuple[str, str]]) -> DataFrame:
    """Select source columns under warehouse names, in the mapping's order."""
    pairs = mapping.items() if isinstance(mapping, Mapping) else mapping
    return df.select(*[F.col(_quoted(src)).alias(dst) for src, dst in pairs])


def rename_keys(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Give key columns table-specific names so joins stay unambiguous.
    A rename of a missing column is ignored."""
    present = {c.lower(): c for c in df.columns}
    real = {present[k.lower()]: v for k, v in renames.items() if k.lower() in present}
    return df.withColumnsRenamed(real)
