"""Decoding of stored attachments.

The system exports a file's bytes as decimal text such as ``[76, 69, 65]``.
Decoding stays in built-in functions: the list is validated with one regular
expression, split, turned into two-digit hex and read back with ``unhex``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# '[' then comma-separated decimal integers (spaces allowed) then ']'. The
# shape is checked with flat character classes and a per-element test: a
# pattern with a repeated group would make Java's regex engine recurse once
# per element and overflow its stack on a 20 KB attachment.
BRACKETED_PATTERN = r"^\[[0-9,\s]*\]\z"
SPLIT_NUMBER_PATTERN = r"[0-9]\s+[0-9]"


def byte_values(c: Column | str) -> Column:
    """The list's integers as ``array<int>``; null when the text is not a byte
    list or holds a value above 255. ``[]`` gives an empty array."""
    text = F.col(c) if isinstance(c, str) else c
    inner = F.regexp_replace(text, r"[\[\]\s]", "")
    parts = F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, ","))
    values = F.transform(parts, lambda x: F.regexp_replace(x, r"^0+(?=[0-9])", "").try_cast("int"))
    digits_only = F.forall(parts, lambda x: x.rlike(r"^[0-9]+\z"))
    ok = (text.rlike(BRACKETED_PATTERN) & ~text.rlike(SPLIT_NUMBER_PATTERN) & digits_only
          & F.forall(values, lambda v: v.isNotNull() & (v <= 255)))
    return F.when(F.coalesce(ok, F.lit(False)), values)


def decode_byte_list(c: Column | str) -> Column:
    """Byte-list text to ``BinaryType`` (null when it is not a valid list)."""
    values = byte_values(c)
    hexed = F.array_join(F.transform(values, lambda v: F.lpad(F.hex(v), 2, "0")), "")
    return F.when(values.isNotNull(), F.unhex(hexed))
