"""The value rules every job shares, as Spark column expressions.

Extracts hold dates and money as exported text. Two rules turn them into
typed values, and every job applies the same ones so that totals agree across
reports:

* **Date text**: trimmed text ``yyyy-M-d`` (one- or two-digit month and day) is
  that date, ``yyyy-M`` the first of that month and ``yyyy`` the first of that
  year, whatever time or zone follows a space or ``T``.
  Any other text, a blank, or an impossible day (``2024-02-30``, year
  ``0000``) is null. This is the rule Spark's ``to_date`` applies to text
  without a format.
* **Money text**: trimmed, an optional ``-``, digits either plain or in
  ``,``-separated thousands groups, then optionally ``.`` and one or two
  decimals. Read as ``decimal(18,2)``; any other text is null.

All expressions are built-in functions, so they run inside whole-stage code
generation with no Python in the task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"

# Patterns end with \z (the very end of the text): Java's $ would also match
# before a final line break.
# A full date, a month or a year, optionally followed by a time or zone after a space or 'T'.
DATE_PATTERN = r"^(\d{4}(?:-\d{1,2}(?:-\d{1,2})?)?)(?:[ T].*)?\z"
# Money text: optional minus, plain digits or thousands groups, 1-2 decimals.
MONEY_PATTERN = r"^-?(\d+|\d{1,3}(,\d{3})+)(\.\d{1,2})?\z"
# A time of day right after the date, used to order receipts within a day.
TIME_AFTER_DATE_PATTERN = r"^\d{4}-\d{1,2}-\d{1,2}[ T](\d{2}:\d{2}:\d{2})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: Column | str) -> Column:
    """Trimmed text, or null when the text is null or only spaces."""
    t = F.trim(_col(c))
    return F.when(t != "", t)


def is_blank(c: Column | str) -> Column:
    """True for null text and text that is empty after trimming."""
    return F.coalesce(F.trim(_col(c)) == "", F.lit(True))


def parse_date(c: Column | str) -> Column:
    """Date text to ``DateType`` by the shared date rule (null when it fails)."""
    text = F.nullif(F.regexp_extract(F.trim(_col(c)), DATE_PATTERN, 1), F.lit(""))
    day = text.try_cast("date")
    # year 0000 lies outside the date range (0001-01-01 to 9999-12-31)
    return F.when(F.year(day) >= 1, day)


def parse_receipt_time(c: Column | str) -> Column:
    """Date text to a timestamp: the parsed date plus any ``HH:mm:ss`` right
    after it, else midnight, also for an impossible time. Orders receipts captured on the same day."""
    t = F.trim(_col(c))
    day = parse_date(c)
    clock = F.nullif(F.regexp_extract(t, TIME_AFTER_DATE_PATTERN, 1), F.lit(""))
    stamp = F.concat_ws(" ", F.date_format(day, "yyyy-MM-dd"), F.coalesce(clock, F.lit("00:00:00")))
    return F.when(day.isNotNull(), F.coalesce(F.try_to_timestamp(stamp, F.lit("yyyy-MM-dd HH:mm:ss")), day.cast("timestamp")))


def is_money(c: Column | str) -> Column:
    """True when the text follows the money rule."""
    return F.coalesce(F.trim(_col(c)).rlike(MONEY_PATTERN), F.lit(False))


def parse_money(c: Column | str) -> Column:
    """Money text to ``decimal(18,2)`` (null when it does not follow the rule)."""
    t = F.trim(_col(c))
    return F.when(t.rlike(MONEY_PATTERN), F.regexp_replace(t, ",", "").try_cast(MONEY))


def money0(c: Column | str) -> Column:
    """Parsed money, with 0 for null or unparsable text."""
    return F.coalesce(parse_money(c), F.lit(0).cast(MONEY))


def norm_label(c: Column | str, blank: str | None = None) -> Column:
    """A label trimmed and lower-cased; ``blank`` (or null) when empty."""
    t = F.lower(F.trim(_col(c)))
    out = F.when(t != "", t)
    return F.coalesce(out, F.lit(blank)) if blank is not None else out


def norm_name(c: Column | str) -> Column:
    """Free-text name: trimmed, inner white-space runs made one space, upper case."""
    return F.upper(F.trim(F.regexp_replace(_col(c), r"\s+", " ")))


def month_start(d: Column | str) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(d), "month")


def sum_money(c: Column | str) -> Column:
    """Sum of money values kept as ``decimal(18,2)``; 0 when there are none."""
    return F.coalesce(F.sum(_col(c)), F.lit(0)).cast(MONEY)
