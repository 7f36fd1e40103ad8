"""Tenant contact rules: e-mail and phone normalisation and validity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def normal_email(c: Column | str) -> Column:
    """E-mail trimmed and lower-cased; null when blank."""
    t = F.lower(F.trim(F.col(c) if isinstance(c, str) else c))
    return F.when(t != "", t)


def email_is_valid(email: Column) -> Column:
    """Validity of a normalised e-mail; false when it is null.

    Valid means exactly one '@', a non-empty part before it, a part after it
    holding a '.' that is neither its first nor its last character, and no
    white space.
    """
    local = F.substring_index(email, "@", 1)
    domain = F.substring_index(email, "@", -1)
    ok = (
        (F.length(email) - F.length(F.regexp_replace(email, "@", "")) == 1)
        & (F.length(local) > 0)
        & (F.instr(F.substring(domain, 2, F.greatest(F.length(domain) - 2, F.lit(0))), ".") > 0)
        & ~email.rlike(r"\s")
    )
    return F.coalesce(ok, F.lit(False))


def phone_digits(c: Column | str) -> Column:
    """The digits of a phone number in order; null when there are none."""
    d = F.regexp_replace(F.col(c) if isinstance(c, str) else c, r"[^0-9]", "")
    return F.when(F.length(d) > 0, d)


def phone_is_valid(raw: Column | str, digits: Column) -> Column:
    """Ten digits starting with 0, or '+' followed by twelve digits in all."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    local = (F.length(digits) == 10) & digits.startswith("0")
    intl = F.trim(raw).startswith("+") & (F.length(digits) == 12)
    return F.coalesce(local | intl, F.lit(False))
