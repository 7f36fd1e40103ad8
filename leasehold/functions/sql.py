"""The shared value rules written as DuckDB SQL fragments.

Reports in this package carry reference SQL that states their result
independently of the Spark code; tests run it in DuckDB over the same Parquet
tables and compare. These helpers spell the date and money rules once for
that SQL.
"""

from __future__ import annotations


def sql_date(x: str) -> str:
    """Date text to DATE by the shared date rule (year 0000 is no date)."""
    t = f"trim({x})"
    parsed = (
        "CAST(COALESCE("
        rf"try_strptime(regexp_extract({t}, '^(\d{{4}}-\d{{1,2}}-\d{{1,2}})([ T].*)?$', 1), '%Y-%m-%d'), "
        rf"try_strptime(regexp_extract({t}, '^(\d{{4}}-\d{{1,2}})([ T].*)?$', 1), '%Y-%m'), "
        rf"try_strptime(regexp_extract({t}, '^(\d{{4}})([ T].*)?$', 1), '%Y')) AS DATE)"
    )
    return f"(CASE WHEN NOT starts_with(trim({x}), '0000') THEN {parsed} END)"


def sql_is_money(x: str) -> str:
    return rf"coalesce(regexp_full_match(trim({x}), '-?(\d+|\d{{1,3}}(,\d{{3}})+)(\.\d{{1,2}})?'), false)"


def sql_money(x: str) -> str:
    """Money text to DECIMAL(18,2) by the shared money rule."""
    return f"(CASE WHEN {sql_is_money(x)} THEN TRY_CAST(replace(trim({x}), ',', '') AS DECIMAL(18,2)) END)"


def sql_money0(x: str) -> str:
    return f"coalesce({sql_money(x)}, CAST(0 AS DECIMAL(18,2)))"


def sql_label(x: str, blank: str | None = None) -> str:
    """Trimmed, lower-cased label; ``blank`` or NULL when empty."""
    e = f"nullif(lower(trim({x})), '')"
    return f"coalesce({e}, '{blank}')" if blank is not None else e


def sql_current(table: str, cols: str = "*") -> str:
    """Newest version per Id of a source, as a subquery."""
    return (f"(SELECT {cols} FROM {table} "
            f"QUALIFY row_number() OVER (PARTITION BY Id ORDER BY extract_date DESC) = 1)")


def sql_billed() -> str:
    """Billed amount and line count per invoice id from distinct lines."""
    return (f"(SELECT InvoiceId, sum({sql_money('Amount')}) AS billed, count(*) AS item_count "
            "FROM (SELECT DISTINCT * FROM invoice_items) GROUP BY InvoiceId)")


def sql_month(x: str) -> str:
    """First day of the month of a DATE expression, as DATE."""
    return f"CAST(date_trunc('month', {x}) AS DATE)"


def sql_clock(x: str) -> str:
    """The ``HH:mm:ss`` right after a date, or midnight; orders same-day receipts."""
    pattern = r"^\d{4}-\d{1,2}-\d{1,2}[ T](\d{2}:\d{2}:\d{2})"
    return f"coalesce(nullif(regexp_extract(trim({x}), '{pattern}', 1), ''), '00:00:00')"
