"""Reference SQL for the quarantine table (DuckDB)."""

from leasehold.functions.sql import sql_date, sql_is_money
from leasehold.plans.quality import FOREIGN_KEYS
from leasehold.plans.validation import DATE_FIELDS, MONEY_FIELDS
from leasehold.sources.catalog import KEY_COLUMN, SOURCE_COLUMNS, SOURCES


def _parts():
    for t in SOURCES:
        cols = {c for c, _ in SOURCE_COLUMNS[t]}
        key = KEY_COLUMN[t]
        for c in DATE_FIELDS:
            if c in cols:
                yield (f"SELECT '{t}' AS table_name, CAST({key} AS VARCHAR) AS row_key, extract_date, "
                       f"'bad_date' AS rule, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM {t} "
                       f"WHERE coalesce(trim({c}), '') <> '' AND {sql_date(c)} IS NULL")
        for c in MONEY_FIELDS:
            if c in cols:
                yield (f"SELECT '{t}', CAST({key} AS VARCHAR), extract_date, 'bad_money', '{c}', "
                       f"CAST({c} AS VARCHAR) FROM {t} WHERE coalesce(trim({c}), '') <> '' AND NOT {sql_is_money(c)}")
        for child, col, parent in FOREIGN_KEYS:
            if child == t:
                yield (f"SELECT '{t}', CAST({key} AS VARCHAR), extract_date, 'orphan_key', '{col}', "
                       f"CAST({col} AS VARCHAR) FROM {t} WHERE {col} IS NOT NULL "
                       f"AND {col} NOT IN (SELECT Id FROM {parent} WHERE Id IS NOT NULL)")


VALIDATE_AND_QUARANTINE_SQL = "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(_parts()) + "\n)"
