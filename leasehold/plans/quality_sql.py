"""Reference SQL for the data-quality reports (DuckDB)."""

from leasehold.functions.sql import sql_date, sql_money
from leasehold.plans.quality import DATE_COLUMNS, FOREIGN_KEYS, LOOKUP_CHILDREN, MONEY_COLUMNS
from leasehold.sources.catalog import KEY_COLUMN, SOURCES

_BLANK = "({c} IS NULL OR trim({c}) = '')"

PARSE_DATE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE {_BLANK.format(c=c)}) AS blank_count,
       count({sql_date(c)}) AS parsed_count,
       count(*) FILTER (WHERE NOT {_BLANK.format(c=c)} AND {sql_date(c)} IS NULL) AS failed_count,
       min({sql_date(c)}) AS min_date, max({sql_date(c)}) AS max_date
FROM {t}""" for t, c in DATE_COLUMNS)

TYPED_MONEY_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE {_BLANK.format(c=c)}) AS blank_count,
       count({sql_money(c)}) AS parsed_count,
       count(*) FILTER (WHERE NOT {_BLANK.format(c=c)} AND {sql_money(c)} IS NULL) AS failed_count,
       coalesce(sum(CAST({sql_money(c)} AS DECIMAL(38,2))), 0) AS total,
       count(*) FILTER (WHERE {sql_money(c)} < 0) AS negative_count
FROM {t}""" for t, c in MONEY_COLUMNS)

KEY_AUDIT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS row_count,
       (SELECT count(DISTINCT {KEY_COLUMN[t]}) FROM {t}) AS distinct_keys,
       (SELECT count(*) FROM (SELECT {KEY_COLUMN[t]} FROM {t} GROUP BY 1 HAVING count(*) > 1)) AS repeated_keys,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows,
       (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS exact_repeats,
       (SELECT count(*) FROM (SELECT {KEY_COLUMN[t]} FROM (SELECT DISTINCT * FROM {t})
                              GROUP BY 1 HAVING count(*) > 1)) AS versioned_keys""" for t in SOURCES)

ORPHAN_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{child}' AS child_table, '{col}' AS child_column, '{parent}' AS parent_table,
       count(*) AS row_count, count(*) FILTER (WHERE c.{col} IS NULL) AS null_count,
       count(*) FILTER (WHERE c.{col} IS NOT NULL AND c.{col} NOT IN (SELECT Id FROM {parent})) AS orphan_count,
       count(DISTINCT c.{col}) FILTER (WHERE c.{col} IS NOT NULL AND c.{col} NOT IN (SELECT Id FROM {parent}))
         AS orphan_values
FROM {child} c""" for child, col, parent in FOREIGN_KEYS)

REPEATED_LOOKUP_KEYS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{lookup}' AS lookup_table, l.Id AS id, l.copies,
       (SELECT count(*) FROM {child} WHERE {col} = l.Id) AS child_rows,
       (SELECT count(*) FROM {child} WHERE {col} = l.Id) * (l.copies - 1) AS extra_rows
FROM (SELECT Id, count(*) AS copies FROM {lookup} GROUP BY Id HAVING count(*) > 1) l"""
    for lookup, child, col in LOOKUP_CHILDREN)

_LAG_BUCKET = """CASE WHEN lag IS NULL THEN 'unparsed' WHEN lag < 0 THEN 'negative' WHEN lag <= 1 THEN '0-1'
     WHEN lag <= 3 THEN '2-3' WHEN lag <= 7 THEN '4-7' WHEN lag <= 30 THEN '8-30' ELSE '31+' END"""

LATE_EXTRACT_ROWS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, {_LAG_BUCKET} AS lag_bucket, count(*) AS row_count,
       CAST(max(lag) AS INTEGER) AS max_lag_days
FROM (SELECT extract_date - {sql_date(c)} AS lag FROM {t}) GROUP BY 2"""
    for t, c in (("invoices", "InvoiceDate"), ("receipts", "TransactionDate"),
                 ("mobile_statements", "TransactionDate")))

TENANT_CONTACT_VALIDATION_SQL = r"""
WITH c AS (SELECT Id, nullif(lower(trim(EmailAddress)), '') AS email,
                  nullif(regexp_replace(PhoneNumber, '[^0-9]', '', 'g'), '') AS digits, PhoneNumber
           FROM tenants)
SELECT Id AS id, email,
       coalesce(length(email) - length(replace(email, '@', '')) = 1
                AND length(split_part(email, '@', 1)) > 0
                AND strpos(substr(split_part(email, '@', 2), 2, greatest(length(split_part(email, '@', 2)) - 2, 0)), '.') > 0
                AND NOT regexp_matches(email, '\s'), false) AS email_valid,
       digits AS phone_digits,
       coalesce((length(digits) = 10 AND starts_with(digits, '0'))
                OR (starts_with(trim(PhoneNumber), '+') AND length(digits) = 12), false) AS phone_valid
FROM c
"""
