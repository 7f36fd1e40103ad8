"""Reference SQL for the conformance reports (DuckDB)."""

from leasehold.functions.sql import sql_date
from leasehold.plans.quality import DATE_COLUMNS

DATE_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS raw_value, {sql_date(c)} AS parsed_date, "
    f"count(*) AS row_count FROM {t} GROUP BY {c}" for t, c in DATE_COLUMNS)

INVOICE_RECEIPT_PAIRS_SQL = """
SELECT i.Id AS invoice_id, i.extract_date AS invoice_extract_date, r.Id AS receipt_id,
       r.ReceiptAmount AS receipt_amount
FROM invoices i LEFT JOIN receipts r ON r.InvoiceId = i.Id
"""
