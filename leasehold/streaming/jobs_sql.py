"""Reference SQL for the final results of the streaming jobs (DuckDB): what
each job's output must equal once the whole source has streamed."""

from leasehold.functions.sql import sql_current, sql_date, sql_label, sql_money, sql_money0
from leasehold.plans.reconciliation_sql import MOBILE_PAYMENT_RECONCILIATION_SQL

STREAM_RECEIPTS_CURRENT_SQL = """
SELECT Id AS id, TenancyId AS tenancy_id, Status AS status, ReceiptAmount AS receipt_amount,
       extract_date AS last_extract_date
FROM receipts
QUALIFY row_number() OVER (PARTITION BY Id ORDER BY extract_date DESC) = 1
"""

STREAM_DAILY_COLLECTIONS_SQL = f"""
SELECT {sql_date('TransactionDate')} AS day, count(*) AS receipt_count,
       sum({sql_money('ReceiptAmount')}) AS collected
FROM {sql_current('receipts')}
WHERE lower(trim(Status)) = 'posted' AND {sql_date('TransactionDate')} IS NOT NULL
GROUP BY 1
"""

STREAM_STATEMENT_MATCHING_SQL = MOBILE_PAYMENT_RECONCILIATION_SQL

STREAM_LATE_RECEIPT_ALERTS_SQL = f"""
WITH f AS (SELECT Id, TenancyId, extract_date, {sql_date('TransactionDate')} AS day FROM receipts
           QUALIFY row_number() OVER (PARTITION BY Id ORDER BY extract_date, TransactionDate) = 1)
SELECT Id AS receipt_id, TenancyId AS tenancy_id, day AS transaction_date, extract_date,
       CAST(extract_date - day AS INTEGER) AS lag_days
FROM f WHERE extract_date - day > 7
"""

STREAM_UNPAID_INVOICE_ALERTS_SQL = f"""
WITH latest AS (SELECT max(d) AS d FROM (SELECT max(extract_date) AS d FROM invoices UNION ALL
                SELECT max(extract_date) FROM invoice_items UNION ALL SELECT max(extract_date) FROM receipts)),
     f AS (SELECT Id, {sql_date('DueDate')} AS due, extract_date FROM invoices
           QUALIFY row_number() OVER (PARTITION BY Id ORDER BY extract_date) = 1),
     j AS (SELECT Id, due, greatest(due + 10, extract_date) AS alert_date FROM f WHERE due IS NOT NULL),
     v AS (SELECT j.*, i.TenancyId, i.Status FROM j JOIN invoices i ON i.Id = j.Id AND i.extract_date <= alert_date
           WHERE alert_date < (SELECT d FROM latest)
           QUALIFY row_number() OVER (PARTITION BY j.Id ORDER BY i.extract_date DESC) = 1),
     b AS (SELECT v.Id, sum({sql_money0('l.Amount')}) AS billed FROM v JOIN (SELECT DISTINCT * FROM invoice_items) l
           ON l.InvoiceId = v.Id AND l.extract_date <= alert_date GROUP BY v.Id),
     r AS (SELECT v.Id, r.InvoiceId, r.Status, r.ReceiptAmount
           FROM v JOIN (SELECT DISTINCT InvoiceId, Id FROM receipts) n ON n.InvoiceId = v.Id
           JOIN receipts r ON r.Id = n.Id AND r.extract_date <= alert_date
           QUALIFY row_number() OVER (PARTITION BY v.Id, r.Id ORDER BY r.extract_date DESC) = 1),
     p AS (SELECT Id, sum({sql_money0('ReceiptAmount')}) AS paid FROM r
           WHERE InvoiceId = Id AND {sql_label('Status')} = 'posted' GROUP BY Id)
SELECT v.Id AS invoice_id, TenancyId AS tenancy_id, due AS due_date, alert_date,
       coalesce(billed, 0) - coalesce(paid, 0) AS outstanding
FROM v LEFT JOIN b ON b.Id = v.Id LEFT JOIN p ON p.Id = v.Id
WHERE coalesce(billed, 0) > coalesce(paid, 0) AND coalesce({sql_label('v.Status')}, '') <> 'cancelled'
"""
