"""Reference SQL for history, snapshots and current tables (DuckDB)."""

INVOICE_STATUS_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT Id, extract_date, Status, ArrearAmount FROM invoices)
SELECT Id AS id, extract_date AS valid_from,
       CAST(lead(extract_date) OVER (PARTITION BY Id ORDER BY extract_date) - 1 AS DATE) AS valid_to,
       Status AS status, ArrearAmount AS arrear_amount,
       lead(extract_date) OVER (PARTITION BY Id ORDER BY extract_date) IS NULL AS is_current
FROM v
"""

SNAPSHOT_AS_OF_SQL = """
SELECT 'invoices' AS table_name, Id AS id, Status AS status, extract_date FROM invoices
QUALIFY row_number() OVER (PARTITION BY Id ORDER BY extract_date DESC) = 1
UNION ALL
SELECT 'receipts', Id, Status, extract_date FROM receipts
QUALIFY row_number() OVER (PARTITION BY Id ORDER BY extract_date DESC) = 1
"""

UPSERT_INVOICES_SQL = """
SELECT Id AS id, InvoiceNo AS invoice_no, InvoiceDate AS invoice_date, TenancyId AS tenancy_id,
       CancelledBy AS cancelled_by, CreatedBy AS created_by, Status AS status, DueDate AS due_date,
       ApartmentNo AS apartment_no, BuildingNo AS building_no, IdNumber AS id_number,
       ArrearAmount AS arrear_amount, extract_date AS last_extract_date,
       count(DISTINCT extract_date) OVER (PARTITION BY Id) AS version_count
FROM invoices
QUALIFY row_number() OVER (PARTITION BY Id ORDER BY extract_date DESC) = 1
"""

UPSERT_RECEIPTS_SQL = """
SELECT Id AS id, ReceiptNo AS receipt_no, TransactionDate AS transaction_date, TenancyId AS tenancy_id,
       ReferenceNo AS reference_no, PaymentMode AS payment_mode, ReceiptAmount AS receipt_amount,
       CapturedBy AS captured_by, Narration AS narration, Status AS status, IdNumber AS id_number,
       PayBillNo AS paybill_no, extract_date AS last_extract_date,
       count(DISTINCT extract_date) OVER (PARTITION BY Id) AS version_count
FROM receipts
QUALIFY row_number() OVER (PARTITION BY Id ORDER BY extract_date DESC) = 1
"""
