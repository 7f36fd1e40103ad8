"""Reference SQL for the collections reports (DuckDB)."""

from leasehold.functions.sql import sql_billed, sql_current, sql_date, sql_label, sql_money, sql_month

_LIVE = "coalesce(lower(trim(Status)), '') <> 'cancelled'"
_POSTED_REC = f"(SELECT * FROM {sql_current('receipts')} WHERE lower(trim(Status)) = 'posted')"

MONTHLY_COLLECTIONS_BY_BUILDING_SQL = f"""
SELECT a.BuildingId AS building_id, {sql_month(sql_date('r.TransactionDate'))} AS month,
       sum({sql_money('r.ReceiptAmount')}) AS collected, count(*) AS receipt_count
FROM {_POSTED_REC} r LEFT JOIN tenants t ON t.Id = r.TenancyId LEFT JOIN apartments a ON a.Id = t.ApartmentId
WHERE {sql_date('r.TransactionDate')} IS NOT NULL
GROUP BY 1, 2
"""

COLLECTION_RATE_BY_MONTH_SQL = f"""
WITH b AS {sql_billed()},
p AS (SELECT InvoiceId, sum({sql_money('ReceiptAmount')}) AS collected FROM {_POSTED_REC}
      WHERE InvoiceId IS NOT NULL GROUP BY InvoiceId),
m AS (SELECT {sql_month(sql_date('i.InvoiceDate'))} AS month, count(*) AS invoices,
             coalesce(sum(b.billed), 0) AS billed, coalesce(sum(p.collected), 0) AS collected
      FROM {sql_current('invoices')} i LEFT JOIN b ON b.InvoiceId = i.Id LEFT JOIN p ON p.InvoiceId = i.Id
      WHERE {_LIVE} AND {sql_date('i.InvoiceDate')} IS NOT NULL GROUP BY 1)
SELECT month, invoices, billed, collected,
       CASE WHEN billed <> 0 THEN CAST(collected AS DOUBLE) / CAST(billed AS DOUBLE) END AS rate
FROM m
"""

PAYMENT_MODE_SHARE_SQL = f"""
WITH g AS (SELECT {sql_month(sql_date('TransactionDate'))} AS month,
                  {sql_label('PaymentMode', 'unknown')} AS payment_mode, count(*) AS receipt_count,
                  coalesce(sum({sql_money('ReceiptAmount')}), 0) AS amount
           FROM {_POSTED_REC} WHERE {sql_date('TransactionDate')} IS NOT NULL GROUP BY 1, 2)
SELECT month, payment_mode, receipt_count, amount,
       CASE WHEN sum(amount) OVER (PARTITION BY month) <> 0
            THEN CAST(amount AS DOUBLE) / CAST(sum(amount) OVER (PARTITION BY month) AS DOUBLE) END AS share
FROM g
"""

RECEIPTS_BY_CLERK_DAILY_SQL = f"""
SELECT {sql_label('CapturedBy', 'unknown')} AS captured_by, {sql_date('TransactionDate')} AS day,
       count(*) AS receipt_count, coalesce(sum({sql_money('ReceiptAmount')}), 0) AS amount
FROM {_POSTED_REC} WHERE {sql_date('TransactionDate')} IS NOT NULL GROUP BY 1, 2
"""

ADVANCE_PAYMENTS_SQL = f"""
SELECT TenancyId AS tenancy_id, count(*) AS receipt_count,
       coalesce(sum({sql_money('ReceiptAmount')}), 0) AS amount,
       min({sql_date('TransactionDate')}) AS first_date, max({sql_date('TransactionDate')}) AS last_date
FROM {_POSTED_REC}
WHERE InvoiceId IS NULL AND TenancyId IN (SELECT Id FROM tenants)
GROUP BY TenancyId
"""

SPLIT_PAYMENT_REFERENCES_SQL = f"""
SELECT upper(trim(ReferenceNo)) AS reference_no, count(DISTINCT Id) AS receipt_count,
       coalesce(sum({sql_money('ReceiptAmount')}), 0) AS total_amount,
       count(DISTINCT TenancyId) AS tenancy_count, list_sort(list(Id)) AS receipt_ids
FROM {_POSTED_REC}
WHERE upper(trim(ReferenceNo)) <> ''
GROUP BY 1 HAVING count(DISTINCT Id) >= 2
"""

DUPLICATE_RECEIPT_CAPTURE_SQL = f"""
SELECT TenancyId AS tenancy_id, {sql_date('TransactionDate')} AS transaction_date,
       {sql_money('ReceiptAmount')} AS amount, count(*) AS receipt_count, list_sort(list(Id)) AS receipt_ids
FROM {_POSTED_REC}
WHERE TenancyId IS NOT NULL AND {sql_date('TransactionDate')} IS NOT NULL
  AND {sql_money('ReceiptAmount')} IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""
