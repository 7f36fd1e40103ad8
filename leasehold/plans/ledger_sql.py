"""Reference SQL for the statement ledger and FIFO allocation (DuckDB).

The FIFO statement joins every receipt interval to every overlapping invoice
interval of its tenancy directly -- the brute-force form of the allocation
that the Spark plan computes by merging interval ends."""

from leasehold.functions.sql import sql_billed, sql_clock, sql_current, sql_date, sql_money

_BILLED_LIVE = f"""(SELECT i.Id, i.TenancyId, {sql_date('i.InvoiceDate')} AS day, coalesce(b.billed, 0) AS billed
  FROM {sql_current('invoices')} i LEFT JOIN {sql_billed()} b ON b.InvoiceId = i.Id
  WHERE coalesce(lower(trim(i.Status)), '') <> 'cancelled')"""
_POSTED = f"""(SELECT Id, TenancyId, {sql_date('TransactionDate')} AS day, {sql_clock('TransactionDate')} AS clock,
         coalesce({sql_money('ReceiptAmount')}, 0) AS amount
  FROM {sql_current('receipts')} WHERE lower(trim(Status)) = 'posted')"""

TENANT_STATEMENT_LEDGER_SQL = f"""
WITH e AS (
  SELECT TenancyId AS tenancy_id, day AS entry_date, 'invoice' AS entry_type, 0 AS type_rank, Id AS entry_id,
         billed AS amount FROM {_BILLED_LIVE} WHERE TenancyId IS NOT NULL AND day IS NOT NULL
  UNION ALL
  SELECT TenancyId, day, 'receipt', 1, Id, -amount FROM {_POSTED} WHERE TenancyId IS NOT NULL AND day IS NOT NULL)
SELECT tenancy_id, entry_date, entry_type, entry_id, amount,
       sum(amount) OVER (PARTITION BY tenancy_id ORDER BY entry_date, type_rank, entry_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_balance
FROM e
"""

FIFO_PAYMENT_ALLOCATION_SQL = f"""
WITH inv AS (SELECT TenancyId AS tenancy, Id, billed,
                    sum(billed) OVER (PARTITION BY TenancyId ORDER BY day, Id
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ie
             FROM {_BILLED_LIVE} WHERE TenancyId IS NOT NULL AND day IS NOT NULL),
rec AS (SELECT TenancyId AS tenancy, Id, amount,
               sum(amount) OVER (PARTITION BY TenancyId ORDER BY day, clock, Id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS re
        FROM {_POSTED} WHERE TenancyId IS NOT NULL AND day IS NOT NULL),
tot AS (SELECT tenancy, max(ie) AS total FROM inv GROUP BY tenancy),
pairs AS (
  SELECT r.tenancy, r.Id AS receipt_id, i.Id AS invoice_id,
         least(r.re, i.ie) - greatest(r.re - r.amount, i.ie - i.billed) AS allocated
  FROM rec r JOIN inv i ON i.tenancy = r.tenancy AND i.ie - i.billed < r.re AND r.re - r.amount < i.ie
  UNION ALL
  SELECT r.tenancy, r.Id, NULL, r.re - greatest(r.re - r.amount, coalesce(t.total, 0))
  FROM rec r LEFT JOIN tot t ON t.tenancy = r.tenancy WHERE r.re > coalesce(t.total, 0))
SELECT tenancy AS tenancy_id, receipt_id, invoice_id, sum(allocated) AS allocated
FROM pairs WHERE allocated > 0 GROUP BY 1, 2, 3
"""
