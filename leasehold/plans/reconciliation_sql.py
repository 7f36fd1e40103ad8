"""Reference SQL for the mobile-money reconciliation reports (DuckDB)."""

from leasehold.functions.sql import sql_current, sql_money

_LINES = """(SELECT DISTINCT * FROM mobile_statements
  WHERE lower(trim(TransactionType)) = 'paybill' AND MpesaId IS NOT NULL)"""
_RECEIPTS = f"""(SELECT * FROM {sql_current('receipts')}
  WHERE lower(trim(Status)) = 'posted' AND lower(trim(PaymentMode)) = 'mobile money'
    AND coalesce(upper(trim(ReferenceNo)), '') <> '')"""

MOBILE_PAYMENT_RECONCILIATION_SQL = f"""
WITH s AS (SELECT upper(trim(MpesaId)) AS code, sum({sql_money('Amount')}) AS amt FROM {_LINES} GROUP BY 1),
r AS (SELECT upper(trim(ReferenceNo)) AS code, sum({sql_money('ReceiptAmount')}) AS amt, count(*) AS n
      FROM {_RECEIPTS} GROUP BY 1)
SELECT coalesce(s.code, r.code) AS mpesa_id, s.amt AS statement_amount, r.amt AS receipt_amount,
       coalesce(r.n, 0) AS receipt_count,
       CASE WHEN r.code IS NULL THEN 'no_receipt' WHEN s.code IS NULL THEN 'no_statement'
            WHEN s.amt = r.amt THEN 'matched' ELSE 'amount_mismatch' END AS outcome
FROM s FULL OUTER JOIN r ON s.code = r.code
"""

UNALLOCATED_MOBILE_PAYMENTS_SQL = f"""
WITH s AS (SELECT upper(trim(MpesaId)) AS code,
                  min(try_strptime(TransactionDate, '%Y-%m-%d %H:%M:%S')) AS transaction_time,
                  sum({sql_money('Amount')}) AS amount, max(TenantId) AS tenant_id
           FROM {_LINES} GROUP BY 1),
r AS (SELECT DISTINCT upper(trim(ReferenceNo)) AS code FROM {_RECEIPTS})
SELECT s.code AS mpesa_id, s.transaction_time, s.amount, s.tenant_id,
       CASE WHEN s.tenant_id IS NULL AND r.code IS NULL THEN 'no_tenant_no_receipt'
            WHEN s.tenant_id IS NULL THEN 'no_tenant' ELSE 'no_receipt' END AS reason
FROM s LEFT JOIN r ON r.code = s.code
WHERE s.tenant_id IS NULL OR r.code IS NULL
"""
