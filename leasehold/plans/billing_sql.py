"""Reference SQL for the billing reports (DuckDB), written independently of
the Spark plans in :mod:`leasehold.plans.billing`."""

from leasehold.functions.sql import sql_billed, sql_clock, sql_current, sql_date, sql_label, sql_money

_LIVE = "coalesce(lower(trim(Status)), '') <> 'cancelled'"
_POSTED = "coalesce(lower(trim(Status)) = 'posted', false)"
_CUR_INV = sql_current("invoices")
_CUR_REC = sql_current("receipts")

INVOICE_BILLED_TOTALS_SQL = f"""
WITH lines AS (
  SELECT InvoiceId, count(*) AS item_count, sum({sql_money('Amount')}) AS billed,
         sum(CASE WHEN lower(trim(Item)) = 'rent' THEN {sql_money('Amount')} END) AS rent
  FROM (SELECT DISTINCT * FROM invoice_items) GROUP BY InvoiceId)
SELECT i.Id AS invoice_id, i.TenancyId AS tenancy_id, {sql_date('i.InvoiceDate')} AS invoice_date,
       lower(trim(i.Status)) AS status, coalesce(l.item_count, 0) AS item_count,
       coalesce(l.billed, 0) AS billed, coalesce(l.rent, 0) AS rent
FROM {_CUR_INV} i LEFT JOIN lines l ON l.InvoiceId = i.Id
"""

INVOICE_PAID_TOTALS_SQL = f"""
WITH b AS {sql_billed()},
p AS (SELECT InvoiceId, sum({sql_money('ReceiptAmount')}) AS paid, count(*) AS n
      FROM {_CUR_REC} WHERE {_POSTED} AND InvoiceId IS NOT NULL GROUP BY InvoiceId)
SELECT i.Id AS invoice_id, coalesce(b.billed, 0) AS billed, coalesce(p.paid, 0) AS paid,
       coalesce(p.n, 0) AS receipt_count, coalesce(b.billed, 0) - coalesce(p.paid, 0) AS balance,
       lower(trim(i.Status)) AS status
FROM {_CUR_INV} i LEFT JOIN b ON b.InvoiceId = i.Id LEFT JOIN p ON p.InvoiceId = i.Id
"""

TENANT_ACCOUNT_BALANCE_SQL = f"""
WITH b AS {sql_billed()},
inv AS (SELECT i.TenancyId, count(*) AS n, sum(coalesce(b.billed, 0)) AS billed
        FROM {_CUR_INV} i LEFT JOIN b ON b.InvoiceId = i.Id
        WHERE {_LIVE} GROUP BY i.TenancyId),
p AS (SELECT TenancyId, sum({sql_money('ReceiptAmount')}) AS paid
      FROM {_CUR_REC} WHERE {_POSTED} GROUP BY TenancyId)
SELECT t.Id AS tenancy_id, coalesce(inv.n, 0) AS live_invoices, coalesce(inv.billed, 0) AS billed,
       coalesce(p.paid, 0) AS paid, coalesce(inv.billed, 0) - coalesce(p.paid, 0) AS balance
FROM (SELECT DISTINCT Id FROM tenants) t
LEFT JOIN inv ON inv.TenancyId = t.Id LEFT JOIN p ON p.TenancyId = t.Id
"""

TOP_ARREARS_TENANCIES_SQL = f"""
WITH bal AS ({TENANT_ACCOUNT_BALANCE_SQL}),
top AS (SELECT tenancy_id, balance, row_number() OVER (ORDER BY balance DESC, tenancy_id) AS rank
        FROM bal WHERE balance > 0)
SELECT CAST(top.rank AS INTEGER) AS rank, top.tenancy_id, top.balance, a.BuildingId AS building_id
FROM top LEFT JOIN tenants t ON t.Id = top.tenancy_id LEFT JOIN apartments a ON a.Id = t.ApartmentId
WHERE top.rank <= 100
"""

ARREARS_AGING_SQL = f"""
WITH b AS {sql_billed()},
p AS (SELECT InvoiceId, sum({sql_money('ReceiptAmount')}) AS paid FROM {_CUR_REC}
      WHERE {_POSTED} AND InvoiceId IS NOT NULL AND {sql_date('TransactionDate')} <= DATE '2024-06-30'
      GROUP BY InvoiceId),
o AS (SELECT i.TenancyId, coalesce(b.billed, 0) - coalesce(p.paid, 0) AS outstanding,
             DATE '2024-06-30' - {sql_date('i.DueDate')} AS days
      FROM {_CUR_INV} i LEFT JOIN b ON b.InvoiceId = i.Id LEFT JOIN p ON p.InvoiceId = i.Id
      WHERE {_LIVE} AND {sql_date('i.DueDate')} < DATE '2024-06-30')
SELECT TenancyId AS tenancy_id,
       coalesce(sum(CASE WHEN days BETWEEN 1 AND 30 THEN outstanding END), 0) AS b_1_30,
       coalesce(sum(CASE WHEN days BETWEEN 31 AND 60 THEN outstanding END), 0) AS b_31_60,
       coalesce(sum(CASE WHEN days BETWEEN 61 AND 90 THEN outstanding END), 0) AS b_61_90,
       coalesce(sum(CASE WHEN days > 90 THEN outstanding END), 0) AS b_over_90,
       sum(outstanding) AS total_overdue
FROM o WHERE outstanding > 0 GROUP BY TenancyId
"""

CANCELLED_INVOICES_BY_USER_SQL = f"""
WITH b AS {sql_billed()}
SELECT {sql_label('i.CancelledBy', 'unknown')} AS cancelled_by,
       CAST(year({sql_date('i.InvoiceDate')}) AS INTEGER) AS year,
       count(*) AS invoice_count, coalesce(sum(b.billed), 0) AS billed
FROM {_CUR_INV} i LEFT JOIN b ON b.InvoiceId = i.Id
WHERE lower(trim(i.Status)) = 'cancelled'
GROUP BY 1, 2
"""

INVOICE_SETTLEMENT_DATES_SQL = f"""
WITH b AS {sql_billed()},
inv AS (SELECT i.Id, b.billed, {sql_date('i.DueDate')} AS due
        FROM {_CUR_INV} i JOIN b ON b.InvoiceId = i.Id WHERE {_LIVE} AND b.billed > 0),
r AS (SELECT InvoiceId, Id, {sql_date('TransactionDate')} AS day,
             coalesce({sql_money('ReceiptAmount')}, 0) AS amount,
             {sql_clock('TransactionDate')} AS clock
      FROM {_CUR_REC} WHERE {_POSTED} AND InvoiceId IS NOT NULL AND {sql_date('TransactionDate')} IS NOT NULL),
rr AS (SELECT *, sum(amount) OVER (PARTITION BY InvoiceId ORDER BY day, clock, Id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running FROM r)
SELECT inv.Id AS invoice_id, inv.billed, coalesce(sum(rr.amount), 0) AS paid_total,
       arg_min(rr.day, (rr.day, rr.clock, rr.Id)) FILTER (WHERE rr.running >= inv.billed) AS settled_date,
       CAST(arg_min(rr.day, (rr.day, rr.clock, rr.Id)) FILTER (WHERE rr.running >= inv.billed) - inv.due AS INTEGER) AS days_late
FROM inv LEFT JOIN rr ON rr.InvoiceId = inv.Id
GROUP BY inv.Id, inv.billed, inv.due
"""

ARREARS_BY_BUILDING_SQL = f"""
WITH b AS {sql_billed()},
p AS (SELECT InvoiceId, sum({sql_money('ReceiptAmount')}) AS paid FROM {_CUR_REC}
      WHERE {_POSTED} AND InvoiceId IS NOT NULL AND {sql_date('TransactionDate')} <= DATE '2024-06-30'
      GROUP BY InvoiceId),
o AS (SELECT i.TenancyId, a.BuildingId, coalesce(b.billed, 0) - coalesce(p.paid, 0) AS outstanding,
             DATE '2024-06-30' - {sql_date('i.DueDate')} AS days
      FROM {_CUR_INV} i LEFT JOIN b ON b.InvoiceId = i.Id LEFT JOIN p ON p.InvoiceId = i.Id
      LEFT JOIN apartments a ON a.Id = i.ApartmentId
      WHERE {_LIVE} AND {sql_date('i.DueDate')} < DATE '2024-06-30')
SELECT BuildingId AS building_id,
       coalesce(sum(CASE WHEN days BETWEEN 1 AND 30 THEN outstanding END), 0) AS b_1_30,
       coalesce(sum(CASE WHEN days BETWEEN 31 AND 60 THEN outstanding END), 0) AS b_31_60,
       coalesce(sum(CASE WHEN days BETWEEN 61 AND 90 THEN outstanding END), 0) AS b_61_90,
       coalesce(sum(CASE WHEN days > 90 THEN outstanding END), 0) AS b_over_90,
       sum(outstanding) AS total_overdue, count(DISTINCT TenancyId) AS tenancies
FROM o WHERE outstanding > 0 GROUP BY BuildingId
"""

RECEIPT_ALLOCATION_GAPS_SQL = f"""
WITH r AS (SELECT * FROM {_CUR_REC} WHERE {_POSTED} AND InvoiceId IS NOT NULL),
i AS {_CUR_INV},
g AS (SELECT r.Id AS receipt_id, r.TenancyId AS tenancy_id, r.InvoiceId AS invoice_id,
             i.TenancyId AS invoice_tenancy_id,
             CASE WHEN i.Id IS NULL THEN 'unknown_invoice'
                  WHEN lower(trim(i.Status)) = 'cancelled' THEN 'cancelled_invoice'
                  WHEN r.TenancyId <> i.TenancyId THEN 'other_tenancy' END AS issue
      FROM r LEFT JOIN i ON i.Id = r.InvoiceId)
SELECT * FROM g WHERE issue IS NOT NULL
"""

RENT_BILLING_MISMATCHES_SQL = f"""
WITH r AS (SELECT InvoiceId, coalesce(sum({sql_money('Amount')}), 0) AS rent
           FROM (SELECT DISTINCT * FROM invoice_items) WHERE lower(trim(Item)) = 'rent' GROUP BY 1),
x AS (SELECT i.Id AS invoice_id, i.TenancyId AS tenancy_id, i.ApartmentId AS apartment_id,
             {sql_date('i.InvoiceDate')} AS invoice_date, r.rent AS billed_rent,
             {sql_money('a.MonthlyRent')} AS asking_rent, r.rent - {sql_money('a.MonthlyRent')} AS difference,
             CASE WHEN a.Id IS NULL THEN 'unknown_apartment'
                  WHEN {sql_money('a.MonthlyRent')} IS NULL THEN 'no_asking_rent'
                  WHEN r.rent <> {sql_money('a.MonthlyRent')} THEN 'rent_differs' END AS issue
      FROM {_CUR_INV} i JOIN r ON r.InvoiceId = i.Id LEFT JOIN apartments a ON a.Id = i.ApartmentId
      WHERE {_LIVE})
SELECT * FROM x WHERE issue IS NOT NULL
"""

TENANT_PAYMENT_BEHAVIOUR_SQL = f"""
WITH s AS ({INVOICE_SETTLEMENT_DATES_SQL}),
x AS (SELECT i.TenancyId, s.* FROM s JOIN {_CUR_INV} i ON i.Id = s.invoice_id
      WHERE i.TenancyId IS NOT NULL)
SELECT TenancyId AS tenancy_id,
       count(*) FILTER (WHERE settled_date IS NOT NULL) AS settled_invoices,
       count(*) FILTER (WHERE settled_date IS NOT NULL AND days_late > 0) AS late_invoices,
       CASE WHEN count(*) FILTER (WHERE settled_date IS NOT NULL) > 0
            THEN count(*) FILTER (WHERE settled_date IS NOT NULL AND days_late > 0)
                 / count(*) FILTER (WHERE settled_date IS NOT NULL) END AS late_share,
       avg(days_late) FILTER (WHERE settled_date IS NOT NULL) AS avg_days_late,
       CAST(max(days_late) FILTER (WHERE settled_date IS NOT NULL) AS INTEGER) AS max_days_late,
       count(*) FILTER (WHERE settled_date IS NULL) AS open_invoices
FROM x GROUP BY TenancyId
"""

PAYBILL_ROUTING_EXCEPTIONS_SQL = f"""
WITH r AS (SELECT * FROM {_CUR_REC} WHERE {_POSTED} AND lower(trim(PaymentMode)) = 'mobile money'),
x AS (SELECT r.Id AS receipt_id, r.TenancyId AS tenancy_id, a.BuildingId AS building_id,
             trim(r.PayBillNo) AS paybill_no, trim(b.PayBillNumber) AS building_paybill,
             CASE WHEN b.Id IS NULL THEN 'unknown_building'
                  WHEN coalesce(trim(b.PayBillNumber), '') = '' THEN 'building_without_paybill'
                  WHEN trim(r.PayBillNo) = trim(b.PayBillNumber) THEN NULL
                  ELSE 'wrong_paybill' END AS issue
      FROM r LEFT JOIN tenants t ON t.Id = r.TenancyId LEFT JOIN apartments a ON a.Id = t.ApartmentId
      LEFT JOIN buildings b ON b.Id = a.BuildingId)
SELECT * FROM x WHERE issue IS NOT NULL
"""

UNBILLED_TENANCY_MONTHS_SQL = f"""
WITH t AS (SELECT Id, ApartmentId, date_trunc('month', {sql_date('TenancyFrom')}) AS a,
                  date_trunc('month', least(coalesce({sql_date('TenancyTo')}, DATE '2024-06-30'), DATE '2024-06-30')) AS b
           FROM tenants),
     m AS (SELECT Id, ApartmentId, CAST(unnest(generate_series(a, b, INTERVAL 1 MONTH)) AS DATE) AS month FROM t WHERE a <= b),
     i AS (SELECT TenancyId, CAST(date_trunc('month', {sql_date('InvoiceDate')}) AS DATE) AS month,
                  coalesce(lower(trim(Status)) = 'cancelled', false) AS gone
           FROM {sql_current('invoices')})
SELECT m.Id AS tenancy_id, m.month, (SELECT {sql_money('MonthlyRent')} FROM apartments p WHERE p.Id = m.ApartmentId) AS rent,
       (SELECT count(*) FROM i WHERE TenancyId = m.Id AND i.month = m.month AND gone) AS cancelled_invoices,
       (SELECT count(*) FROM i WHERE TenancyId = m.Id AND i.month IS NULL AND NOT gone) AS undated_invoices
FROM m WHERE NOT EXISTS (SELECT 1 FROM i WHERE TenancyId = m.Id AND i.month = m.month AND NOT gone)
"""
