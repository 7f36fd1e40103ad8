"""Reference SQL for the utility charge reports (DuckDB)."""

from leasehold.functions.sql import sql_current, sql_date, sql_label, sql_money, sql_money0, sql_month

UTILITY_BILLING_GAPS_SQL = f"""
WITH b AS (SELECT DISTINCT * FROM utility_bills WHERE coalesce({sql_label('Status')}, '') <> 'cancelled'),
     m AS (SELECT TenantId AS tenancy_id, {sql_month("extract_date - INTERVAL 1 MONTH")} AS month, charge, {sql_money0('amount')} AS metered
           FROM (SELECT *, 'water' AS charge, Water AS amount FROM b UNION ALL SELECT *, 'electricity', Electricity FROM b
                 UNION ALL SELECT *, 'garbage', Garbage FROM b)),
     i AS (SELECT TenancyId AS tenancy_id, {sql_month(sql_date('InvoiceDate'))} AS month, {sql_label('Item')} AS charge,
                  {sql_money0('Amount')} AS invoiced
           FROM (SELECT DISTINCT * FROM invoice_items) l JOIN {sql_current('invoices')} v ON l.InvoiceId = v.Id
           WHERE coalesce({sql_label('v.Status')}, '') <> 'cancelled' AND {sql_label('Item')} IN ('water', 'electricity', 'garbage')),
     s AS (SELECT tenancy_id, month, charge, sum(metered) AS metered, sum(invoiced) AS invoiced
           FROM (SELECT *, 0 AS invoiced FROM m UNION ALL SELECT tenancy_id, month, charge, 0, invoiced FROM i)
           WHERE tenancy_id IS NOT NULL AND month IS NOT NULL GROUP BY 1, 2, 3)
SELECT *, metered - invoiced AS difference FROM s WHERE metered <> invoiced
"""

UNUSUAL_UTILITY_BILLS_SQL = f"""
WITH b AS (SELECT DISTINCT * FROM utility_bills WHERE TenantId IS NOT NULL AND coalesce({sql_label('Status')}, '') <> 'cancelled'),
     a AS (SELECT Id, charge, TenantId, extract_date, {sql_money('amount')} AS amount
           FROM (SELECT *, 'water' AS charge, Water AS amount FROM b UNION ALL SELECT *, 'electricity', Electricity FROM b)),
     h AS (SELECT *, list_sort(list(amount) OVER (PARTITION BY TenantId, charge ORDER BY extract_date, Id
                                                  ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)) AS last_six
           FROM a WHERE amount > 0)
SELECT Id AS bill_id, charge, TenantId AS tenancy_id, extract_date, amount, CAST(last_six[3] + last_six[4] AS DOUBLE) / 2 AS usual
FROM h WHERE len(last_six) = 6 AND 2 * amount > 3 * (last_six[3] + last_six[4])
"""
