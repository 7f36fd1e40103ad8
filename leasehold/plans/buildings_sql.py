"""Reference SQL for building billing and utilities (DuckDB)."""

from leasehold.functions.sql import sql_current, sql_date, sql_money, sql_money0, sql_month

_LINES = f"""(SELECT DISTINCT l.*, {sql_date('i.InvoiceDate')} AS invoice_date, a.BuildingId AS building_id,
         a.ApartmentTypeId AS apartment_type_id
  FROM invoice_items l
  JOIN {sql_current('invoices')} i ON i.Id = l.InvoiceId
  LEFT JOIN apartments a ON a.Id = i.ApartmentId
  WHERE coalesce(lower(trim(i.Status)), '') <> 'cancelled' AND {sql_date('i.InvoiceDate')} IS NOT NULL)"""

MONTHLY_BILLING_BY_BUILDING_SQL = f"""
SELECT building_id, {sql_month('invoice_date')} AS month, nullif(lower(trim(Item)), '') AS item,
       coalesce(sum({sql_money('Amount')}), 0) AS amount, count(DISTINCT InvoiceId) AS invoice_count
FROM {_LINES} GROUP BY 1, 2, 3
"""

BILLING_ROLLUP_SQL = f"""
WITH l AS (SELECT building_id, apartment_type_id, CAST(year(invoice_date) AS INTEGER) AS year,
                  {sql_money('Amount')} AS amount FROM {_LINES})
SELECT 'detail' AS level, building_id, apartment_type_id, year, coalesce(sum(amount), 0) AS billed
FROM l GROUP BY 2, 3, 4
UNION ALL
SELECT 'building', building_id, NULL, NULL, coalesce(sum(amount), 0) FROM l GROUP BY 2
UNION ALL
SELECT 'total', NULL, NULL, NULL, coalesce(sum(amount), 0) FROM l
"""

_NORM = "upper(trim(regexp_replace({x}, '\\s+', ' ', 'g')))"

UTILITY_CHARGES_BY_BUILDING_SQL = f"""
SELECT coalesce(nullif({_NORM.format(x='BuildingName')}, ''), 'UNKNOWN') AS building_name,
       CAST(date_trunc('month', extract_date) - INTERVAL 1 MONTH AS DATE) AS bill_month,
       count(*) AS bills, sum({sql_money0('Water')}) AS water, sum({sql_money0('Electricity')}) AS electricity,
       sum({sql_money0('Garbage')}) AS garbage, sum({sql_money0('Others')}) AS others
FROM (SELECT DISTINCT * FROM utility_bills) WHERE coalesce(lower(trim(Status)), '') <> 'cancelled'
GROUP BY 1, 2
"""

BUILDING_NAME_MATCHING_SQL = f"""
WITH n AS (SELECT BuildingName AS raw_name, count(*) AS bill_rows FROM utility_bills GROUP BY 1),
b AS (SELECT {_NORM.format(x='BuildingName')} AS norm, list_sort(list(DISTINCT Id)) AS ids FROM buildings GROUP BY 1)
SELECT n.raw_name, n.bill_rows, coalesce(b.ids, []) AS building_ids
FROM n LEFT JOIN b ON b.norm = {_NORM.format(x='n.raw_name')}
"""
