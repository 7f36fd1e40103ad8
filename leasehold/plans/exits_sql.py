"""Reference SQL for the move-out reports (DuckDB)."""

from leasehold.functions.sql import sql_date, sql_money, sql_money0, sql_month

EXIT_REFUND_SUMMARY_SQL = f"""
SELECT {sql_month(sql_date('EffectiveDate'))} AS month, count(*) AS exits,
       sum({sql_money0('DepositPayable')}) AS deposit_payable, sum({sql_money0('Charges')}) AS charges,
       sum({sql_money0('NetRefundable')}) AS net_refundable,
       count(*) FILTER (WHERE lower(trim(Status)) = 'paid') AS paid_count
FROM tenancy_exits
WHERE coalesce(lower(trim(Status)), '') <> 'cancelled' AND {sql_date('EffectiveDate')} IS NOT NULL
GROUP BY 1
"""

EXIT_REFUND_MISMATCHES_SQL = f"""
SELECT Id AS exit_id, TenancyId AS tenancy_id, {sql_money('DepositPayable')} AS deposit_payable,
       {sql_money0('Charges')} AS charges, {sql_money('NetRefundable')} AS net_refundable,
       {sql_money('NetRefundable')} - ({sql_money('DepositPayable')} - {sql_money0('Charges')}) AS difference
FROM tenancy_exits
WHERE {sql_money('DepositPayable')} IS NOT NULL AND {sql_money('NetRefundable')} IS NOT NULL
  AND {sql_money('NetRefundable')} <> {sql_money('DepositPayable')} - {sql_money0('Charges')}
"""

EXIT_DEPOSIT_MISMATCHES_SQL = f"""
WITH x AS (SELECT e.Id AS exit_id, e.TenancyId AS tenancy_id, t.ApartmentId AS apartment_id,
                  {sql_money('e.DepositPayable')} AS deposit_payable, {sql_money('a.Deposit')} AS deposit_held,
                  CASE WHEN a.Id IS NULL THEN 'unknown_apartment'
                       WHEN {sql_money('e.DepositPayable')} = {sql_money('a.Deposit')} THEN NULL
                       ELSE 'deposit_differs' END AS issue
           FROM tenancy_exits e LEFT JOIN tenants t ON t.Id = e.TenancyId LEFT JOIN apartments a ON a.Id = t.ApartmentId
           WHERE coalesce(lower(trim(e.Status)), '') <> 'cancelled')
SELECT * FROM x WHERE issue IS NOT NULL
"""
