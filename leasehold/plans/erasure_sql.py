"""Reference SQL for the report on erased personal details (DuckDB)."""

from leasehold.functions.sql import sql_date, sql_label

_PERSONAL = ("coalesce(FirstName, OtherNames, PhoneNumber, EmailAddress, IdentificationNumber, NextOfKinName, NextOfKinPhone, "
             "NextOfKinEmail)")


def _account_rows(table: str, tenancy: str) -> str:
    return f"""SELECT '{table}', count(*), count(*) FILTER (WHERE IdNumber IS NOT NULL AND (
      coalesce({tenancy} IN (SELECT Id FROM gone), false)
      OR coalesce({sql_label('IdNumber')} IN (SELECT number FROM gone WHERE number IS NOT NULL), false))), 0 FROM {table}"""


ERASE_FORMER_TENANTS_SQL = f"""
WITH t AS (SELECT *, {sql_label('IdentificationNumber')} AS number,
                  coalesce({sql_date('TenancyTo')} < DATE '2021-07-01', false) AS has_left FROM tenants),
     gone AS (SELECT * FROM t WHERE has_left AND (number IS NULL OR number NOT IN (
                SELECT number FROM t WHERE NOT has_left AND number IS NOT NULL)))
SELECT 'tenants' AS table_name, (SELECT count(*) FROM tenants) AS row_count,
       (SELECT count(*) FROM gone WHERE {_PERSONAL} IS NOT NULL) AS cleared_rows, 0 AS removed_rows
UNION ALL {_account_rows('invoices', 'TenancyId')}
UNION ALL {_account_rows('receipts', 'TenancyId')}
UNION ALL {_account_rows('utility_bills', 'TenantId')}
UNION ALL SELECT 'tenancy_documents', count(*) FILTER (WHERE NOT gone), 0, count(*) FILTER (WHERE gone)
FROM (SELECT coalesce(TenantId IN (SELECT Id FROM gone), false) AS gone FROM tenancy_documents)
"""
