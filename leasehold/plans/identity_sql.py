"""Reference SQL for shared identity numbers (DuckDB)."""

SHARED_IDENTITY_NUMBERS_SQL = """
SELECT upper(trim(IdentificationNumber)) AS identification_number, count(DISTINCT Id) AS tenancy_count,
       list_sort(list(DISTINCT Id)) AS tenancy_ids
FROM tenants WHERE upper(trim(IdentificationNumber)) <> ''
GROUP BY 1 HAVING count(DISTINCT Id) >= 2
"""
