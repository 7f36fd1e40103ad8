"""Reference SQL for the service request reports (DuckDB)."""

from leasehold.functions.sql import sql_date

REPEAT_SERVICE_REQUESTS_SQL = f"""
WITH r AS (SELECT TenantId AS tenancy_id, coalesce(nullif(lower(trim(Category)), ''), 'unknown') AS category,
                  {sql_date('ReportedDate')} AS day, coalesce(lower(trim(Status)) IN ('resolved', 'rejected'), false) AS closed, Id
           FROM (SELECT DISTINCT * FROM service_requests)),
     g AS (SELECT *, day - lag(day) OVER w AS gap FROM r WHERE tenancy_id IS NOT NULL AND day IS NOT NULL
           WINDOW w AS (PARTITION BY tenancy_id, category ORDER BY day, Id)),
     e AS (SELECT *, sum(CASE WHEN gap <= 30 THEN 0 ELSE 1 END) OVER (PARTITION BY tenancy_id, category ORDER BY day, Id) AS episode
           FROM g)
SELECT tenancy_id, category, episode, min(day) AS first_date, max(day) AS last_date, count(*) AS requests,
       sum(CASE WHEN closed THEN 0 ELSE 1 END) AS unresolved, max(CASE WHEN gap > 30 THEN gap END) AS quiet_days
FROM e GROUP BY 1, 2, 3
"""
