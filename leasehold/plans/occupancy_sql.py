"""Reference SQL for the occupancy and tenancy reports (DuckDB). The
overlapping-tenancy statement compares every pair of an apartment's
tenancies: the brute-force form of the ranked plan used in Spark."""

from leasehold.functions.sql import sql_date, sql_money, sql_money0

_ACTIVE = (f"({sql_date('TenancyFrom')} <= DATE '2024-06-30' AND "
           f"({sql_date('TenancyTo')} IS NULL OR {sql_date('TenancyTo')} >= DATE '2024-06-30'))")
_OCC = f"(SELECT DISTINCT ApartmentId AS occ FROM tenants WHERE {_ACTIVE} AND ApartmentId IS NOT NULL)"

OCCUPANCY_BY_BUILDING_SQL = f"""
SELECT a.BuildingId AS building_id, count(DISTINCT a.Id) AS units, count(DISTINCT o.occ) AS occupied,
       count(DISTINCT o.occ) / count(DISTINCT a.Id) AS occupancy_rate
FROM apartments a LEFT JOIN {_OCC} o ON o.occ = a.Id
GROUP BY a.BuildingId
"""

RENT_ROLL_BY_BUILDING_SQL = f"""
SELECT a.BuildingId AS building_id, count(*) AS units, sum({sql_money0('a.MonthlyRent')}) AS potential_rent,
       coalesce(sum(CASE WHEN o.occ IS NOT NULL THEN {sql_money0('a.MonthlyRent')} END), 0) AS let_rent,
       sum({sql_money0('a.MonthlyRent')})
         - coalesce(sum(CASE WHEN o.occ IS NOT NULL THEN {sql_money0('a.MonthlyRent')} END), 0) AS vacancy_loss
FROM (SELECT DISTINCT Id, BuildingId, MonthlyRent FROM apartments) a LEFT JOIN {_OCC} o ON o.occ = a.Id
GROUP BY a.BuildingId
"""

VACANT_APARTMENTS_SQL = f"""
WITH ends AS (SELECT ApartmentId, max({sql_date('TenancyTo')}) AS last_end FROM tenants
              WHERE {sql_date('TenancyTo')} <= DATE '2024-06-30' GROUP BY ApartmentId)
SELECT a.Id AS apartment_id, a.BuildingId AS building_id, a.ApartmentNumber AS apartment_number,
       {sql_money('a.MonthlyRent')} AS monthly_rent, e.last_end,
       CAST(DATE '2024-06-30' - e.last_end AS INTEGER) AS days_vacant
FROM apartments a LEFT JOIN ends e ON e.ApartmentId = a.Id
WHERE a.Id NOT IN (SELECT occ FROM {_OCC})
"""

DEPOSIT_HELD_BY_BUILDING_SQL = f"""
SELECT a.BuildingId AS building_id, count(*) AS active_tenancies,
       coalesce(sum({sql_money0('a.Deposit')}), 0) AS deposits
FROM tenants t LEFT JOIN apartments a ON a.Id = t.ApartmentId
WHERE {_ACTIVE.replace('TenancyFrom', 't.TenancyFrom').replace('TenancyTo', 't.TenancyTo')}
GROUP BY a.BuildingId
"""

OVERLAPPING_TENANCIES_SQL = f"""
WITH p AS (SELECT Id, ApartmentId, {sql_date('TenancyFrom')} AS s, {sql_date('TenancyTo')} AS e
           FROM tenants WHERE ApartmentId IS NOT NULL AND {sql_date('TenancyFrom')} IS NOT NULL)
SELECT a.ApartmentId AS apartment_id, a.Id AS tenancy_a, b.Id AS tenancy_b,
       greatest(a.s, b.s) AS overlap_start,
       CASE WHEN a.e IS NULL THEN b.e WHEN b.e IS NULL THEN a.e ELSE least(a.e, b.e) END AS overlap_end
FROM p a JOIN p b ON a.ApartmentId = b.ApartmentId AND a.Id < b.Id
WHERE a.s <= coalesce(b.e, DATE '9999-12-31') AND b.s <= coalesce(a.e, DATE '9999-12-31')
"""

TENANCY_LENGTH_BY_TYPE_SQL = f"""
WITH e AS (SELECT ApartmentId, {sql_date('TenancyTo')} - {sql_date('TenancyFrom')} AS days FROM tenants
           WHERE {sql_date('TenancyTo')} >= {sql_date('TenancyFrom')})
SELECT a.ApartmentTypeId AS apartment_type_id, count(*) AS ended_tenancies, avg(days) AS avg_days,
       CAST(max(days) AS INTEGER) AS max_days
FROM e LEFT JOIN apartments a ON a.Id = e.ApartmentId
GROUP BY a.ApartmentTypeId
"""

TURNOVER_BY_BUILDING_SQL = f"""
WITH x AS (SELECT a.BuildingId AS building_id, CAST(year({sql_date('x.EffectiveDate')}) AS INTEGER) AS year
           FROM tenancy_exits x LEFT JOIN tenants t ON t.Id = x.TenancyId LEFT JOIN apartments a ON a.Id = t.ApartmentId
           WHERE coalesce(lower(trim(x.Status)), '') <> 'cancelled' AND {sql_date('x.EffectiveDate')} IS NOT NULL),
u AS (SELECT BuildingId, count(DISTINCT Id) AS units FROM apartments GROUP BY BuildingId)
SELECT x.building_id, x.year, count(*) AS exits, coalesce(max(u.units), 0) AS units,
       CASE WHEN coalesce(max(u.units), 0) > 0 THEN count(*) / max(u.units) END AS turnover_rate
FROM x LEFT JOIN u ON u.BuildingId = x.building_id
GROUP BY x.building_id, x.year
"""

SHARED_ELECTRICITY_METERS_SQL = """
SELECT trim(ElectricityMeterNo) AS meter_no, count(DISTINCT Id) AS apartment_count,
       list_sort(list(DISTINCT Id)) AS apartment_ids, count(DISTINCT BuildingId) AS building_count
FROM apartments WHERE trim(ElectricityMeterNo) <> ''
GROUP BY 1 HAVING count(DISTINCT Id) >= 2
"""
