WITH
{staging}
asked AS (
  SELECT tenant_id, trim(condition_name) AS condition_name, coalesce(tier, 2) AS tier, upper(trim(hcpcs_range_start)) AS lo,
    upper(trim(hcpcs_range_end)) AS hi, list_transform(coalesce(hcpcs_codes, []), lambda x: upper(trim(x))) AS services,
    list_transform(coalesce(dme_codes, []), lambda x: upper(trim(x))) AS devices,
    list_transform(coalesce(apc_codes, []), lambda x: upper(trim(x))) AS apcs,
    list_transform(coalesce(drg_codes, []), lambda x: upper(trim(x))) AS drgs,
    row_number() OVER (PARTITION BY tenant_id, lower(trim(condition_name)) ORDER BY requested_at, request_id) AS n
  FROM tenant_conditions
),
claims AS (
  SELECT 1 AS source, code, benes, services, services * avg_allowed AS allowed, services * avg_payment AS payment
  FROM geo WHERE geo_level = 'State'
  UNION ALL SELECT 2, code, benes, months, months * avg_allowed, months * avg_payment FROM dme
  UNION ALL SELECT CASE setting WHEN 'OUTPATIENT' THEN 3 ELSE 4 END, code, benes, services, services * avg_allowed, services * avg_payment
  FROM hospital
),
per_code AS (SELECT source, code, sum(benes) AS benes, sum(services) AS services, sum(allowed) AS allowed, sum(payment) AS payment
             FROM claims GROUP BY source, code),
per AS (
  SELECT a.tenant_id, a.condition_name, CAST(a.tier AS BIGINT) AS tier, count(DISTINCT c.source) AS sources, CAST(sum(benes) AS BIGINT) AS benes,
    CAST(sum(c.services) AS DOUBLE) AS services, CAST(sum(allowed) AS DOUBLE) AS allowed, CAST(sum(payment) AS DOUBLE) AS payment
  FROM asked a LEFT JOIN per_code c
    ON c.source = 1 AND (c.code BETWEEN a.lo AND a.hi OR list_contains(a.services, c.code)) OR c.source = 2 AND list_contains(a.devices, c.code)
    OR c.source = 3 AND list_contains(a.apcs, c.code) OR c.source = 4 AND list_contains(a.drgs, c.code)
  WHERE a.n = 1 GROUP BY a.tenant_id, a.condition_name, a.tier
)
SELECT *, round_half(40.0 * benes / nullif(max(benes) OVER (PARTITION BY tenant_id), 0)
    + 40.0 * allowed / nullif(max(allowed) OVER (PARTITION BY tenant_id), 0) + 20 * (4 - tier), 1) AS score
FROM per
