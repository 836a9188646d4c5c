WITH
{staging}
{fact}
{specialty}
per AS (
  SELECT condition_name, code, source, CAST(sum(benes) AS BIGINT) AS benes,
    CAST(sum(services) AS DOUBLE) AS services, CAST(sum(allowed) AS DOUBLE) AS allowed
  FROM fact GROUP BY condition_name, code, source
)
SELECT p.condition_name, p.code, p.source,
  CASE WHEN s.code IS NULL THEN 'Inpatient DRG ' || p.code ELSE s.description END AS description,
  CASE WHEN s.code IS NULL THEN 'Hospital Inpatient' ELSE s.category END AS category,
  p.benes, p.services, p.allowed, round_half(p.allowed / nullif(p.services, 0), 2) AS weighted_rate
FROM per p LEFT JOIN signals s ON p.code = s.code
