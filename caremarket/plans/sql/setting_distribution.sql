WITH
{staging}
per AS (
  SELECT CASE WHEN place = 'F' THEN 'Facility' ELSE 'Office' END AS setting,
    CAST(sum(services) AS DOUBLE) AS services, CAST(sum(services * avg_allowed) AS DOUBLE) AS allowed,
    CAST(sum(benes) AS BIGINT) AS benes
  FROM geo WHERE geo_level = 'National' AND code IN ('94010', '94060', '94726', '94729') GROUP BY 1
)
SELECT setting, services, round_half(100.0 * services / sum(services) OVER (), 1) AS services_pct,
  allowed, round_half(100.0 * allowed / sum(allowed) OVER (), 1) AS allowed_pct, benes,
  round_half(allowed / nullif(services, 0), 2) AS weighted_rate
FROM per
