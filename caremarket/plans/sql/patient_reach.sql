WITH
{staging}
per AS (
  SELECT code, max(benes) AS peak, sum(services) AS services FROM geo
  WHERE geo_level = 'National' AND code IN ('94010', '94060', '94726', '94729') GROUP BY code
)
SELECT CAST(sum(peak) AS BIGINT) AS peak_benes, CAST(sum(services) AS DOUBLE) AS services,
  round_half(CAST(sum(services) AS DOUBLE) / nullif(sum(peak), 0), 2) AS density
FROM per
