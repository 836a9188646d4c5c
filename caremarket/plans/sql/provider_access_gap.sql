WITH
{staging}
per AS (
  SELECT state, CAST(sum(services) AS DOUBLE) AS services, CAST(sum(providers) AS BIGINT) AS providers
  FROM geo WHERE geo_level = 'State' AND code IN ('94010', '94060', '94726', '94729') GROUP BY state
)
SELECT state, providers, services, round_half(services / nullif(providers, 0), 1) AS services_per_provider,
  CASE WHEN providers < 30 THEN 'Critical' WHEN providers < 100 THEN 'High' WHEN providers < 250 THEN 'Moderate'
       ELSE 'Adequate' END AS band
FROM per WHERE services IS NOT NULL AND providers IS NOT NULL
