WITH
{staging}
{fact}
per AS (SELECT source, CAST(sum(allowed) AS DOUBLE) AS allowed, CAST(sum(benes) AS BIGINT) AS benes FROM fact GROUP BY source)
SELECT source,
  CASE WHEN source LIKE '%DME%' THEN 'Home Equipment' WHEN source LIKE '%GEO%' THEN 'Physician Office'
       WHEN source LIKE '%HOSP%' THEN 'Hospital' ELSE 'Diagnostics' END AS setting,
  allowed, round_half(allowed / 1e9, 2) AS allowed_billions, benes
FROM per
