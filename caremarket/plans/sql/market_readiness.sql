WITH
{staging}
per AS (
  SELECT state, CAST(sum(services) AS DOUBLE) AS services,
    CAST(coalesce(sum(CASE WHEN coalesce(place <> 'F', true) THEN services END), 0) AS DOUBLE) AS office
  FROM geo WHERE geo_level = 'State' AND code IN ('94010', '94060', '94726', '94729') GROUP BY state
)
SELECT state, services, round_half(100.0 * office / nullif(services, 0), 1) AS office_pct,
  CASE WHEN 100.0 * office / services >= 80 THEN 'Highest' WHEN 100.0 * office / services >= 70 THEN 'High'
       WHEN 100.0 * office / services >= 60 THEN 'Moderate' ELSE 'Transitioning' END AS readiness
FROM per WHERE services > 1000
