WITH
{staging}
per AS (
  SELECT state, CAST(sum(services) AS DOUBLE) AS services, CAST(sum(benes) AS BIGINT) AS benes,
    CAST(sum(providers) AS BIGINT) AS providers,
    CAST(sum(services * avg_allowed) AS DOUBLE) AS allowed,
    CAST(sum(services * avg_submitted) AS DOUBLE) AS submitted,
    CAST(coalesce(sum(CASE WHEN coalesce(place <> 'F', true) THEN services END), 0) AS DOUBLE) AS office
  FROM geo WHERE geo_level = 'State' AND code IN ('94010', '94060', '94726', '94729')
  GROUP BY state
)
SELECT state, services, benes, providers, allowed, submitted,
  round_half(allowed / nullif(services, 0), 2) AS weighted_rate,
  round_half(submitted / nullif(allowed, 0), 2) AS markup,
  round_half(100.0 * office / nullif(services, 0), 1) AS office_pct,
  CAST(rank() OVER (ORDER BY allowed DESC NULLS LAST) AS INTEGER) AS rank
FROM per
