WITH
{staging}
per AS (
  SELECT code, CAST(sum(services) AS DOUBLE) AS services, CAST(sum(services * avg_submitted) AS DOUBLE) AS submitted,
    CAST(sum(services * avg_allowed) AS DOUBLE) AS allowed
  FROM geo WHERE geo_level = 'National' AND code IN ('94010', '94060', '94726', '94729') GROUP BY code
)
SELECT code, round_half(submitted / nullif(services, 0), 2) AS submitted_rate,
  round_half(allowed / nullif(services, 0), 2) AS allowed_rate,
  round_half(submitted / nullif(allowed, 0), 2) AS markup, round_half(submitted - allowed, 2) AS friction
FROM per
