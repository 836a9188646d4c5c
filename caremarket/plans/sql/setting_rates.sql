WITH
{staging}
done AS (SELECT 1)
SELECT code, place, round_half(CAST(avg_allowed AS DOUBLE), 2) AS allowed_rate,
  round_half(CAST(avg_submitted AS DOUBLE), 2) AS submitted_rate,
  round_half(CAST(avg_submitted AS DOUBLE) / nullif(CAST(avg_allowed AS DOUBLE), 0), 2) AS markup
FROM geo WHERE geo_level = 'National' AND code IN ('94010', '94060', '94726', '94729')
