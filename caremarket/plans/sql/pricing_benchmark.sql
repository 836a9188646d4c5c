WITH
{staging}
picks AS (SELECT '94010' AS code, 'F' AS place UNION ALL SELECT '94010', 'O' UNION ALL SELECT '94060', 'O'),
rates AS (
  SELECT k.code || '-' || k.place AS benchmark,
    round_half(avg(CAST(g.avg_allowed AS DOUBLE)), 2) AS allowed_rate,
    round_half(avg(CAST(g.avg_submitted AS DOUBLE)), 2) AS submitted_rate
  FROM picks k LEFT JOIN geo g ON g.geo_level = 'National' AND g.code = k.code AND g.place = k.place
  GROUP BY k.code, k.place
)
SELECT benchmark, allowed_rate, submitted_rate, round_half(submitted_rate / nullif(allowed_rate, 0), 2) AS markup FROM rates
UNION ALL SELECT 'Fixed price', 99.0, 99.0, 1.0
