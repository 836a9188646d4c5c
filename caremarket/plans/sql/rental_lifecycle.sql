WITH
{staging}
r AS (SELECT CAST(avg(avg_allowed) AS DOUBLE) AS a, CAST(avg(avg_submitted) AS DOUBLE) AS s
      FROM dme WHERE code = 'E1392')
SELECT 'allowed_1' AS metric, round_half(a, 2) AS value FROM r UNION ALL
SELECT 'allowed_12', round_half(12 * a, 2) FROM r UNION ALL
SELECT 'allowed_36', round_half(36 * a, 2) FROM r UNION ALL
SELECT 'submitted_1', round_half(s, 2) FROM r UNION ALL
SELECT 'submitted_36', round_half(36 * s, 2) FROM r UNION ALL
SELECT 'friction_36', round_half(36 * (s - a), 2) FROM r
