WITH
{staging}
tests AS (
  SELECT state, CAST(sum(services * avg_allowed) AS DOUBLE) AS allowed FROM geo
  WHERE geo_level = 'State' AND code IN ('94010', '94060', '94726', '94729') GROUP BY state
),
oxygen AS (
  SELECT state, CAST(sum(months * avg_allowed) AS DOUBLE) AS allowed FROM dme
  WHERE code IN ('E0434', 'E1392') GROUP BY state
),
ranked AS (
  SELECT 'Tests' AS variant, 10 AS k, allowed,
    row_number() OVER (ORDER BY allowed DESC NULLS LAST, state ASC NULLS LAST) AS rn FROM tests
  UNION ALL
  SELECT 'Oxygen', 5, allowed, row_number() OVER (ORDER BY allowed DESC NULLS LAST, state ASC NULLS LAST) FROM oxygen
),
agg AS (
  SELECT variant, k, sum(CASE WHEN rn <= k THEN allowed END) AS top_allowed, sum(allowed) AS total_allowed
  FROM ranked GROUP BY variant, k
)
SELECT variant, CAST(k AS INTEGER) AS k, top_allowed, total_allowed,
  round_half(100.0 * top_allowed / nullif(total_allowed, 0), 1) AS share_pct,
  round_half(top_allowed / 1e6, 2) AS top_millions
FROM agg
