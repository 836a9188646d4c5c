WITH
{staging}
per AS (
  SELECT state, CAST(coalesce(sum(CASE WHEN code = '99213' THEN services END), 0) AS DOUBLE) AS s13,
    CAST(coalesce(sum(CASE WHEN code = '99214' THEN services END), 0) AS DOUBLE) AS s14,
    CAST(sum(services * avg_allowed) AS DOUBLE) AS allowed
  FROM geo WHERE geo_level = 'State' AND code IN ('99213', '99214') GROUP BY state
)
SELECT state, s13, s14, s13 + s14 AS total, round_half(100.0 * s14 / nullif(s13 + s14, 0), 1) AS pct_99214, allowed,
  CAST(rank() OVER (ORDER BY allowed DESC NULLS LAST) AS INTEGER) AS rank,
  CASE WHEN s13 + s14 > 1000000 THEN
    CASE WHEN 100.0 * s14 / nullif(s13 + s14, 0) >= 62 THEN 'High'
         WHEN 100.0 * s14 / nullif(s13 + s14, 0) >= 60 THEN 'Strong' ELSE 'Standard' END END AS priority
FROM per
