WITH
{staging}
o AS (SELECT * FROM dme WHERE code IN ('E0434', 'E1392')),
whole AS (
  SELECT sum(months) AS m, count(DISTINCT npi) AS r, sum(months * avg_allowed) AS a FROM o
),
per AS (
  SELECT ruca_category, CAST(sum(months) AS DOUBLE) AS months, CAST(count(DISTINCT npi) AS BIGINT) AS referrers,
    CAST(sum(months * avg_allowed) AS DOUBLE) AS allowed, CAST(sum(benes) AS BIGINT) AS benes
  FROM o WHERE ruca_category IS NOT NULL GROUP BY ruca_category
)
SELECT ruca_category, months, round_half(100.0 * months / whole.m, 1) AS months_pct, referrers,
  round_half(100.0 * referrers / whole.r, 1) AS referrers_pct, allowed,
  round_half(100.0 * allowed / whole.a, 1) AS allowed_pct, benes
FROM per, whole
