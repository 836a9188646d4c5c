WITH
{staging}
per AS (
  SELECT state, CAST(sum(months) AS DOUBLE) AS months, CAST(sum(benes) AS BIGINT) AS benes,
    CAST(count(DISTINCT npi) AS BIGINT) AS referrers, CAST(sum(months * avg_allowed) AS DOUBLE) AS allowed,
    CAST(sum(months * avg_submitted) AS DOUBLE) AS submitted,
    CAST(coalesce(sum(CASE WHEN ruca_category = 'Rural' THEN months END), 0) AS DOUBLE) AS rural_months
  FROM dme WHERE code IN ('E0434', 'E1392') GROUP BY state
),
ranked AS (SELECT *, CAST(rank() OVER (ORDER BY allowed DESC NULLS LAST) AS INTEGER) AS rnk FROM per)
SELECT state, months, benes, referrers, allowed, submitted,
  round_half(allowed / nullif(months, 0), 2) AS weighted_rate,
  round_half(submitted / nullif(allowed, 0), 2) AS markup, rural_months,
  round_half(100.0 * rural_months / nullif(months, 0), 1) AS rural_pct,
  rnk AS rank, CAST(CASE WHEN rnk <= 4 THEN 1 WHEN rnk <= 10 THEN 2 ELSE 3 END AS INTEGER) AS tier
FROM ranked
