WITH
{staging}
cap AS (SELECT dme_cap_months AS c FROM registry WHERE lower(condition_name) = 'copd'),
per AS (
  SELECT code, CAST(sum(months) AS DOUBLE) AS months, CAST(sum(claims) AS BIGINT) AS claims,
    CAST(sum(benes) AS BIGINT) AS benes, count(DISTINCT npi) AS referrers,
    CAST(sum(months * avg_allowed) AS DOUBLE) AS allowed, CAST(sum(months * avg_submitted) AS DOUBLE) AS submitted
  FROM dme WHERE code IN ('E0434', 'E1392') GROUP BY code
)
SELECT code, months, round_half(100.0 * months / sum(months) OVER (), 1) AS months_pct, claims, benes, referrers,
  allowed, submitted, round_half(submitted / nullif(allowed, 0), 2) AS markup,
  round_half(allowed / nullif(months, 0), 2) AS rate, round_half(12 * allowed / nullif(months, 0), 2) AS rate_12,
  round_half(cap.c * allowed / nullif(months, 0), 2) AS rate_cap
FROM per, cap
