WITH
{staging}
k AS (
  SELECT CAST(sum(months) AS DOUBLE) AS months, CAST(sum(claims) AS BIGINT) AS claims,
    CAST(sum(benes) AS BIGINT) AS benes, CAST(count(DISTINCT npi) AS BIGINT) AS referrers,
    CAST(sum(months * avg_allowed) AS DOUBLE) AS allowed, CAST(sum(months * avg_submitted) AS DOUBLE) AS submitted,
    CAST(sum(months * avg_payment) AS DOUBLE) AS payment
  FROM dme WHERE code IN ('E0434', 'E1392')
)
SELECT months, claims, benes, referrers, allowed, submitted, payment,
  round_half(submitted / nullif(allowed, 0), 2) AS markup,
  round_half(submitted - allowed, 2) AS friction,
  round_half(allowed / nullif(months, 0), 2) AS weighted_rate
FROM k
