WITH
{staging}
t AS (
  SELECT CAST(sum(months * avg_submitted) AS DOUBLE) AS submitted, CAST(sum(months * avg_allowed) AS DOUBLE) AS allowed,
    CAST(sum(months * avg_payment) AS DOUBLE) AS payment
  FROM dme WHERE code IN ('E0601', 'E0470', 'E0471')
)
SELECT submitted, allowed, payment, round_half(submitted - allowed, 2) AS friction,
  round_half(100.0 * allowed / nullif(submitted, 0), 1) AS allowed_pct
FROM t
