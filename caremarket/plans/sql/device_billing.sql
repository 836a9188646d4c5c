WITH
{staging}
x AS (SELECT 1)
SELECT code, CAST(sum(months) AS DOUBLE) AS rentals, CAST(sum(benes) AS BIGINT) AS benes,
  CAST(sum(months * avg_submitted) AS DOUBLE) AS submitted,
  CAST(sum(months * avg_allowed) AS DOUBLE) AS allowed,
  CAST(sum(months * avg_payment) AS DOUBLE) AS payment
FROM dme WHERE code IN ('E0601', 'E0470', 'E0471')
GROUP BY code
