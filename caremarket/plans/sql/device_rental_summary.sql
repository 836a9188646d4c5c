WITH
{staging}
per AS (
  SELECT code, CAST(sum(benes) AS BIGINT) AS benes, CAST(sum(months * avg_allowed) AS DOUBLE) AS allowed,
    round_half(CAST(sum(months * avg_allowed) AS DOUBLE) / nullif(CAST(sum(months) AS DOUBLE), 0), 2) AS weighted_rate
  FROM dme WHERE rental AND code IN ('E0601', 'E0470', 'E0471') GROUP BY code
)
SELECT code, benes, allowed, weighted_rate,
  CAST(CASE code WHEN 'E0601' THEN 671 WHEN 'E0470' THEN 1655 WHEN 'E0471' THEN 4008 END AS BIGINT) AS cap
FROM per
UNION ALL
SELECT NULL, CAST(sum(benes) AS BIGINT), sum(allowed), NULL, NULL FROM per
