WITH
{staging}
per AS (
  SELECT specialty, count(DISTINCT npi) AS referrers, CAST(sum(months) AS DOUBLE) AS services,
    CAST(sum(months * avg_allowed) AS DOUBLE) AS allowed
  FROM dme WHERE code IN ('E0601', 'E0470', 'E0471') GROUP BY specialty
)
SELECT specialty, referrers, services, allowed,
  round_half(100.0 * allowed / nullif((SELECT sum(allowed) FROM per), 0), 1) AS share
FROM per
