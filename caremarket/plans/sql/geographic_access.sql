WITH
{staging}
per AS (
  SELECT coalesce(ruca_category, 'Unknown') AS ruca_category, CAST(count(DISTINCT npi) AS BIGINT) AS referrers,
    CAST(sum(months) AS DOUBLE) AS services, CAST(sum(months * avg_allowed) AS DOUBLE) AS allowed
  FROM dme WHERE code IN ('E0601', 'E0470', 'E0471') GROUP BY 1
)
SELECT ruca_category, referrers, services, allowed, round_half(100.0 * allowed / sum(allowed) OVER (), 1) AS share,
  round_half(allowed / nullif(services, 0), 2) AS weighted_rate
FROM per
