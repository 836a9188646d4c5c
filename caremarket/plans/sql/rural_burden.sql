WITH
{staging}
done AS (SELECT 1)
SELECT state, CAST(sum(months) AS DOUBLE) AS months, CAST(sum(months * avg_allowed) AS DOUBLE) AS allowed,
  count(DISTINCT npi) AS referrers, coalesce(state IN ('TN', 'KY', 'MS', 'WV'), false) AS high_burden
FROM dme WHERE code IN ('E0434', 'E1392') AND ruca_category = 'Rural' GROUP BY state
