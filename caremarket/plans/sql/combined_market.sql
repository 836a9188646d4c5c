WITH
{staging}
seg AS (
  SELECT 'Diagnostics' AS segment, CAST(sum(services * avg_allowed) AS DOUBLE) AS allowed,
    CAST(coalesce(sum(benes), 0) AS BIGINT) AS benes, CAST(sum(services) AS DOUBLE) AS services
  FROM geo WHERE geo_level = 'National' AND code IN ('95810', '95811', 'G0398', 'G0399', 'G0400', '95800', '95806')
  UNION ALL
  SELECT code, CAST(sum(months * avg_allowed) AS DOUBLE), CAST(coalesce(sum(benes), 0) AS BIGINT), CAST(sum(months) AS DOUBLE)
  FROM dme WHERE code IN ('E0601', 'E0470', 'E0471') GROUP BY code
),
allseg AS (
  SELECT * FROM seg
  UNION ALL SELECT 'Total', sum(allowed), CAST(sum(benes) AS BIGINT), sum(services) FROM seg
)
SELECT segment, allowed, benes, services,
  round_half(100.0 * allowed / nullif((SELECT sum(allowed) FROM seg), 0), 1) AS share
FROM allseg
