WITH
{staging}
per AS (
  SELECT specialty, CAST(sum(months) AS DOUBLE) AS months, CAST(sum(months * avg_allowed) AS DOUBLE) AS allowed,
    count(DISTINCT npi) AS referrers
  FROM dme WHERE code IN ('E0434', 'E1392') GROUP BY specialty
),
tot AS (SELECT sum(allowed) AS a FROM per)
SELECT specialty, months, allowed, round_half(100.0 * allowed / nullif(tot.a, 0), 2) AS share_pct, referrers,
  CAST(rank() OVER (ORDER BY allowed DESC NULLS LAST) AS INTEGER) AS rank, CASE
    WHEN specialty IN ('Pulmonary Disease', 'Internal Medicine', 'Family Practice') THEN 'PRIMARY B2B'
    WHEN specialty = 'Nurse Practitioner' THEN 'KEY CHANNEL' WHEN specialty = 'Sleep Medicine' THEN 'STRATEGIC BRIDGE'
    ELSE 'SECONDARY' END AS label
FROM per, tot WHERE specialty IS NOT NULL
