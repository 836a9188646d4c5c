-- Shared COPD study steps, pasted after {staging}: the three market layers
-- (lung tests, attributed office visits, oxygen equipment), unrounded.
copd_share AS (SELECT (SELECT em_share_pct FROM registry WHERE lower(condition_name) = 'copd') AS s),
copd_layers AS (
  SELECT 'Diagnostics' AS layer, CAST(sum(services * avg_allowed) AS DOUBLE) AS allowed,
    CAST(sum(services * avg_submitted) AS DOUBLE) AS submitted
  FROM geo WHERE geo_level = 'National' AND code IN ('94010', '94060', '94726', '94729')
  UNION ALL
  SELECT 'Office Visits',
    (SELECT s FROM copd_share) * CAST(sum(services * avg_allowed) AS DOUBLE),
    (SELECT s FROM copd_share) * CAST(sum(services * avg_submitted) AS DOUBLE)
  FROM geo WHERE geo_level = 'National' AND code IN ('99213', '99214')
  UNION ALL
  SELECT 'Equipment', CAST(sum(months * avg_allowed) AS DOUBLE), CAST(sum(months * avg_submitted) AS DOUBLE)
  FROM dme WHERE code IN ('E0434', 'E1392')
),
