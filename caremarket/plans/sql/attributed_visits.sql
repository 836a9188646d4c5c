WITH
{staging}
share AS (SELECT em_share_pct AS s FROM registry WHERE lower(condition_name) = 'copd'),
visits AS (
  SELECT sum(services) AS services, sum(services * avg_allowed) AS allowed FROM geo
  WHERE geo_level = 'National' AND code IN ('99213', '99214')
),
tests AS (
  SELECT sum(services * avg_allowed) AS allowed FROM geo WHERE geo_level = 'National' AND code IN ('94010', '94060', '94726', '94729')
)
SELECT share.s AS share, share.s * CAST(visits.services AS DOUBLE) AS visits, share.s * CAST(visits.allowed AS DOUBLE) AS allowed,
  round_half(CAST(visits.allowed AS DOUBLE) / nullif(CAST(tests.allowed AS DOUBLE), 0), 1) AS ratio
FROM share, visits, tests
