WITH
{staging}
{copd}
v AS (SELECT (SELECT s FROM copd_share) * CAST(sum(services) AS DOUBLE) AS visits FROM geo
      WHERE geo_level = 'National' AND code IN ('99213', '99214')),
t AS (SELECT CAST(sum(services) AS DOUBLE) AS tests FROM geo
      WHERE geo_level = 'National' AND code = '94729' AND coalesce(place <> 'F', true)),
p AS (SELECT CAST(sum(peak) AS BIGINT) AS tested FROM (
        SELECT max(benes) AS peak FROM geo WHERE geo_level = 'National' AND code IN ('94010', '94060', '94726', '94729') GROUP BY code))
SELECT visits, tests, round_half(visits / nullif(tests, 0), 1) AS visits_per_test, tested,
  CAST(6200000 - tested AS BIGINT) AS untested, round_half(100.0 * (6200000 - tested) / 6200000, 1) AS untested_pct
FROM v, t, p
