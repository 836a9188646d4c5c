WITH
{staging}
tests AS (
  SELECT state, rank() OVER (ORDER BY a DESC NULLS LAST) AS rk FROM (
    SELECT state, CAST(sum(services * avg_allowed) AS DOUBLE) AS a FROM geo
    WHERE geo_level = 'State' AND code IN ('94010', '94060', '94726', '94729') GROUP BY state)
),
visits AS (
  SELECT state, rank() OVER (ORDER BY a DESC NULLS LAST) AS rk FROM (
    SELECT state, CAST(sum(services * avg_allowed) AS DOUBLE) AS a FROM geo
    WHERE geo_level = 'State' AND code IN ('99213', '99214') GROUP BY state)
),
oxygen AS (
  SELECT state, rank() OVER (ORDER BY a DESC NULLS LAST) AS rk FROM (
    SELECT state, CAST(sum(months * avg_allowed) AS DOUBLE) AS a FROM dme
    WHERE code IN ('E0434', 'E1392') GROUP BY state)
),
j AS (
  SELECT t.state, CAST(t.rk AS INTEGER) AS rank_tests, CAST(coalesce(v.rk, 99) AS INTEGER) AS rank_visits,
    CAST(coalesce(o.rk, 99) AS INTEGER) AS rank_oxygen
  FROM tests t LEFT JOIN visits v ON t.state = v.state LEFT JOIN oxygen o ON t.state = o.state
)
SELECT state, rank_tests, rank_visits, rank_oxygen, rank_tests + rank_visits + rank_oxygen AS total,
  CAST(CASE WHEN rank_tests + rank_visits + rank_oxygen <= 12 THEN 1
            WHEN rank_tests + rank_visits + rank_oxygen <= 25 THEN 2 ELSE 3 END AS INTEGER) AS tier
FROM j
