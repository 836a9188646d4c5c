WITH
{staging}
r AS (
  SELECT
    (SELECT round_half(avg(CAST(avg_allowed AS DOUBLE)), 2) FROM geo WHERE geo_level = 'National' AND code = '94060' AND place = 'O') AS r94060,
    (SELECT round_half(avg(CAST(avg_allowed AS DOUBLE)), 2) FROM geo WHERE geo_level = 'National' AND code = '99213' AND place = 'O') AS r99213,
    (SELECT round_half(avg(CAST(avg_allowed AS DOUBLE)), 2) FROM geo WHERE geo_level = 'National' AND code = '99214' AND place = 'O') AS r99214,
    (SELECT round_half(avg(CAST(avg_allowed AS DOUBLE)), 2) FROM dme WHERE code = 'E1392') AS rox
),
parts AS (SELECT 99 + r94060 + r99214 AS once, 2.2 * r99213 + r99214 AS yearly, 12 * rox AS oxygen FROM r)
SELECT round_half(once + yearly + oxygen, 0) AS year_1, round_half(yearly + oxygen, 0) AS later_year,
  round_half(once + yearly + oxygen + 2 * (yearly + oxygen), 0) AS month_36,
  round_half(once + yearly + 2 * yearly, 0) AS month_36_no_oxygen
FROM parts
