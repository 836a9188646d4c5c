WITH
{staging}
p AS (SELECT CAST(sum(providers) AS BIGINT) AS providers FROM geo
      WHERE geo_level = 'National' AND code = '94010' AND place = 'O'),
a AS (SELECT 0.005 AS adoption UNION ALL SELECT 0.02)
SELECT CAST(adoption AS DOUBLE) AS adoption, providers, round_half(providers * 0.60 * adoption, 0) AS subscribers,
  round_half(providers * 0.60 * adoption * 299 * 12, 0) AS revenue
FROM a, p
