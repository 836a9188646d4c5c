WITH
{staging}
per AS (
  SELECT code, description, CAST(sum(services) AS DOUBLE) AS services, CAST(sum(benes) AS BIGINT) AS benes,
    CAST(avg(avg_allowed) AS DOUBLE) AS simple, CAST(sum(services * avg_allowed) AS DOUBLE) AS allowed
  FROM geo WHERE geo_level = 'National'
    AND code IN ('95810', '95811', 'G0398', 'G0399', 'G0400', '95800', '95806')
  GROUP BY code, description
)
SELECT code, description, services, benes, round_half(simple, 2) AS simple_rate,
  round_half(allowed / nullif(services, 0), 2) AS weighted_rate, allowed
FROM per
