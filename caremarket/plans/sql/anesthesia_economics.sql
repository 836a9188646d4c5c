WITH
{staging}
{anesthesia}
j AS (
  SELECT g.code, g.services, g.benes, a.factor FROM geo g JOIN anes_state a ON g.state = a.state
  WHERE g.geo_level = 'State' AND g.code BETWEEN '00100' AND '01999'
)
SELECT code, CAST(sum(services) AS DOUBLE) AS volume, CAST(sum(benes) AS BIGINT) AS patients, avg(factor) AS mean_factor,
  round_half(CAST(sum(services) AS DOUBLE) * avg(factor), 2) AS cost
FROM j GROUP BY code
