WITH
{staging}
{prior}
now AS (
  SELECT r.condition_name, sum(g.benes) AS benes, sum(g.services * g.avg_allowed) AS allowed
  FROM geo g JOIN registry r ON g.code BETWEEN r.range_start AND r.range_end OR list_contains(r.exact_codes, g.code)
  WHERE g.geo_level = 'State' GROUP BY r.condition_name
),
earlier AS (
  SELECT r.condition_name, sum(g.benes) AS prior_benes
  FROM geo_prior g JOIN registry r ON g.code BETWEEN r.range_start AND r.range_end OR list_contains(r.exact_codes, g.code)
  WHERE g.geo_level = 'State' GROUP BY r.condition_name
),
per AS (
  SELECT r.condition_name, CAST(r.tier AS BIGINT) AS tier, CAST(prior_benes AS BIGINT) AS prior_benes, CAST(benes AS BIGINT) AS benes,
    CAST(allowed AS DOUBLE) AS allowed, CAST(allowed AS DOUBLE) / nullif(benes, 0) AS each
  FROM registry r LEFT JOIN now USING (condition_name) LEFT JOIN earlier USING (condition_name)
),
mean AS (SELECT avg(each) AS m FROM per)
SELECT condition_name, tier, prior_benes, benes, round_half(100.0 * (benes - prior_benes) / nullif(prior_benes, 0), 1) AS growth_pct,
  allowed, round_half(each, 2) AS allowed_per_patient, round_half(mean.m, 2) AS average_per_patient,
  coalesce(benes > prior_benes AND each < mean.m, false) AS underserved
FROM per, mean
