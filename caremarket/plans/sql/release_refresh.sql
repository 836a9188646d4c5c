WITH
{staging}
{prior}
present AS (
  SELECT g.state, g.code, r.condition_name, sum(benes) AS benes, sum(services) AS services, sum(providers) AS providers,
    sum(services * avg_allowed) AS allowed, sum(services * avg_payment) AS payment
  FROM geo g JOIN registry r ON g.code BETWEEN r.range_start AND r.range_end OR list_contains(r.exact_codes, g.code)
  WHERE g.geo_level = 'State' GROUP BY g.state, g.code, r.condition_name
),
past AS (
  SELECT g.state, g.code, r.condition_name, sum(benes) AS benes, sum(services) AS services, sum(providers) AS providers,
    sum(services * avg_allowed) AS allowed, sum(services * avg_payment) AS payment
  FROM geo_prior g JOIN registry r ON g.code BETWEEN r.range_start AND r.range_end OR list_contains(r.exact_codes, g.code)
  WHERE g.geo_level = 'State' GROUP BY g.state, g.code, r.condition_name
)
SELECT coalesce(n.state, o.state) AS state, coalesce(n.code, o.code) AS code, coalesce(n.condition_name, o.condition_name) AS condition_name,
  CASE WHEN o.code IS NULL THEN 'added' WHEN n.code IS NULL THEN 'removed' ELSE 'changed' END AS change,
  CAST(o.benes AS BIGINT) AS prior_benes, CAST(n.benes AS BIGINT) AS benes,
  CAST(o.services AS DOUBLE) AS prior_services, CAST(n.services AS DOUBLE) AS services,
  CAST(o.providers AS BIGINT) AS prior_providers, CAST(n.providers AS BIGINT) AS providers,
  CAST(o.allowed AS DOUBLE) AS prior_allowed, CAST(n.allowed AS DOUBLE) AS allowed,
  CAST(o.payment AS DOUBLE) AS prior_payment, CAST(n.payment AS DOUBLE) AS payment
FROM present n FULL JOIN past o
  ON n.state IS NOT DISTINCT FROM o.state AND n.code = o.code AND n.condition_name = o.condition_name
WHERE o.code IS NULL OR n.code IS NULL OR n.benes IS DISTINCT FROM o.benes OR n.services IS DISTINCT FROM o.services
  OR n.providers IS DISTINCT FROM o.providers OR n.allowed IS DISTINCT FROM o.allowed OR n.payment IS DISTINCT FROM o.payment
