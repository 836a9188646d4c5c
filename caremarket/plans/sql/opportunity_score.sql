WITH
{staging}
{fact}
per AS (
  SELECT condition_name, tier, CAST(sum(benes) AS BIGINT) AS benes, CAST(sum(allowed) AS DOUBLE) AS allowed
  FROM fact GROUP BY condition_name, tier
),
mx AS (SELECT max(benes) AS mb, max(allowed) AS ma FROM per)
SELECT condition_name, tier, benes, allowed,
  sign(s) * floor(abs(s) * 10 + 0.5 + 1e-9) / 10 AS score
FROM (
  SELECT p.*, 40.0 * p.benes / nullif(mx.mb, 0) + 40.0 * p.allowed / nullif(mx.ma, 0) + 20.0 * (4 - p.tier) AS s
  FROM per p, mx
)
