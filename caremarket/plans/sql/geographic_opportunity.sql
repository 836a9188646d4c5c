WITH
{staging}
{fact}
{summary}
{specialty}
done AS (SELECT 1)
SELECT f.state, g.cost_tier, g.mac, f.specialty, f.domain, CAST(sum(f.benes) AS BIGINT) AS benes,
  CAST(sum(f.payment_d) AS DOUBLE) AS spend,
  round_half(CAST(sum(f.payment_d) AS DOUBLE) / nullif(sum(f.benes), 0), 2) AS spend_per_patient,
  round_half(CAST(sum(f.payment_d) AS DOUBLE) * coalesce(max(g.gpci), 1), 2) AS adjusted_spend
FROM spec_fact f LEFT JOIN geo_dim g ON f.state = g.state
GROUP BY f.state, g.cost_tier, g.mac, f.specialty, f.domain
