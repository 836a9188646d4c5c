WITH
{staging}
{fact}
{summary}
per AS (
  SELECT condition_name, state, CAST(sum(benes) AS BIGINT) AS benes, CAST(sum(services) AS DOUBLE) AS services,
    CAST(sum(allowed) AS DOUBLE) AS allowed, CAST(sum(payment) AS DOUBLE) AS payment
  FROM fact GROUP BY condition_name, state
)
SELECT p.condition_name, p.state, g.cost_tier, g.gpci, p.benes, p.services, p.allowed, p.payment,
  round_half(p.allowed / nullif(p.benes, 0), 2) AS allowed_per_patient
FROM per p LEFT JOIN geo_dim g ON p.state = g.state
