WITH
{staging}
{fact}
{summary}
{specialty}
opp AS (
  SELECT f.state, f.specialty, f.domain, sum(f.benes) AS benes, CAST(sum(f.payment_d) AS DOUBLE) AS spend,
    round_half(CAST(sum(f.payment_d) AS DOUBLE) * coalesce(max(g.gpci), 1), 2) AS adjusted_spend
  FROM spec_fact f LEFT JOIN geo_dim g ON f.state = g.state
  GROUP BY f.state, g.cost_tier, g.mac, f.specialty, f.domain
),
per AS (SELECT state, CAST(sum(benes) AS BIGINT) AS benes, sum(spend) AS spend, sum(adjusted_spend) AS adjusted_spend
        FROM opp GROUP BY state),
r AS (SELECT row_number() OVER (ORDER BY spend DESC NULLS LAST, state ASC NULLS LAST) AS rk, * FROM per)
SELECT CAST(rk AS INTEGER) AS rank, state, benes, spend, adjusted_spend,
  round_half(spend / nullif(benes, 0), 2) AS spend_per_patient
FROM r WHERE rk <= 20
