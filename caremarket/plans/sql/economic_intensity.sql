WITH
{staging}
{specialty}
act AS (
  SELECT specialty, domain, CAST(sum(services_d) AS DOUBLE) AS services, CAST(sum(benes) AS BIGINT) AS benes,
    CAST(sum(payment_d) AS DOUBLE) AS payment
  FROM spec_fact GROUP BY specialty, domain
),
scored AS (
  SELECT specialty, domain, services, payment,
    round_half(payment / nullif(benes, 0), 2) AS spend_per_patient,
    round_half(services / nullif(benes, 0), 2) AS density
  FROM act WHERE benes > 50
)
SELECT specialty, domain, spend_per_patient, density,
  round_half(spend_per_patient * density, 2) AS intensity,
  round_half(payment / nullif(services, 0), 2) AS cost_per_service,
  CAST(rank() OVER (PARTITION BY domain ORDER BY round_half(spend_per_patient * density, 2) DESC NULLS LAST) AS INTEGER) AS rank
FROM scored
