WITH
{staging}
{specialty}
act AS (
  SELECT specialty, domain, CAST(sum(services_d) AS DOUBLE) AS services, CAST(sum(benes) AS BIGINT) AS benes,
    CAST(sum(payment_d) AS DOUBLE) AS payment
  FROM spec_fact GROUP BY specialty, domain
),
scored AS (
  SELECT specialty, domain, round_half(payment / nullif(benes, 0), 2) AS spend_per_patient,
    round_half(services / nullif(benes, 0), 2) AS density
  FROM act WHERE benes > 50
),
r AS (
  SELECT *, round_half(spend_per_patient * density, 2) AS intensity FROM scored
)
SELECT CAST(row_number() OVER (ORDER BY intensity DESC NULLS LAST, specialty, domain) AS INTEGER) AS position,
  specialty, domain, intensity, spend_per_patient, density
FROM r QUALIFY position <= 12
