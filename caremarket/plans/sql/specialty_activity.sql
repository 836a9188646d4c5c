WITH
{staging}
{specialty}
act AS (
  SELECT specialty, domain, count(DISTINCT code) AS codes, sum(services_d) AS services_d,
    CAST(sum(benes) AS BIGINT) AS benes, sum(allowed_d) AS allowed_d, sum(payment_d) AS payment_d
  FROM spec_fact GROUP BY specialty, domain
)
SELECT specialty, domain, codes, CAST(services_d AS DOUBLE) AS services, benes,
  CAST(allowed_d AS DOUBLE) AS allowed, CAST(payment_d AS DOUBLE) AS payment,
  round_half(CAST(payment_d AS DOUBLE) / nullif(benes, 0), 2) AS spend_per_patient,
  round_half(CAST(services_d AS DOUBLE) / nullif(benes, 0), 2) AS density
FROM act
