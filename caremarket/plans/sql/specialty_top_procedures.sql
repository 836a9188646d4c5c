WITH
{staging}
{specialty}
per AS (
  SELECT f.specialty, f.code, s.description, CAST(sum(f.services_d) AS DOUBLE) AS services,
    CAST(sum(f.payment_d) AS DOUBLE) AS payment
  FROM spec_fact f LEFT JOIN signals s ON f.code = s.code
  GROUP BY f.specialty, f.code, s.description
),
r AS (
  SELECT *, CAST(rank() OVER (PARTITION BY specialty ORDER BY services DESC NULLS LAST) AS INTEGER) AS service_rank,
    CAST(rank() OVER (PARTITION BY specialty ORDER BY payment DESC NULLS LAST) AS INTEGER) AS spend_rank
  FROM per
)
SELECT specialty, code, description, services, payment, service_rank, spend_rank FROM r WHERE service_rank <= 10
