WITH
{staging}
{specialty}
per AS (
  SELECT f.specialty, f.domain,
    coalesce(sum(CASE WHEN s.monitoring THEN f.services_d END), 0) AS mon_services,
    sum(f.services_d) AS total_services,
    coalesce(sum(CASE WHEN s.monitoring THEN f.payment_d END), 0) AS mon_spend,
    sum(f.payment_d) AS total_spend
  FROM spec_fact f LEFT JOIN signals s ON f.code = s.code
  GROUP BY f.specialty, f.domain
)
SELECT specialty, domain, CAST(mon_services AS DOUBLE) AS monitoring_services,
  CAST(total_services AS DOUBLE) AS total_services, CAST(mon_spend AS DOUBLE) AS monitoring_spend,
  CAST(total_spend AS DOUBLE) AS total_spend,
  round_half(100.0 * CAST(mon_services AS DOUBLE) / nullif(CAST(total_services AS DOUBLE), 0), 1) AS monitoring_pct
FROM per WHERE total_services > 1000
