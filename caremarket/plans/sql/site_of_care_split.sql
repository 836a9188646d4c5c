WITH
{staging}
{specialty}
per AS (
  SELECT specialty, domain,
    coalesce(sum(CASE WHEN place = 'F' THEN services_d END), 0) AS fs,
    coalesce(sum(CASE WHEN place = 'F' THEN NULL ELSE services_d END), 0) AS os,
    coalesce(sum(CASE WHEN place = 'F' THEN payment_d END), 0) AS fp,
    coalesce(sum(CASE WHEN place = 'F' THEN NULL ELSE payment_d END), 0) AS op,
    sum(services_d) AS alls
  FROM spec_fact GROUP BY specialty, domain
)
SELECT specialty, domain, CAST(fs AS DOUBLE) AS facility_services, CAST(os AS DOUBLE) AS office_services,
  CAST(fp AS DOUBLE) AS facility_spend, CAST(op AS DOUBLE) AS office_spend,
  round_half(100.0 * CAST(os AS DOUBLE) / nullif(CAST(alls AS DOUBLE), 0), 1) AS office_pct
FROM per
