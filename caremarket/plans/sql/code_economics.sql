WITH
{staging}
per AS (
  SELECT code, max(description) AS description, CAST(sum(services) AS DOUBLE) AS services,
    CAST(max(benes) AS BIGINT) AS peak_benes, CAST(sum(services * avg_allowed) AS DOUBLE) AS allowed,
    CAST(sum(services * avg_submitted) AS DOUBLE) AS submitted
  FROM geo WHERE geo_level = 'National' AND code IN ('94010', '94060', '94726', '94729') GROUP BY code
)
SELECT code, description, services, round_half(100.0 * services / sum(services) OVER (), 1) AS volume_pct,
  peak_benes, allowed, submitted, round_half(allowed / nullif(services, 0), 2) AS allowed_rate,
  round_half(submitted / nullif(services, 0), 2) AS submitted_rate,
  round_half(submitted / nullif(allowed, 0), 2) AS markup,
  round_half(services / nullif(peak_benes, 0), 2) AS density
FROM per
