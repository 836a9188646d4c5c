WITH
{staging}
k AS (
  SELECT CAST(sum(services * avg_allowed) AS DOUBLE) AS allowed,
    CAST(sum(services * avg_submitted) AS DOUBLE) AS submitted,
    CAST(sum(services * avg_payment) AS DOUBLE) AS payment,
    CAST(sum(services) AS DOUBLE) AS services, CAST(sum(providers) AS BIGINT) AS providers
  FROM geo WHERE geo_level = 'National' AND code IN ('94010', '94060', '94726', '94729')
)
SELECT allowed, round_half(allowed / 1e9, 2) AS allowed_billions, submitted, payment, services, providers,
  round_half(submitted / nullif(allowed, 0), 2) AS markup, round_half(submitted - allowed, 2) AS friction,
  round_half(allowed / nullif(services, 0), 2) AS weighted_rate
FROM k
