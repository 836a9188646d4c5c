WITH
{staging}
{providers}
lists AS (SELECT DISTINCT condition_name, tier, b2b_target, unnest(dme_list) AS code FROM registry WHERE has_dme),
per AS (
  SELECT l.condition_name, l.tier, l.b2b_target, d.npi, sum(d.months) AS months, sum(d.claims) AS claims,
    sum(d.months * d.avg_allowed) AS allowed
  FROM dme d JOIN lists l ON d.code = l.code GROUP BY ALL
)
SELECT condition_name, CAST(tier AS BIGINT) AS tier, per.npi, name, specialty, state, CAST(months AS DOUBLE) AS months,
  CAST(claims AS BIGINT) AS claims, CAST(allowed AS DOUBLE) AS allowed,
  coalesce(lower(trim(specialty)) = lower(trim(b2b_target)), false) AS is_target,
  CAST(row_number() OVER (PARTITION BY condition_name, state ORDER BY allowed DESC NULLS LAST, per.npi) AS INTEGER) AS rank
FROM per LEFT JOIN known ON per.npi = known.npi
