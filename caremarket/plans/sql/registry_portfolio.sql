WITH
{staging}
done AS (SELECT 1)
SELECT condition_name, tier, body_system, range_start || '-' || range_end AS code_range,
  has_dme AS has_dme_source, has_hospital AS has_hospital_source,
  count(*) OVER (PARTITION BY tier) AS tier_count, count(*) OVER () AS total
FROM registry
