WITH
{staging}
done AS (SELECT 1)
SELECT state, min(geo_desc) AS state_name, CAST(sum(services) AS DOUBLE) AS services, CAST(sum(benes) AS BIGINT) AS benes,
  CAST(sum(services * avg_allowed) AS DOUBLE) AS allowed
FROM geo WHERE geo_level = 'State' AND code IN ('95810', '95811', 'G0398', 'G0399', 'G0400', '95800', '95806') GROUP BY state
