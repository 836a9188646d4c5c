WITH
{staging}
done AS (SELECT 1)
SELECT CAST(sum(CAST(services AS DECIMAL(20, 1)) * avg_allowed) AS DOUBLE) AS allowed,
  CAST(sum(services) AS DOUBLE) AS services, CAST(sum(benes) AS BIGINT) AS benes,
  CAST(sum(CAST(services AS DECIMAL(20, 1)) * avg_submitted) AS DOUBLE) AS submitted
FROM geo WHERE geo_level = 'National'
