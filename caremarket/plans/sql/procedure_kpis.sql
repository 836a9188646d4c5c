WITH
{staging}
{fact}
per AS (SELECT condition_name, code, source, sum(allowed) AS allowed, sum(services) AS services, sum(benes) AS benes
        FROM fact GROUP BY condition_name, code, source)
SELECT count(DISTINCT code) AS codes, CAST(sum(CAST(allowed AS DOUBLE)) AS DOUBLE) AS allowed,
  CAST(sum(CAST(services AS DOUBLE)) AS DOUBLE) AS services, CAST(sum(benes) AS BIGINT) AS benes
FROM per
