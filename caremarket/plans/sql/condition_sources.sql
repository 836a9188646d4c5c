WITH
{staging}
{fact}
x AS (SELECT 1)
SELECT condition_name, source, CAST(sum(benes) AS BIGINT) AS benes, CAST(sum(services) AS DOUBLE) AS services,
  CAST(sum(allowed) AS DOUBLE) AS allowed, CAST(sum(payment) AS DOUBLE) AS payment
FROM fact GROUP BY condition_name, source
