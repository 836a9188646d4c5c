WITH
{staging}
{fact}
x AS (SELECT 1)
SELECT CAST(count(DISTINCT condition_name) AS BIGINT) AS conditions, CAST(count(DISTINCT state) AS BIGINT) AS states,
  CAST(count(DISTINCT code) AS BIGINT) AS codes, CAST(count(DISTINCT source) AS BIGINT) AS sources,
  CAST(sum(benes) AS BIGINT) AS benes, CAST(sum(allowed) AS DOUBLE) AS allowed, CAST(sum(payment) AS DOUBLE) AS payment
FROM fact
