WITH
{staging}
{fact}
per AS (
  SELECT condition_name, state, CAST(sum(benes) AS BIGINT) AS benes, CAST(sum(allowed) AS DOUBLE) AS allowed
  FROM fact GROUP BY condition_name, state
)
SELECT condition_name, state, allowed, benes,
  CAST(row_number() OVER (PARTITION BY condition_name ORDER BY allowed DESC NULLS LAST, state ASC NULLS LAST) AS INTEGER) AS rank
FROM per
