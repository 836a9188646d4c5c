WITH
{staging}
{fact}
{summary}
per AS (
  SELECT state, max(cost_tier) AS cost_tier, max(gpci) AS gpci, count(DISTINCT condition_name) AS conditions,
    CAST(sum(benes) AS BIGINT) AS benes, sum(allowed) AS allowed
  FROM cond_states GROUP BY state
),
r AS (SELECT row_number() OVER (ORDER BY allowed DESC NULLS LAST, state ASC NULLS LAST) AS position, * FROM per)
SELECT position, state, cost_tier, gpci, conditions, benes, allowed FROM r WHERE position <= 10
