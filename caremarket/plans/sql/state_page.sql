WITH
{staging}
{fact}
{summary}
pos AS (
  SELECT row_number() OVER (ORDER BY allowed DESC NULLS LAST, state ASC NULLS LAST) AS position, *,
    count(*) OVER () AS n
  FROM cond_states WHERE lower(trim(condition_name)) = 'copd'
)
SELECT position, state, 'Statewide' AS locality, coalesce(cost_tier, 'Unknown') AS cost_tier, benes, allowed,
  allowed_per_patient, CAST(ceil(n / 10.0) AS BIGINT) AS total_pages
FROM pos WHERE position <= 10
