WITH
{staging}
{fact}
{summary}
done AS (SELECT 1)
SELECT count(DISTINCT state) AS states, count(DISTINCT condition_name) AS conditions,
  (SELECT max(a) FROM (SELECT sum(allowed) AS a FROM cond_states GROUP BY state)) AS top_state_allowed,
  avg(CASE WHEN allowed_per_patient > 0 THEN allowed_per_patient END) AS mean_allowed_per_patient
FROM cond_states
