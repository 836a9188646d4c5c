WITH
{staging}
{fact}
{summary}
src AS (
  SELECT condition_name, source, CAST(sum(allowed) AS DOUBLE) AS allowed, CAST(sum(benes) AS BIGINT) AS benes
  FROM fact GROUP BY condition_name, source
)
SELECT c.condition_name, c.score, c.benes AS condition_benes, c.allowed AS condition_allowed,
  round_half(c.allowed / nullif(c.benes, 0), 2) AS allowed_per_patient, s.source, s.allowed AS source_allowed,
  s.benes AS source_benes, round_half(100.0 * s.allowed / nullif(c.allowed, 0), 1) AS share
FROM cond_summary c JOIN src s ON c.condition_name = s.condition_name
WHERE lower(trim(c.condition_name)) = 'copd'
