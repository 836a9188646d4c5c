WITH
{staging}
{fact}
{summary}
done AS (SELECT 1)
SELECT CAST(row_number() OVER (ORDER BY score DESC NULLS LAST, condition_name) AS INTEGER) AS position,
  condition_name, tier, score AS measure
FROM cond_summary
