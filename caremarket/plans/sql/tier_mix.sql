WITH
{staging}
{fact}
{summary}
done AS (SELECT 1)
SELECT tier, CASE tier WHEN 1 THEN 'Flagship' WHEN 2 THEN 'Core' WHEN 3 THEN 'Baseline' ELSE 'Tier ' || tier END AS label,
  count(*) AS conditions, sum(allowed) AS allowed
FROM cond_summary GROUP BY tier
