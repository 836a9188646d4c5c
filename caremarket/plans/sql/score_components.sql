WITH
{staging}
{fact}
{summary}
done AS (SELECT 1)
SELECT condition_name, 'Patient Reach' AS component, reach_points AS points FROM cond_summary
UNION ALL
SELECT condition_name, 'Spend', spend_points FROM cond_summary
