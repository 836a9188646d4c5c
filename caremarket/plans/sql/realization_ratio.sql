WITH
{staging}
{fact}
{summary}
done AS (SELECT 1)
SELECT condition_name, allowed, payment, round_half(100.0 * payment / nullif(allowed, 0), 1) AS ratio FROM cond_summary
