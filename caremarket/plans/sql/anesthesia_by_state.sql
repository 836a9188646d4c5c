WITH
{staging}
{anesthesia}
done AS (SELECT 1)
SELECT state, factor, rows FROM anes_state
