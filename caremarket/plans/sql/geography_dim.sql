WITH
{staging}
{fact}
{summary}
done AS (SELECT 1)
SELECT state, mac, localities, gpci, cost_tier FROM geo_dim
