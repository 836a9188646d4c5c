WITH
{staging}
{specialty}
done AS (SELECT 1)
SELECT code, description, category, signal, monitoring FROM signals
