WITH
{staging}
{specialty}
done AS (SELECT 1)
SELECT specialty, domain, code, services, state_benes, national_benes, dominance FROM spec_dyn
