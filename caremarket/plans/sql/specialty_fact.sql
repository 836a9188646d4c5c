WITH
{staging}
{specialty}
done AS (SELECT 1)
SELECT code, state, place, specialty, domain, benes, services, providers, allowed, payment FROM spec_fact
