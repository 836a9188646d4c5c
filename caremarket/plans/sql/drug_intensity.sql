WITH
{staging}
{specialty}
done AS (SELECT 1)
SELECT f.specialty, f.domain, f.code, s.description, CAST(sum(f.services_d) AS DOUBLE) AS administrations,
  CAST(sum(f.benes) AS BIGINT) AS patients, CAST(sum(f.payment_d) AS DOUBLE) AS spend,
  round_half(CAST(sum(f.payment_d) AS DOUBLE) / nullif(sum(f.benes), 0), 2) AS spend_per_patient
FROM spec_fact f JOIN signals s ON f.code = s.code
WHERE f.code LIKE 'J%' OR f.code LIKE 'Q%'
GROUP BY f.specialty, f.domain, f.code, s.description
