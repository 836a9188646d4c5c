WITH
{staging}
{fact}
{summary}
done AS (SELECT 1)
SELECT condition_name, body_system, tier, b2b_target, score, sources, states, benes, services, allowed, payment,
  round_half(allowed / nullif(benes, 0), 2) AS allowed_per_patient,
  round_half(services / nullif(benes, 0), 2) AS services_per_patient
FROM cond_summary
