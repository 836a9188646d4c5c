WITH
{staging}
{fact}
per AS (
  SELECT condition_name, state, CAST(sum(benes) AS BIGINT) AS benes, CAST(sum(services) AS DOUBLE) AS services,
    CAST(sum(allowed) AS DOUBLE) AS allowed, CAST(sum(payment) AS DOUBLE) AS payment
  FROM fact GROUP BY condition_name, state
),
loc AS (
  SELECT coalesce((SELECT postal FROM states WHERE k = upper(trim(state))), trim(state)) AS loc_state,
    nullif(trim(mac), '') AS mac, nullif(trim(locality_number), '') AS locality_number,
    nullif(trim(locality_name), '') AS locality_name, TRY_CAST(trim(pw_gpci_with_floor) AS DOUBLE) AS gpci
  FROM gpci_localities WHERE nullif(trim(state), '') IS NOT NULL
)
SELECT condition_name, state, mac, locality_number, locality_name, gpci,
  CASE WHEN loc_state IS NULL THEN NULL WHEN gpci >= 1.1 THEN 'High' WHEN gpci >= 1.0 THEN 'Average' ELSE 'Low' END AS cost_tier,
  benes, services, allowed, payment, round_half(allowed / nullif(benes, 0), 2) AS allowed_per_patient
FROM per LEFT JOIN loc ON state = loc_state
