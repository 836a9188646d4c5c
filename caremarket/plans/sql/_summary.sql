-- Shared mart steps, pasted after {staging} and {fact}: the per-condition
-- summary with its opportunity score, and one geography row per state.
cond_summary AS (
  SELECT p.*, sign(s) * floor(abs(s) * 10 + 0.5 + 1e-9) / 10 AS score
  FROM (
    SELECT p.*, 40.0 * p.benes / nullif(m.mb, 0) + 40.0 * p.allowed / nullif(m.ma, 0) + 20.0 * (4 - p.tier) AS s,
      round_half(40.0 * p.benes / nullif(m.mb, 0), 1) AS reach_points,
      round_half(40.0 * p.allowed / nullif(m.ma, 0), 1) AS spend_points
    FROM (
      SELECT f.condition_name, r.tier, r.body_system, r.b2b_target,
        count(DISTINCT f.source) AS sources, count(DISTINCT f.state) AS states,
        CAST(sum(f.benes) AS BIGINT) AS benes, CAST(sum(f.services) AS DOUBLE) AS services,
        CAST(sum(f.allowed) AS DOUBLE) AS allowed, CAST(sum(f.payment) AS DOUBLE) AS payment
      FROM fact f JOIN registry r ON f.condition_name = r.condition_name
      GROUP BY f.condition_name, r.tier, r.body_system, r.b2b_target
    ) p,
    (SELECT max(b) AS mb, max(a) AS ma FROM (
       SELECT CAST(sum(benes) AS BIGINT) AS b, CAST(sum(allowed) AS DOUBLE) AS a FROM fact GROUP BY condition_name)) m
  ) p
),
geo_dim AS (
  SELECT st AS state, min(mac) AS mac, count(*) AS localities, avg(gp) AS gpci,
    CASE WHEN avg(gp) >= 1.1 THEN 'High' WHEN avg(gp) >= 1.0 THEN 'Average' ELSE 'Low' END AS cost_tier
  FROM (
    SELECT coalesce((SELECT postal FROM states WHERE k = upper(trim(state))), trim(state)) AS st,
      nullif(trim(mac), '') AS mac, TRY_CAST(nullif(trim(pw_gpci_with_floor), '') AS DOUBLE) AS gp
    FROM gpci_localities WHERE nullif(trim(state), '') IS NOT NULL
  ) GROUP BY st
),
cond_states AS (
  SELECT p.condition_name, p.state, g.cost_tier, g.gpci, p.benes, p.services, p.allowed, p.payment,
    round_half(p.allowed / nullif(p.benes, 0), 2) AS allowed_per_patient
  FROM (
    SELECT condition_name, state, CAST(sum(benes) AS BIGINT) AS benes, CAST(sum(services) AS DOUBLE) AS services,
      CAST(sum(allowed) AS DOUBLE) AS allowed, CAST(sum(payment) AS DOUBLE) AS payment
    FROM fact GROUP BY condition_name, state
  ) p LEFT JOIN geo_dim g ON p.state = g.state
),
