WITH
{staging}
{specialty}
{providers}
serving AS (
  SELECT state, CASE WHEN specialty IN ('Sleep Medicine', 'Pulmonology') THEN 'Respiratory & Sleep'
      WHEN specialty IN ('Neuropsychiatry', 'Neurology') THEN 'Neurological & Mental Health'
      WHEN specialty = 'Cardiology' THEN 'Cardiovascular' WHEN specialty = 'Endocrinology' THEN 'Endocrine & Metabolic'
      WHEN specialty IN ('Primary Care', 'Advanced Practice') THEN 'Primary Care' WHEN specialty = 'Urology' THEN 'Renal & Urology'
      ELSE 'General Medicine' END AS domain, count(*) AS n
  FROM known WHERE specialty IS NOT NULL GROUP BY ALL
),
totals AS (SELECT domain, sum(benes) AS benes, sum(allowed) AS allowed FROM spec_fact GROUP BY domain),
staff AS (SELECT domain, sum(n) AS n FROM serving GROUP BY domain),
states_of AS (SELECT domain, state, sum(benes) AS benes, sum(allowed) AS allowed FROM spec_fact WHERE state IS NOT NULL GROUP BY ALL),
few AS (
  SELECT s.domain, s.state, s.allowed FROM states_of s LEFT JOIN serving p ON p.domain = s.domain AND p.state = s.state
  JOIN totals t ON t.domain = s.domain LEFT JOIN staff f ON f.domain = s.domain
  WHERE p.n IS NULL OR s.benes / p.n > t.benes / f.n
),
gap AS (SELECT domain, count(*) AS states, sum(allowed) AS allowed FROM few GROUP BY domain),
found AS (
  SELECT t.domain, CAST(t.benes AS BIGINT) AS benes, t.allowed, CAST(coalesce(f.n, 0) AS BIGINT) AS providers,
    CAST(coalesce(g.states, 0) AS BIGINT) AS untapped_states, CASE WHEN g.domain IS NULL THEN 0.0 ELSE g.allowed END AS untapped_allowed
  FROM totals t LEFT JOIN staff f ON f.domain = t.domain LEFT JOIN gap g ON g.domain = t.domain
)
SELECT *, round_half(100.0 * untapped_allowed / nullif(allowed, 0), 1) AS untapped_pct,
  CAST(rank() OVER (ORDER BY untapped_allowed DESC NULLS LAST) AS INTEGER) AS rank
FROM found
