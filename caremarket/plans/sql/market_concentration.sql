WITH
{staging}
{specialty}
kept AS (
  SELECT d.specialty, d.code, s.category, round_half(100 * d.dominance, 2) AS dominance_pct,
    round_half(d.services * d.dominance, 0) AS weighted_services
  FROM spec_dyn d LEFT JOIN signals s ON d.code = s.code
  WHERE d.state_benes > 10
)
SELECT specialty, code, category, dominance_pct, weighted_services,
  CAST(rank() OVER (PARTITION BY specialty ORDER BY weighted_services DESC NULLS LAST) AS INTEGER) AS rank
FROM kept
