WITH
{staging}
{specialty}
kept AS (SELECT specialty, code, services / state_benes AS d FROM spec_dyn WHERE state_benes > 10)
SELECT specialty, code, round_half(d, 2) AS density,
  CASE WHEN d >= 12 THEN 'SaaS / Continuous Monitoring' WHEN d < 4 THEN 'Diagnostic / Episodic'
       ELSE 'Maintenance' END AS model
FROM kept
