WITH
{staging}
{copd}
m AS (SELECT layer, submitted / nullif(allowed, 0) AS mk FROM copd_layers)
SELECT layer, round_half(mk, 2) AS markup,
  CASE WHEN mk >= 5 THEN 'Extreme' WHEN mk >= 3.5 THEN 'High' WHEN mk >= 2.5 THEN 'Moderate' ELSE 'Low' END AS severity
FROM m
