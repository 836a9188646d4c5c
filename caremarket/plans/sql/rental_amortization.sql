WITH
{staging}
r AS (SELECT CAST(avg(avg_allowed) AS DOUBLE) AS a, CAST(avg(avg_submitted) AS DOUBLE) AS s
      FROM dme WHERE code = 'E1392'),
p AS (
  SELECT 'Month 01-12 (Year 1)' AS period, 12 AS months UNION ALL SELECT 'Month 13-24 (Year 2)', 12
  UNION ALL SELECT 'Month 25-36 (Year 3)', 12 UNION ALL SELECT 'Full 36-Month Cap', (SELECT dme_cap_months FROM registry WHERE lower(condition_name) = 'copd')
)
SELECT period, CAST(months AS INTEGER) AS months, round_half(a * months, 2) AS paid, round_half(s * months, 2) AS billed,
  round_half(s * months, 2) - round_half(a * months, 2) AS friction
FROM p, r
