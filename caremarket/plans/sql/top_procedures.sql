WITH
{staging}
{fact}
{specialty}
per AS (
  SELECT f.code, max(CASE WHEN s.code IS NULL THEN 'Inpatient DRG ' || f.code ELSE s.description END) AS description,
    CAST(sum(f.allowed) AS DOUBLE) AS allowed
  FROM fact f LEFT JOIN signals s ON f.code = s.code GROUP BY f.code
),
r AS (SELECT row_number() OVER (ORDER BY allowed DESC NULLS LAST, code) AS rk, * FROM per)
SELECT CAST(rk AS INTEGER) AS rank, code,
  CASE WHEN description IS NULL THEN code ELSE code || ' - ' || substr(description, 1, 40) END AS label, allowed
FROM r WHERE rk <= 10
