WITH
{staging}
{fact}
{specialty}
cp AS (
  SELECT p.condition_name, p.code, p.source,
    CASE WHEN s.code IS NULL THEN 'Inpatient DRG ' || p.code ELSE s.description END AS description,
    p.allowed, p.services
  FROM (SELECT condition_name, code, source, CAST(sum(services) AS DOUBLE) AS services,
          CAST(sum(allowed) AS DOUBLE) AS allowed FROM fact GROUP BY condition_name, code, source) p
  LEFT JOIN signals s ON p.code = s.code
),
pos AS (
  SELECT row_number() OVER (ORDER BY allowed DESC NULLS LAST, condition_name, code, source) AS position, *,
    count(*) OVER () AS total_rows
  FROM cp
)
SELECT position, condition_name, code, source, description, allowed, services, total_rows,
  CAST(ceil(total_rows / 20.0) AS BIGINT) AS total_pages
FROM pos WHERE position BETWEEN 1 AND 20
