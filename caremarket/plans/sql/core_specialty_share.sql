WITH
{staging}
o AS (SELECT *, lower(trim(specialty)) IN ('pulmonary disease', 'internal medicine', 'family practice') AS core
      FROM dme WHERE code IN ('E0434', 'E1392'))
SELECT CAST(sum(CASE WHEN core THEN months * avg_allowed END) AS DOUBLE) AS core_allowed,
  CAST(sum(months * avg_allowed) AS DOUBLE) AS total_allowed,
  round_half(100.0 * CAST(sum(CASE WHEN core THEN months * avg_allowed END) AS DOUBLE)
             / nullif(CAST(sum(months * avg_allowed) AS DOUBLE), 0), 1) AS share_pct,
  CAST(count(DISTINCT CASE WHEN core THEN npi END) AS BIGINT) AS core_referrers
FROM o
