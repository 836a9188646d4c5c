SELECT id, title, link, object_type, version_year, ingested_at,
  CASE WHEN version_year IS NULL THEN description
       ELSE description || ' (' || CAST(version_year AS VARCHAR) || ')' END AS listing
FROM (
  SELECT *, row_number() OVER (PARTITION BY title, link, version_year ORDER BY ingested_at, id) AS rn
  FROM provenance_log
) WHERE rn = 1
