WITH
{staging}
m AS (
  SELECT CASE WHEN code IN ('95810', '95811') THEN 'In-Lab'
              WHEN code IN ('G0398', 'G0399', 'G0400', '95800', '95806') THEN 'HST' ELSE 'Other' END AS modality,
    services, benes, avg_allowed
  FROM geo WHERE geo_level = 'National' AND code IN ('95810', '95811', 'G0398', 'G0399', 'G0400', '95800', '95806')
),
per AS (SELECT modality, CAST(sum(services * avg_allowed) AS DOUBLE) AS allowed, CAST(sum(services) AS DOUBLE) AS services,
          CAST(sum(benes) AS BIGINT) AS benes FROM m GROUP BY modality)
SELECT modality, allowed, services, benes, round_half(services / nullif(benes, 0), 2) AS density FROM per
