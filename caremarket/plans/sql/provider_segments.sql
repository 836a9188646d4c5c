WITH
{staging}
per AS (
  SELECT npi, sum(months) AS m, sum(months * avg_allowed) AS a FROM dme WHERE code = 'E1392' GROUP BY npi
),
seg AS (
  SELECT CASE WHEN m <= 10 THEN '1-10' WHEN m <= 30 THEN '11-30' WHEN m <= 100 THEN '31-100'
              WHEN m <= 300 THEN '101-300' ELSE '300+' END AS bucket,
    CAST(count(*) AS BIGINT) AS providers, CAST(sum(m) AS DOUBLE) AS months, CAST(sum(a) AS DOUBLE) AS allowed
  FROM per GROUP BY 1
)
SELECT bucket, providers, round_half(100.0 * providers / sum(providers) OVER (), 1) AS providers_pct,
  months, allowed
FROM seg
