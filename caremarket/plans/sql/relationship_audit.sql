WITH
{staging}
keys AS (
  SELECT 'dme_referrals.Rfrg_NPI to providers.Rndrng_NPI' AS edge, 'L' AS side,
    upper(nullif(trim(Rfrg_NPI), '')) AS k FROM dme_referrals
  UNION ALL SELECT 'dme_referrals.Rfrg_NPI to providers.Rndrng_NPI', 'R', upper(nullif(trim(Rndrng_NPI), '')) FROM providers
  UNION ALL SELECT 'geo_services.HCPCS_Cd to hcpcs_codes.HCPCS', 'L', upper(nullif(trim(HCPCS_Cd), '')) FROM geo_services
  UNION ALL SELECT 'geo_services.HCPCS_Cd to hcpcs_codes.HCPCS', 'R', upper(nullif(trim(HCPCS), '')) FROM hcpcs_codes
  UNION ALL SELECT 'dme_referrals.HCPCS_CD to hcpcs_codes.HCPCS', 'L', upper(nullif(trim(HCPCS_CD), '')) FROM dme_referrals
  UNION ALL SELECT 'dme_referrals.HCPCS_CD to hcpcs_codes.HCPCS', 'R', upper(nullif(trim(HCPCS), '')) FROM hcpcs_codes
  UNION ALL SELECT 'geo_services.Rndrng_Prvdr_Geo_Cd to gpci_localities.state', 'L',
    coalesce((SELECT postal FROM states WHERE k = upper(nullif(trim(Rndrng_Prvdr_Geo_Cd), ''))),
             nullif(trim(Rndrng_Prvdr_Geo_Cd), ''))
    FROM geo_services WHERE lower(trim(Rndrng_Prvdr_Geo_Lvl)) = 'state'
  UNION ALL SELECT 'geo_services.Rndrng_Prvdr_Geo_Cd to gpci_localities.state', 'R',
    coalesce((SELECT postal FROM states WHERE k = upper(nullif(trim(state), ''))), nullif(trim(state), ''))
    FROM gpci_localities
),
l AS (SELECT edge, k, count(*) AS m FROM keys WHERE side = 'L' AND k IS NOT NULL GROUP BY edge, k),
r AS (SELECT edge, k, count(*) AS n FROM keys WHERE side = 'R' AND k IS NOT NULL GROUP BY edge, k)
SELECT l.edge, CAST(sum(l.m) AS BIGINT) AS rows, CAST(coalesce(sum(CASE WHEN r.n IS NOT NULL THEN l.m END), 0) AS BIGINT) AS matched,
  CAST(sum(l.m) - coalesce(sum(CASE WHEN r.n IS NOT NULL THEN l.m END), 0) AS BIGINT) AS orphans,
  CAST(max(r.n) AS BIGINT) AS max_fanout
FROM l LEFT JOIN r ON l.edge = r.edge AND l.k = r.k
GROUP BY l.edge
