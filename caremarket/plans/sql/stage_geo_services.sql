WITH
{staging}
raw AS (
  SELECT * FROM geo_services
  WHERE coalesce(nullif(trim(Rndrng_Prvdr_Geo_Lvl), ''), nullif(trim(Rndrng_Prvdr_Geo_Cd), ''),
                 nullif(trim(Rndrng_Prvdr_Geo_Desc), ''), nullif(trim(HCPCS_Cd), ''), nullif(trim(HCPCS_Desc), ''),
                 nullif(trim(HCPCS_Drug_Ind), ''), nullif(trim(Place_Of_Srvc), ''), nullif(trim(Tot_Rndrng_Prvdrs), ''),
                 nullif(trim(Tot_Benes), ''), nullif(trim(Tot_Srvcs), ''), nullif(trim(Tot_Bene_Day_Srvcs), ''),
                 nullif(trim(Avg_Sbmtd_Chrg), ''), nullif(trim(Avg_Mdcr_Alowd_Amt), ''), nullif(trim(Avg_Mdcr_Pymt_Amt), ''),
                 nullif(trim(Avg_Mdcr_Stdzd_Amt), '')) IS NOT NULL
)
SELECT
  CASE lower(trim(Rndrng_Prvdr_Geo_Lvl)) WHEN 'national' THEN 'National' WHEN 'state' THEN 'State'
    ELSE nullif(trim(Rndrng_Prvdr_Geo_Lvl), '') END AS geo_level,
  CASE WHEN lower(trim(Rndrng_Prvdr_Geo_Lvl)) = 'state' THEN
    coalesce((SELECT postal FROM states WHERE k = upper(coalesce(nullif(trim(Rndrng_Prvdr_Geo_Cd), ''), nullif(trim(Rndrng_Prvdr_Geo_Desc), '')))),
             coalesce(nullif(trim(Rndrng_Prvdr_Geo_Cd), ''), nullif(trim(Rndrng_Prvdr_Geo_Desc), ''))) END AS state,
  upper(nullif(trim(HCPCS_Cd), '')) AS code,
  nullif(trim(HCPCS_Desc), '') AS description,
  CASE WHEN nullif(trim(HCPCS_Drug_Ind), '') IS NULL THEN NULL ELSE upper(trim(HCPCS_Drug_Ind)) = 'Y' END AS drug_flag,
  upper(nullif(trim(Place_Of_Srvc), '')) AS place,
  CAST(trunc(TRY_CAST(nullif(trim(Tot_Rndrng_Prvdrs), '') AS DECIMAL(38,6))) AS BIGINT) AS providers,
  CAST(trunc(TRY_CAST(nullif(trim(Tot_Benes), '') AS DECIMAL(38,6))) AS BIGINT) AS benes,
  TRY_CAST(nullif(trim(Tot_Srvcs), '') AS DECIMAL(14,1)) AS services,
  CAST(trunc(TRY_CAST(nullif(trim(Tot_Bene_Day_Srvcs), '') AS DECIMAL(38,6))) AS BIGINT) AS bene_day_services,
  TRY_CAST(nullif(trim(Avg_Sbmtd_Chrg), '') AS DECIMAL(18,9)) AS avg_submitted,
  TRY_CAST(nullif(trim(Avg_Mdcr_Alowd_Amt), '') AS DECIMAL(18,9)) AS avg_allowed,
  TRY_CAST(nullif(trim(Avg_Mdcr_Pymt_Amt), '') AS DECIMAL(18,9)) AS avg_payment,
  TRY_CAST(nullif(trim(Avg_Mdcr_Stdzd_Amt), '') AS DECIMAL(18,9)) AS avg_standardized
FROM raw
