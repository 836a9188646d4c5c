WITH
{staging}
done AS (SELECT 1)
SELECT 'INPATIENT' AS setting, nullif(trim(Rndrng_Prvdr_CCN), '') AS ccn,
  coalesce((SELECT postal FROM states WHERE k = upper(nullif(trim(Rndrng_Prvdr_State_FIPS), ''))),
           nullif(trim(Rndrng_Prvdr_State_FIPS), '')) AS state,
  nullif(trim(DRG_Cd), '') AS group_code, nullif(trim(DRG_Desc), '') AS description,
  CAST(trunc(TRY_CAST(nullif(trim(Tot_Dschrgs), '') AS DECIMAL(38,6))) AS BIGINT) AS benes,
  TRY_CAST(nullif(trim(Tot_Dschrgs), '') AS DECIMAL(14,1)) AS services,
  TRY_CAST(nullif(trim(Avg_Tot_Pymt_Amt), '') AS DECIMAL(18,9)) AS avg_allowed,
  TRY_CAST(nullif(trim(Avg_Mdcr_Pymt_Amt), '') AS DECIMAL(18,9)) AS avg_payment
FROM inpatient_drg
UNION ALL
SELECT 'OUTPATIENT', nullif(trim(Rndrng_Prvdr_CCN), ''),
  coalesce((SELECT postal FROM states WHERE k = upper(nullif(trim(Rndrng_Prvdr_State_Abrvtn), ''))),
           nullif(trim(Rndrng_Prvdr_State_Abrvtn), '')),
  nullif(trim(APC_Cd), ''), nullif(trim(APC_Desc), ''),
  CAST(trunc(TRY_CAST(nullif(trim(Bene_Cnt), '') AS DECIMAL(38,6))) AS BIGINT),
  TRY_CAST(nullif(trim(CAPC_Srvcs), '') AS DECIMAL(14,1)),
  TRY_CAST(nullif(trim(Avg_Mdcr_Alowd_Amt), '') AS DECIMAL(18,9)),
  TRY_CAST(nullif(trim(Avg_Mdcr_Pymt_Amt), '') AS DECIMAL(18,9))
FROM outpatient_apc
