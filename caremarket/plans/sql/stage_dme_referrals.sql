WITH
{staging}
raw AS (
  SELECT * FROM dme_referrals
  WHERE coalesce(nullif(trim(Rfrg_NPI), ''), nullif(trim(HCPCS_CD), ''), nullif(trim(Suplr_Rentl_Ind), ''),
                 nullif(trim(Rfrg_Prvdr_State_Abrvtn), ''), nullif(trim(Tot_Suplr_Srvcs), '')) IS NOT NULL
)
SELECT nullif(trim(Rfrg_NPI), '') AS npi, nullif(trim(Rfrg_Prvdr_Last_Name_Org), '') AS last_name_org,
  nullif(trim(Rfrg_Prvdr_First_Name), '') AS first_name,
  coalesce((SELECT postal FROM states WHERE k = upper(nullif(trim(Rfrg_Prvdr_State_Abrvtn), ''))),
           nullif(trim(Rfrg_Prvdr_State_Abrvtn), '')) AS state,
  CASE WHEN lower(trim(Rfrg_Prvdr_RUCA_Cat)) = 'urban' THEN 'Urban'
       WHEN lower(trim(Rfrg_Prvdr_RUCA_Cat)) = 'rural' THEN 'Rural' END AS ruca_category,
  nullif(trim(Rfrg_Prvdr_RUCA), '') AS ruca, nullif(trim(Rfrg_Prvdr_Spclty_Desc), '') AS specialty,
  upper(nullif(trim(HCPCS_CD), '')) AS code, nullif(trim(HCPCS_Desc), '') AS description,
  CASE WHEN nullif(trim(Suplr_Rentl_Ind), '') IS NULL THEN NULL ELSE upper(trim(Suplr_Rentl_Ind)) = 'Y' END AS rental,
  CAST(trunc(TRY_CAST(nullif(trim(Tot_Suplrs), '') AS DECIMAL(38,6))) AS BIGINT) AS suppliers,
  CAST(trunc(TRY_CAST(nullif(trim(Tot_Suplr_Benes), '') AS DECIMAL(38,6))) AS BIGINT) AS benes,
  CAST(trunc(TRY_CAST(nullif(trim(Tot_Suplr_Clms), '') AS DECIMAL(38,6))) AS BIGINT) AS claims,
  TRY_CAST(nullif(trim(Tot_Suplr_Srvcs), '') AS DECIMAL(14,1)) AS months,
  TRY_CAST(nullif(trim(Avg_Suplr_Sbmtd_Chrg), '') AS DECIMAL(18,9)) AS avg_submitted,
  TRY_CAST(nullif(trim(Avg_Suplr_Mdcr_Alowd_Amt), '') AS DECIMAL(18,9)) AS avg_allowed,
  TRY_CAST(nullif(trim(Avg_Suplr_Mdcr_Pymt_Amt), '') AS DECIMAL(18,9)) AS avg_payment,
  TRY_CAST(nullif(trim(Avg_Suplr_Mdcr_Stdzd_Amt), '') AS DECIMAL(18,9)) AS avg_standardized
FROM raw
