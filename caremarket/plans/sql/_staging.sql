-- Shared staging steps, prepended to each statement: typed geo-service,
-- equipment and hospital rows, the state crosswalk and the condition registry.
states(k, postal) AS (VALUES {states}),
geo AS (
  SELECT
    CASE lower(trim(Rndrng_Prvdr_Geo_Lvl)) WHEN 'national' THEN 'National' WHEN 'state' THEN 'State'
      ELSE nullif(trim(Rndrng_Prvdr_Geo_Lvl), '') END AS geo_level,
    CASE WHEN lower(trim(Rndrng_Prvdr_Geo_Lvl)) = 'state' THEN
      coalesce((SELECT postal FROM states WHERE k = upper(coalesce(nullif(trim(Rndrng_Prvdr_Geo_Cd), ''), nullif(trim(Rndrng_Prvdr_Geo_Desc), '')))),
               coalesce(nullif(trim(Rndrng_Prvdr_Geo_Cd), ''), nullif(trim(Rndrng_Prvdr_Geo_Desc), ''))) END AS state,
    upper(nullif(trim(HCPCS_Cd), '')) AS code,
    nullif(trim(HCPCS_Desc), '') AS description,
    nullif(trim(Rndrng_Prvdr_Geo_Desc), '') AS geo_desc,
    upper(nullif(trim(Place_Of_Srvc), '')) AS place,
    CAST(trunc(TRY_CAST(nullif(trim(Tot_Rndrng_Prvdrs), '') AS DECIMAL(38,6))) AS BIGINT) AS providers,
    CAST(trunc(TRY_CAST(nullif(trim(Tot_Benes), '') AS DECIMAL(38,6))) AS BIGINT) AS benes,
    TRY_CAST(nullif(trim(Tot_Srvcs), '') AS DECIMAL(14,1)) AS services,
    TRY_CAST(nullif(trim(Avg_Sbmtd_Chrg), '') AS DECIMAL(18,9)) AS avg_submitted,
    TRY_CAST(nullif(trim(Avg_Mdcr_Alowd_Amt), '') AS DECIMAL(18,9)) AS avg_allowed,
    TRY_CAST(nullif(trim(Avg_Mdcr_Pymt_Amt), '') AS DECIMAL(18,9)) AS avg_payment
  FROM geo_services
),
dme AS (
  SELECT
    nullif(trim(Rfrg_NPI), '') AS npi,
    coalesce((SELECT postal FROM states WHERE k = upper(nullif(trim(Rfrg_Prvdr_State_Abrvtn), ''))),
             nullif(trim(Rfrg_Prvdr_State_Abrvtn), '')) AS state,
    CASE WHEN lower(trim(Rfrg_Prvdr_RUCA_Cat)) = 'urban' THEN 'Urban'
         WHEN lower(trim(Rfrg_Prvdr_RUCA_Cat)) = 'rural' THEN 'Rural' END AS ruca_category,
    nullif(trim(Rfrg_Prvdr_Spclty_Desc), '') AS specialty,
    upper(nullif(trim(HCPCS_CD), '')) AS code,
    upper(trim(Suplr_Rentl_Ind)) = 'Y' AS rental,
    CAST(trunc(TRY_CAST(nullif(trim(Tot_Suplr_Benes), '') AS DECIMAL(38,6))) AS BIGINT) AS benes,
    CAST(trunc(TRY_CAST(nullif(trim(Tot_Suplr_Clms), '') AS DECIMAL(38,6))) AS BIGINT) AS claims,
    TRY_CAST(nullif(trim(Tot_Suplr_Srvcs), '') AS DECIMAL(14,1)) AS months,
    TRY_CAST(nullif(trim(Avg_Suplr_Sbmtd_Chrg), '') AS DECIMAL(18,9)) AS avg_submitted,
    TRY_CAST(nullif(trim(Avg_Suplr_Mdcr_Alowd_Amt), '') AS DECIMAL(18,9)) AS avg_allowed,
    TRY_CAST(nullif(trim(Avg_Suplr_Mdcr_Pymt_Amt), '') AS DECIMAL(18,9)) AS avg_payment
  FROM dme_referrals
  WHERE coalesce(nullif(trim(Rfrg_NPI), ''), nullif(trim(HCPCS_CD), ''), nullif(trim(Suplr_Rentl_Ind), '')) IS NOT NULL
),
hospital AS (
  SELECT 'INPATIENT' AS setting,
    coalesce((SELECT postal FROM states WHERE k = upper(nullif(trim(Rndrng_Prvdr_State_FIPS), ''))),
             nullif(trim(Rndrng_Prvdr_State_FIPS), '')) AS state,
    nullif(trim(DRG_Cd), '') AS code,
    CAST(trunc(TRY_CAST(nullif(trim(Tot_Dschrgs), '') AS DECIMAL(38,6))) AS BIGINT) AS benes,
    TRY_CAST(nullif(trim(Tot_Dschrgs), '') AS DECIMAL(14,1)) AS services,
    TRY_CAST(nullif(trim(Avg_Tot_Pymt_Amt), '') AS DECIMAL(18,9)) AS avg_allowed,
    TRY_CAST(nullif(trim(Avg_Mdcr_Pymt_Amt), '') AS DECIMAL(18,9)) AS avg_payment
  FROM inpatient_drg
  UNION ALL
  SELECT 'OUTPATIENT',
    coalesce((SELECT postal FROM states WHERE k = upper(nullif(trim(Rndrng_Prvdr_State_Abrvtn), ''))),
             nullif(trim(Rndrng_Prvdr_State_Abrvtn), '')),
    nullif(trim(APC_Cd), ''),
    CAST(trunc(TRY_CAST(nullif(trim(Bene_Cnt), '') AS DECIMAL(38,6))) AS BIGINT),
    TRY_CAST(nullif(trim(CAPC_Srvcs), '') AS DECIMAL(14,1)),
    TRY_CAST(nullif(trim(Avg_Mdcr_Alowd_Amt), '') AS DECIMAL(18,9)),
    TRY_CAST(nullif(trim(Avg_Mdcr_Pymt_Amt), '') AS DECIMAL(18,9))
  FROM outpatient_apc
),
ranked_requests AS (
  SELECT *, row_number() OVER (PARTITION BY lower(trim(condition_name))
                               ORDER BY requested_at, condition_name, tier) AS rn
  FROM condition_requests
  WHERE nullif(trim(condition_name), '') IS NOT NULL
),
registry AS (
  SELECT trim(condition_name) AS condition_name, coalesce(tier, 2) AS tier,
    nullif(trim(body_system), '') AS body_system, nullif(trim(b2b_target), '') AS b2b_target,
    upper(trim(hcpcs_range_start)) AS range_start, upper(trim(hcpcs_range_end)) AS range_end,
    list_transform(coalesce(json_extract_string(hcpcs_exact, '$[*]'), []), lambda x: upper(trim(x))) AS exact_codes,
    list_transform(coalesce(json_extract_string(dme_codes, '$[*]'), []), lambda x: upper(trim(x))) AS dme_list,
    coalesce(has_dme_source = 1, false) AS has_dme, coalesce(has_hospital_source = 1, false) AS has_hospital,
    coalesce(em_share_pct, 0.05) AS em_share_pct, coalesce(dme_cap_months, 0) AS dme_cap_months
  FROM ranked_requests WHERE rn = 1
),
