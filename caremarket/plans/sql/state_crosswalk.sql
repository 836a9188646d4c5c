WITH
{staging}
keys AS (
  SELECT DISTINCT k FROM (
    SELECT nullif(trim(Rndrng_Prvdr_Geo_Cd), '') AS k FROM geo_services
      WHERE coalesce(lower(trim(Rndrng_Prvdr_Geo_Lvl)), '') <> 'national'
    UNION ALL SELECT nullif(trim(Rfrg_Prvdr_State_Abrvtn), '') FROM dme_referrals
    UNION ALL SELECT nullif(trim(Rfrg_Prvdr_State_FIPS), '') FROM dme_referrals
    UNION ALL SELECT nullif(trim(Rndrng_Prvdr_State_Abrvtn), '') FROM providers
    UNION ALL SELECT nullif(trim(Rndrng_Prvdr_State_FIPS), '') FROM providers
    UNION ALL SELECT nullif(trim(Rndrng_Prvdr_State_Abrvtn), '') FROM inpatient_drg
    UNION ALL SELECT nullif(trim(Rndrng_Prvdr_State_FIPS), '') FROM inpatient_drg
    UNION ALL SELECT nullif(trim(Rndrng_Prvdr_State_Abrvtn), '') FROM outpatient_apc
    UNION ALL SELECT nullif(trim(Rndrng_Prvdr_State_FIPS), '') FROM outpatient_apc
    UNION ALL SELECT nullif(trim(state), '') FROM gpci_localities
  ) WHERE k IS NOT NULL
)
SELECT keys.k AS state_key, coalesce(s.postal, keys.k) AS state, s.postal IS NOT NULL AS known
FROM keys LEFT JOIN states s ON s.k = upper(keys.k)
