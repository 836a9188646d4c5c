-- One row per NPI, and the canonical specialty and domain of its type text.
master AS (
  SELECT Rndrng_NPI AS npi, min(nullif(trim(Rndrng_Prvdr_Last_Org_Name), '')) AS name, min(nullif(trim(Rndrng_Prvdr_Type), '')) AS type,
    min(coalesce((SELECT postal FROM states WHERE k = upper(trim(Rndrng_Prvdr_State_Abrvtn))), nullif(trim(Rndrng_Prvdr_State_Abrvtn), ''))) AS state
  FROM providers GROUP BY Rndrng_NPI
),
known AS (
  SELECT npi, name, state,
    CASE WHEN type ILIKE '%sleep%' THEN 'Sleep Medicine' WHEN type ILIKE '%pulmon%' THEN 'Pulmonology'
      WHEN type ILIKE '%neuropsych%' THEN 'Neuropsychiatry' WHEN type ILIKE '%neuro%' THEN 'Neurology'
      WHEN type ILIKE '%cardio%' THEN 'Cardiology' WHEN type ILIKE '%endocrin%' THEN 'Endocrinology'
      WHEN type ILIKE '%internal medicine%' OR type ILIKE '%family%' OR type ILIKE '%general practice%' OR type ILIKE '%geriatric%'
        THEN 'Primary Care'
      WHEN type ILIKE '%nurse practitioner%' OR type ILIKE '%physician assistant%' THEN 'Advanced Practice'
      WHEN type ILIKE '%urolog%' THEN 'Urology' ELSE type END AS specialty
  FROM master
),
