WITH c AS (
  SELECT DISTINCT replace(upper(trim(icd10_code)), '.', '') AS icd10_code FROM icd10_codes
  WHERE nullif(trim(icd10_code), '') IS NOT NULL
), d AS (
  SELECT icd10_code,
    CASE WHEN starts_with(icd10_code, 'G473') THEN 'Sleep Apnea' WHEN starts_with(icd10_code, 'J44') THEN 'COPD'
         WHEN starts_with(icd10_code, 'J45') THEN 'Asthma' WHEN starts_with(icd10_code, 'G20') THEN 'Parkinsons Disease'
         WHEN starts_with(icd10_code, 'G30') THEN 'Alzheimers Disease' WHEN starts_with(icd10_code, 'I50') THEN 'Heart Failure'
         WHEN starts_with(icd10_code, 'I10') OR starts_with(icd10_code, 'I11') THEN 'Hypertension'
         WHEN starts_with(icd10_code, 'E11') THEN 'Type 2 Diabetes' WHEN starts_with(icd10_code, 'E78') THEN 'Hyperlipidaemia'
         WHEN starts_with(icd10_code, 'F32') OR starts_with(icd10_code, 'F33') THEN 'Depression'
         WHEN starts_with(icd10_code, 'F11') THEN 'Opioid Use Disorder' WHEN starts_with(icd10_code, 'C') THEN 'Oncology'
         WHEN starts_with(icd10_code, 'N18') THEN 'Chronic Kidney Disease' ELSE 'Other Chronic / Clinical' END AS disease_state
  FROM c
)
SELECT icd10_code, disease_state,
  CASE WHEN disease_state = 'Sleep Apnea' THEN 'Respiratory & Sleep'
       WHEN starts_with(icd10_code, 'J') THEN 'Respiratory & Sleep'
       WHEN starts_with(icd10_code, 'G') OR starts_with(icd10_code, 'F') THEN 'Neurological & Mental Health'
       WHEN starts_with(icd10_code, 'I') THEN 'Cardiovascular' WHEN starts_with(icd10_code, 'E') THEN 'Endocrine & Metabolic'
       WHEN starts_with(icd10_code, 'C') THEN 'Oncology' WHEN starts_with(icd10_code, 'N') THEN 'Renal'
       ELSE 'General Medicine' END AS body_system
FROM d
