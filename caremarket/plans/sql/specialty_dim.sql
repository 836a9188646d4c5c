WITH t AS (
  SELECT DISTINCT trim(Rndrng_Prvdr_Type) AS provider_type FROM providers
  WHERE nullif(trim(Rndrng_Prvdr_Type), '') IS NOT NULL
), r AS (
  SELECT provider_type, lower(provider_type) AS l FROM t
)
SELECT provider_type,
  CASE WHEN l LIKE '%sleep%' THEN 'Sleep Medicine' WHEN l LIKE '%pulmon%' THEN 'Pulmonology'
       WHEN l LIKE '%neuropsych%' THEN 'Neuropsychiatry' WHEN l LIKE '%neuro%' THEN 'Neurology'
       WHEN l LIKE '%cardio%' THEN 'Cardiology' WHEN l LIKE '%endocrin%' THEN 'Endocrinology'
       WHEN l LIKE '%internal medicine%' OR l LIKE '%family%' OR l LIKE '%general practice%' OR l LIKE '%geriatric%' THEN 'Primary Care'
       WHEN l LIKE '%nurse practitioner%' OR l LIKE '%physician assistant%' THEN 'Advanced Practice'
       WHEN l LIKE '%urolog%' THEN 'Urology' ELSE provider_type END AS canonical_specialty,
  CASE WHEN l LIKE '%sleep%' OR l LIKE '%pulmon%' THEN 'Respiratory & Sleep'
       WHEN l LIKE '%neuropsych%' OR l LIKE '%neuro%' THEN 'Neurological & Mental Health'
       WHEN l LIKE '%cardio%' THEN 'Cardiovascular' WHEN l LIKE '%endocrin%' THEN 'Endocrine & Metabolic'
       WHEN l LIKE '%internal medicine%' OR l LIKE '%family%' OR l LIKE '%general practice%' OR l LIKE '%geriatric%'
            OR l LIKE '%nurse practitioner%' OR l LIKE '%physician assistant%' THEN 'Primary Care'
       WHEN l LIKE '%urolog%' THEN 'Renal & Urology' ELSE 'Other Clinical' END AS domain
FROM r
