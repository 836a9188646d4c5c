-- Shared specialty steps, pasted after {staging}: the code-derived specialty
-- fact of State rows, its dynamics against National rows, and per-code
-- category, signal and monitoring flag from the code master.
spec_fact AS (
  SELECT code, state, place,
    CASE WHEN code BETWEEN '95800' AND '95811' THEN 'Sleep Medicine'
         WHEN code BETWEEN '94000' AND '94799' OR code BETWEEN 'G0237' AND 'G0239' THEN 'Pulmonology'
         WHEN code BETWEEN '95812' AND '95999' OR code = '99483' THEN 'Neurology'
         WHEN code BETWEEN '90791' AND '90899' THEN 'Psychiatry'
         WHEN code BETWEEN '93000' AND '93999' OR code IN ('99490', '99439', 'G2058') THEN 'Cardiology'
         WHEN code BETWEEN '99201' AND '99499' THEN 'Internal Medicine / PCP'
         ELSE 'Other Specialty' END AS specialty,
    CASE WHEN code BETWEEN '93000' AND '93999' THEN 'Cardiovascular'
         WHEN code BETWEEN '94000' AND '94799' OR code BETWEEN '95800' AND '95811'
              OR code BETWEEN 'G0237' AND 'G0239' THEN 'Respiratory & Sleep'
         WHEN code BETWEEN '95812' AND '95999' THEN 'Neurological & Mental Health'
         WHEN code BETWEEN '99201' AND '99499' THEN 'Primary Care'
         ELSE 'General Medicine' END AS domain,
    CAST(sum(benes) AS BIGINT) AS benes, sum(services) AS services_d,
    CAST(sum(services) AS DOUBLE) AS services, CAST(sum(providers) AS BIGINT) AS providers,
    sum(services * avg_allowed) AS allowed_d, sum(services * avg_payment) AS payment_d,
    CAST(sum(services * avg_allowed) AS DOUBLE) AS allowed,
    CAST(sum(services * avg_payment) AS DOUBLE) AS payment
  FROM geo WHERE geo_level = 'State'
  GROUP BY code, state, place
),
spec_dyn AS (
  SELECT s.specialty, s.domain, s.code, s.services, s.state_benes, n.national_benes,
    CASE WHEN s.state_benes IS NULL OR n.national_benes IS NULL OR n.national_benes = 0 THEN NULL
         ELSE least(1.0, round_half(s.state_benes / n.national_benes, 4)) END AS dominance
  FROM (SELECT specialty, domain, code, CAST(sum(services_d) AS DOUBLE) AS services,
               CAST(sum(benes) AS BIGINT) AS state_benes
        FROM spec_fact GROUP BY specialty, domain, code) s
  LEFT JOIN (SELECT code, CAST(sum(benes) AS BIGINT) AS national_benes
             FROM geo WHERE geo_level = 'National' GROUP BY code) n ON s.code = n.code
),
code_rows AS (
  SELECT upper(trim(HCPCS)) AS code, nullif(trim(DESCRIPTION), '') AS description,
    row_number() OVER (PARTITION BY upper(trim(HCPCS))
                       ORDER BY nullif(trim(MOD), '') IS NOT NULL, trim(MOD), nullif(trim(DESCRIPTION), '')) AS rn
  FROM hcpcs_codes WHERE nullif(trim(HCPCS), '') IS NOT NULL
),
signals AS (
  SELECT code, description,
    CASE WHEN code BETWEEN '99202' AND '99499' THEN 'Evaluation & Management'
         WHEN code BETWEEN '70000' AND '79999' THEN 'Radiology / Imaging'
         WHEN code BETWEEN '80000' AND '89999' THEN 'Pathology & Laboratory'
         WHEN code BETWEEN '90000' AND '99199' THEN 'Medicine & Monitoring'
         WHEN code BETWEEN '00100' AND '01999' THEN 'Anesthesia'
         WHEN code BETWEEN '10000' AND '69999' THEN 'Surgery'
         WHEN regexp_matches(code, '^[A-Z]') THEN 'HCPCS Level II (DME / Drug / Other)'
         ELSE 'Unclassified' END AS category,
    CASE WHEN code IN ('95810', '95811') THEN 'Sleep Lab (High Intensity)'
         WHEN code IN ('95812', '95819') THEN 'Neuro Assessment'
         WHEN code = '99483' THEN 'Cognitive Assessment'
         WHEN code = 'G0238' THEN 'Respiratory Rehab (High Freq)'
         WHEN code = '99490' THEN 'Chronic Care Management'
         WHEN code IN ('G2086', 'G2087') THEN 'SUD/Opioid Treatment'
         WHEN code = '99214' THEN 'Standard E/M Visit'
         WHEN code = '83036' THEN 'Lab Screening (A1C)'
         ELSE 'Standard Care' END AS signal,
    code IN ('G0238', '99490', 'G2086', 'G2087', '99211', '99212', '99213', '99214', '99215',
             '95810', '95811') AS monitoring
  FROM code_rows WHERE rn = 1
),
