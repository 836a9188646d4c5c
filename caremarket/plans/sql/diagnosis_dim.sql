WITH
{staging}
codes AS (
  SELECT replace(upper(trim(icd10_code)), '.', '') AS icd10_code, nullif(trim(description_short), '') AS description,
    trim(is_billable) = '1' AS billable,
    row_number() OVER (PARTITION BY replace(upper(trim(icd10_code)), '.', '') ORDER BY sort_order) AS rn
  FROM icd10_codes WHERE nullif(trim(icd10_code), '') IS NOT NULL
),
reg AS (
  SELECT trim(condition_name) AS condition_name, nullif(trim(body_system), '') AS body_system,
    unnest(list_transform(coalesce(CASE WHEN json_valid(icd_prefixes) THEN json_extract_string(icd_prefixes, '$[*]') END, []),
                          lambda x: replace(upper(trim(x)), '.', ''))) AS prefix
  FROM ranked_requests WHERE rn = 1
),
linked AS (
  SELECT DISTINCT c.icd10_code, c.description, c.billable, r.condition_name, r.body_system
  FROM codes c JOIN reg r ON r.prefix <> '' AND starts_with(c.icd10_code, r.prefix)
  WHERE c.rn = 1
)
SELECT * FROM linked
UNION ALL
SELECT icd10_code, description, billable, 'Other Chronic / Clinical', 'General Medicine' FROM codes
WHERE rn = 1 AND icd10_code NOT IN (SELECT icd10_code FROM linked)
