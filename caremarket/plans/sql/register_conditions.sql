WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY lower(trim(condition_name))
                               ORDER BY requested_at NULLS LAST, condition_name NULLS LAST, tier NULLS LAST) AS rn
  FROM condition_requests WHERE nullif(trim(condition_name), '') IS NOT NULL
),
w AS (SELECT * FROM r WHERE rn = 1)
SELECT CAST(row_number() OVER (ORDER BY requested_at NULLS LAST, trim(condition_name)) AS BIGINT) AS condition_id,
  trim(condition_name) AS condition_name, CAST(coalesce(tier, 2) AS BIGINT) AS tier,
  nullif(trim(body_system), '') AS body_system, nullif(trim(b2b_target), '') AS b2b_target,
  list_filter(list_transform(coalesce(CASE WHEN json_valid(icd_prefixes) THEN json_extract_string(icd_prefixes, '$[*]') END, []),
              lambda x: trim(x)), lambda x: x IS NOT NULL AND x <> '') AS icd_prefixes,
  nullif(trim(hcpcs_range_start), '') AS range_start, nullif(trim(hcpcs_range_end), '') AS range_end,
  list_filter(list_transform(coalesce(CASE WHEN json_valid(hcpcs_exact) THEN json_extract_string(hcpcs_exact, '$[*]') END, []),
              lambda x: trim(x)), lambda x: x IS NOT NULL AND x <> '') AS exact_codes,
  list_filter(list_transform(coalesce(CASE WHEN json_valid(dme_codes) THEN json_extract_string(dme_codes, '$[*]') END, []),
              lambda x: trim(x)), lambda x: x IS NOT NULL AND x <> '') AS dme_codes,
  true AS has_geo_source, coalesce(has_dme_source = 1, false) AS has_dme_source,
  coalesce(has_hospital_source = 1, false) AS has_hospital_source,
  CAST(coalesce(em_share_pct, 0.05) AS DOUBLE) AS em_share_pct, CAST(coalesce(dme_cap_months, 0) AS BIGINT) AS dme_cap_months,
  true AS is_active
FROM w
