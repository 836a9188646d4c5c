WITH
{staging}
{specialty}
reg AS (
  SELECT trim(condition_name) AS condition_name, upper(trim(hcpcs_range_start)) AS rs, upper(trim(hcpcs_range_end)) AS re,
    list_transform(coalesce(CASE WHEN json_valid(hcpcs_exact) THEN json_extract_string(hcpcs_exact, '$[*]') END, []),
                   lambda x: upper(trim(x))) AS ex
  FROM ranked_requests WHERE rn = 1
),
linked AS (
  SELECT s.code, s.description, s.category, r.condition_name, 'Condition Linked' AS signal
  FROM signals s JOIN reg r ON s.code BETWEEN r.rs AND r.re OR list_contains(r.ex, s.code)
)
SELECT * FROM linked
UNION ALL
SELECT s.code, s.description, s.category, NULL, 'Standard Care' FROM signals s
WHERE s.code NOT IN (SELECT code FROM linked)
