WITH c AS (
  SELECT contact_id,
    coalesce(trim(email_address), '') AS e, coalesce(trim(phone_number), '') AS p,
    lower(trim(consent_acknowledged)) AS k,
    trim(first_name) AS first_name, trim(last_name) AS last_name, trim(email_address) AS email_address,
    trim(phone_number) AS phone_number, trim(organization) AS organization,
    trim(purpose_of_visit) AS purpose_of_visit
  FROM contacts
),
v AS (
  SELECT *,
    CASE
      WHEN NOT (length(e) - length(replace(e, '@', '')) = 1 AND strpos(e, '@') > 1
                AND strpos(split_part(e, '@', 2), '.') > 0 AND NOT ends_with(e, '.')) THEN 'email'
      WHEN NOT (p = '' OR p = '+1' OR (starts_with(p, '+')
                AND regexp_full_match(translate(p, '+-(). ', ''), '[0-9]{6,15}'))) THEN 'phone'
      WHEN coalesce(k IN ('yes', 'on', 'true', '1'), false) = false THEN 'consent'
    END AS reason
  FROM c
)
SELECT contact_id, CASE WHEN reason IS NULL THEN 'valid' ELSE 'invalid' END AS status, reason,
  CASE WHEN reason IS NULL THEN to_json({'first_name': first_name, 'last_name': last_name,
    'email_address': email_address, 'phone_number': phone_number, 'organization': organization,
    'purpose_of_visit': purpose_of_visit})::VARCHAR END AS profile
FROM v
