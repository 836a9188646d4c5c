-- The condition fact: four source branches matched to registry conditions.
fact AS (
  SELECT 'CMS_GEO' AS source, g.state, g.code, r.condition_name, r.tier,
         g.benes, g.services, g.providers, g.services * g.avg_allowed AS allowed,
         g.services * g.avg_payment AS payment
  FROM geo g JOIN registry r
    ON g.code BETWEEN r.range_start AND r.range_end OR list_contains(r.exact_codes, g.code)
  WHERE g.geo_level = 'State'
  UNION ALL
  SELECT 'CMS_DME', d.state, d.code, r.condition_name, r.tier, d.benes, d.months, NULL,
         d.months * d.avg_allowed, d.months * d.avg_payment
  FROM dme d JOIN registry r ON r.has_dme AND list_contains(r.dme_list, d.code)
  UNION ALL
  SELECT 'CMS_HOSPITAL_OP', h.state, h.code, r.condition_name, r.tier, h.benes, h.services, NULL,
         h.services * h.avg_allowed, h.services * h.avg_payment
  FROM hospital h JOIN registry r
    ON r.has_hospital AND (h.code BETWEEN r.range_start AND r.range_end OR list_contains(r.exact_codes, h.code))
  WHERE h.setting = 'OUTPATIENT'
  UNION ALL
  SELECT 'CMS_HOSPITAL_INPT', h.state, h.code, r.condition_name, r.tier, h.benes, h.services, NULL,
         h.services * h.avg_allowed, h.services * h.avg_payment
  FROM hospital h JOIN registry r
    ON r.has_hospital AND (
      (lower(r.condition_name) = 'copd' AND h.code IN ('190', '191', '192')) OR
      (lower(r.condition_name) = 'heart failure' AND h.code IN ('291', '292', '293')) OR
      (lower(r.condition_name) = 'sleep apnea' AND h.code IN ('154', '155', '156')))
  WHERE h.setting = 'INPATIENT'
),
