WITH
{staging}
{copd}
t AS (SELECT sum(allowed) AS a, sum(submitted) AS s FROM copd_layers)
SELECT round_half(a, 0) AS allowed, round_half(s, 0) AS submitted, round_half(3 * a, 0) AS payer_low,
  round_half(5 * a, 0) AS payer_high, round_half(s / nullif(a, 0), 2) AS blended_markup
FROM t
