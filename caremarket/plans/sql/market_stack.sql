WITH
{staging}
{copd}
done AS (SELECT 1)
SELECT layer, round_half(allowed, 0) AS allowed, round_half(submitted, 0) AS submitted,
  round_half(submitted / nullif(allowed, 0), 2) AS markup, round_half(submitted - allowed, 0) AS friction,
  round_half(3 * allowed, 0) AS payer_low, round_half(5 * allowed, 0) AS payer_high
FROM copd_layers
