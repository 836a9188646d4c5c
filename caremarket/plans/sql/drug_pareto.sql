WITH
{staging}
{specialty}
per AS (
  SELECT f.code, CAST(sum(f.payment_d) AS DOUBLE) AS spend
  FROM spec_fact f JOIN signals s ON f.code = s.code
  WHERE (f.code LIKE 'J%' OR f.code LIKE 'Q%') AND f.domain = 'General Medicine'
  GROUP BY f.code
),
ranked AS (SELECT row_number() OVER (ORDER BY spend DESC NULLS LAST, code) AS rk, code, spend FROM per),
kept AS (SELECT * FROM ranked WHERE rk <= 15),
cum AS (SELECT rk, code, spend, sum(spend) OVER (ORDER BY rk ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative FROM kept)
SELECT CAST(rk AS INTEGER) AS rank, code, spend, cumulative,
  round_half(100.0 * cumulative / nullif((SELECT sum(spend) FROM per), 0), 2) AS share
FROM cum
